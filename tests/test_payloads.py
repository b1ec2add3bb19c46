"""Landed pages and crew responses: hand-made faults, and the jobs against SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.plans import jobs, loads
from sluice.schemas import SERIES_PAYLOADS
from sluice.sources import payloads

from comparison import assert_same_as_sql, data_dir

AT = dt.datetime(2026, 12, 30, 8, 0)


def rec(period="2026-12-04", value='"12.5"', area="Ösby Hub 1 "):
    return (f'{{"period": {period if period == "null" else chr(34) + period + chr(34)}, "duoarea": "R01", '
            f'"area-name": "{area}", "product": "P1", "product-name": "Fuel", "process": "VPP", '
            f'"process-name": "Supplied", "series": "S1", "series-description": "d", "value": {value}, '
            f'"units": "MBBL"}}')


def page(*records):
    return '{"response": {"total": 9, "data": [' + ", ".join(records) + ']}, "request": {}}'


# Made-up landed pages: one good page landed twice, faults of every kind.
PAGES = [
    (1, "petroleum/cons/wpsup", AT, "2026-10-02", 0, 200, page(rec(), rec(value="371.0"), rec())),
    (1, "petroleum/cons/wpsup", AT, "2026-10-02", 0, 200, page(rec(), rec(value="371.0"), rec())),
    (2, "petroleum/cons/wpsup", AT, "2026-10-02", 0, 500, '{"error": "upstream unavailable", "code": 500}'),
    (3, "petroleum/move/wimpc", AT, "2020-01-01", 0, 200, '{"response": {"total": 0, "frequency": "weekly"}}'),
    (4, "petroleum/move/wimpc", AT, "2020-01-01", 0, 200, '{"response": {"total": 0, "data": []}}'),
    (5, "petroleum/pnp/wiup", AT, "2020-01-01", 0, 200, page(rec(), rec())[:-20]),
    (6, "petroleum/pnp/wiup", AT, "2020-01-01", 0, None, None),
    (7, "petroleum/pnp/wiup", AT, "2020-01-01", 0, 200,
     page(rec(period="2026-W51"), rec(value='"NA"'), rec(value="null"), rec(period="null"), rec(value='" 4e1 "'))),
]


def test_unwrap_keeps_text_and_counts_a_page_landed_twice_once(spark):
    df = payloads.unwrap_series_payloads(spark.createDataFrame(PAGES, SERIES_PAYLOADS))
    rows = sorted((r.fetch_id, r.record_index, r.value, r.area_name) for r in df.collect())
    assert rows[:3] == [(1, 0, "12.5", "Ösby Hub 1 "), (1, 1, "371.0", "Ösby Hub 1 "), (1, 2, "12.5", "Ösby Hub 1 ")]
    assert {r[0] for r in rows} == {1, 7}


def test_quarantine_gives_page_and_record_reasons(spark):
    df = payloads.quarantine_series_records(spark.createDataFrame(PAGES, SERIES_PAYLOADS))
    got = sorted((r.fetch_id, r.record_index, r.reason) for r in df.collect())
    assert got == [(2, None, "http_error"), (3, None, "no_data"), (5, None, "bad_json"), (6, None, "no_response"),
                   (7, 0, "bad_period"), (7, 1, "bad_value"), (7, 3, "bad_period")]


def test_empty_fetch_report_verdicts(spark):
    df = payloads.empty_fetch_report(spark.createDataFrame(PAGES, SERIES_PAYLOADS))
    got = {r.fetch_id: (r.records, r.verdict) for r in df.collect()}
    assert got == {1: (3, "ok"), 2: (None, "unusable"), 3: (None, "unusable"), 4: (0, "empty"),
                   5: (None, "unusable"), 6: (None, "unusable"), 7: (5, "ok")}


def test_load_rows_respect_feed_starts(spark):
    df = payloads.series_load_rows(spark.createDataFrame(PAGES, SERIES_PAYLOADS),
                                   {"consumption": "2026-12-04", "import_export": "2020-01-01",
                                    "input_utilization": "2027-01-01"})
    got = sorted((r.feed, r.value) for r in df.collect())
    assert got == [("consumption", "12.5"), ("consumption", "12.5"), ("consumption", "371.0")]
    assert all(r.loaded_at == AT for r in df.collect())


# Made-up roster responses covering every fault of the crew feed.
CREW = [
    (1, AT, '{"message": "success", "number": 2, "people": [{"craft": "Tern", "name": "Zoë"}, {"craft": null}]}'),
    (1, AT, '{"message": "success", "number": 2, "people": [{"craft": "Tern", "name": "Zoë"}, {"craft": null}]}'),
    (2, AT, '{"message": "success", "number": "3", "people": []}'),
    (3, AT, None),
    (4, AT, '{"message": "suc'),
    (5, AT, '{"message": "failure", "reason": "rate limited"}'),
    (6, AT, '{"message": "success", "number": 1.5, "people": [{"name": "Al"}]}'),
]


PAYLOAD_QUERIES = [
    (jobs.unwrap_series_payloads, payloads.UNWRAP_SERIES_PAYLOADS_SQL),
    (jobs.quarantine_series_records, payloads.QUARANTINE_SERIES_RECORDS_SQL),
    (jobs.empty_fetch_report, payloads.EMPTY_FETCH_REPORT_SQL),
    (jobs.series_load_cursor, loads.SERIES_LOAD_CURSOR_SQL),
    (jobs.initial_series_load, payloads.INITIAL_SERIES_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
@pytest.mark.parametrize("job,sql", PAYLOAD_QUERIES, ids=[j.__name__ for j, _ in PAYLOAD_QUERIES])
def test_payload_jobs_match_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_as_sql(job(spark, folder), folder, sql)


def test_numbers_keep_their_text_and_odd_elements_lose_no_page(spark):
    # The bodies are made up for this test.
    numbers = ["1.10", "12345678.5", "123456789012345678901234567890"]
    record = '{{"period": "2026-12-04", "value": {}}}'
    body = '{"response": {"data": [' + ", ".join([*map(record.format, numbers), "5"]) + "]}}"
    pages = spark.createDataFrame([(1, "r", 200, body), (2, "r", 200, body + " x")], "fetch_id long, route string, http_status int, body string")
    pages = pages.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    found = payloads.unwrap_series_payloads(pages).orderBy("record_index").collect()
    assert [(r["fetch_id"], r["value"]) for r in found] == [(1, n) for n in [*numbers, None]]
    bad = payloads.quarantine_series_records(pages).where("fetch_id = 2").collect()
    assert [r["reason"] for r in bad] == ["bad_json"]
    assert {r["fetch_id"]: (r["records"], r["verdict"]) for r in payloads.empty_fetch_report(pages).collect()} == {1: (4, "ok"), 2: (None, "unusable")}


def test_strict_json_and_text_as_written(spark):
    # Made-up bodies with odd elements and values.
    wrap = '{"response": {"data": [%s]}}'
    odd = [r'"{\"period\": \"2026-01-02\"}"', '{"value": 677.10}', '{"value": 1E3}', '{"value": [1.0, {"a": null}]}', '{"value": true}', '7', 'null', r'{"value": "\ud800é"}']
    bodies = [wrap % ", ".join(odd), "{'response': {'data': []}}", wrap % '{"value": NaN}', wrap % "" + "x", "[" * 100_000, '{"response": {"data": {}}}', "[]", "null", wrap % ""]
    rows = [(i, "petroleum/cons/wpsup", dt.datetime(2026, 1, 1), "2026-01-01", 0, 200, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, SERIES_PAYLOADS)
    found = sorted(payloads.unwrap_series_payloads(pages).collect(), key=lambda r: r.record_index)
    assert [r.value for r in found] == [None, "677.10", "1E3", '[1.0,{"a":null}]', "true", None, None, "?é"]
    assert all(r.period is None for r in found)
    reasons = {r.fetch_id: r.reason for r in payloads.quarantine_series_records(pages).collect() if r.record_index is None}
    assert reasons == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "no_data", 6: "no_data", 7: "no_data"}
