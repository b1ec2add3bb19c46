"""The live series API reader against an in-process stand-in for the API."""

import datetime as dt
import json
import sys
import urllib.parse

import pytest
from pyspark import cloudpickle

from sluice.sources import payloads, series_api

# The stand-in is defined here, so Spark's Python workers get it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUTE = "petroleum/cons/wpsup"
BASE = "https://api.example.test/v2"


def made_up_records(n):
    """Made-up weekly records, some sharing a period, one with a NULL value."""
    out = []
    for i in range(n):
        day = dt.date(2026, 1, 2) + dt.timedelta(weeks=i // 3)
        out.append({"period": day.isoformat(), "duoarea": f"R{i % 3}", "area-name": "Area",
                    "product": "P1", "product-name": "Fuel", "process": "VPP",
                    "process-name": "Supplied", "series": f"S{i % 3}", "series-description": "d",
                    "value": None if i == 4 else f"{i}.5", "units": "MBBL"})
    return out


RECORDS = made_up_records(23)


def stand_in(url, timeout):
    q = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
    assert q["frequency"] == "weekly" and q["data[0]"] == "value" and q["sort[0][column]"] == "period"
    offset, length = int(q["offset"]), int(q["length"])
    if offset == 15:
        return 503, '{"error": "busy"}'
    if offset == 20:
        raise TimeoutError("no answer")
    rows = sorted((r for r in RECORDS if r["period"] >= q["start"]),
                  key=lambda r: (r["period"], r["duoarea"], r["product"], r["process"], r["series"]))
    body = {"response": {"total": str(len(rows)), "frequency": "weekly", "data": rows[offset:offset + length]},
            "request": {"params": q}}
    return 200, json.dumps(body)


class StandInSource(series_api.SeriesApiDataSource):
    transport = staticmethod(stand_in)

    @classmethod
    def name(cls):
        return "series_api_stand_in"


def test_page_plan_covers_every_row_once():
    assert series_api.page_offsets(23, 5) == [(0, 5), (5, 5), (10, 5), (15, 5), (20, 3)]
    assert series_api.page_offsets(23, 5, max_rows=7) == [(0, 5), (5, 2)]
    assert series_api.page_offsets(0, 5) == []


def test_retries_transient_statuses_then_gives_the_last_answer():
    calls = []

    def flaky(url, timeout):
        calls.append(url)
        return (503, "busy") if len(calls) < 3 else (200, "{}")

    assert series_api.fetch_with_retries(flaky, "u", 1.0, retries=3, retry_wait=0) == (200, "{}")
    assert len(calls) == 3
    assert series_api.fetch_with_retries(lambda u, t: (400, "bad"), "u", 1.0, 3, 0) == (400, "bad")


def test_reads_every_page_and_lands_failures_as_pages(spark):
    at = "2026-12-30T08:00:00"
    df = series_api.read_series_api(spark, BASE, ROUTE, "2026-01-09", source=StandInSource,
                                    page_size=5, retries=1, retry_wait=0, fetched_at=at)
    pages = sorted(df.collect(), key=lambda r: r.request_offset)
    # 20 records from 2026-01-09 on: pages at 0, 5, 10 and 15; 15 always answers 503.
    assert [(p.request_offset, p.http_status) for p in pages] == [(0, 200), (5, 200), (10, 200), (15, 503)]
    assert all(p.fetched_at == dt.datetime(2026, 12, 30, 8) and p.route == ROUTE for p in pages)
    assert len({p.fetch_id for p in pages}) == 4
    records = payloads.unwrap_series_payloads(df).collect()
    assert len(records) == 15 and min(r.period for r in records) == "2026-01-09"
    reasons = payloads.quarantine_series_records(df).collect()
    assert [r.reason for r in reasons] == ["http_error"]


def test_unanswered_page_lands_with_null_status_and_rows_load(spark):
    df = series_api.read_series_api(spark, BASE, ROUTE, "2026-01-02", source=StandInSource,
                                    page_size=10, retries=0, retry_wait=0, fetched_at="2026-12-30T08:00:00")
    got = sorted((r.request_offset, r.http_status) for r in df.collect())
    assert got == [(0, 200), (10, 200), (20, None)]
    rows = payloads.series_load_rows(df, {"consumption": "2026-01-02"})
    # Every answered record loads, the one with a NULL value included.
    assert rows.count() == 20


def test_total_request_failure_stops_the_read(spark):
    class Down(series_api.SeriesApiDataSource):
        transport = staticmethod(lambda url, timeout: (500, "down"))

        @classmethod
        def name(cls):
            return "series_api_down"

    with pytest.raises(Exception, match="total request"):
        series_api.read_series_api(spark, BASE, ROUTE, "2026-01-02", source=Down, retries=0,
                                   retry_wait=0).collect()
