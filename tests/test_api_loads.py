"""Whole API listings: recorded replies against SQL, and a made-up API for what it is asked."""

import collections
import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sluice.plans import api_loads, jobs
from sluice.schemas import RAW_SERIES, SERIES_API_REPLIES
from sluice.sources import series_api
from sluice.sources.warehouse import Warehouse

from comparison import assert_same_as_sql, data_dir, rows_of

# The stand-in is defined here, so Spark's Python workers get it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("job, sql", [(jobs.series_api_pages, api_loads.SERIES_API_PAGES_SQL), (jobs.load_series_from_api, api_loads.LOAD_SERIES_FROM_API_SQL)],
                         ids=["pages", "load"])
def test_recorded_listings_match_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same_as_sql(job(spark, folder), folder, sql)


def body(total, *values):
    """A made-up page; a value of None makes a record without a period."""
    data = [{"period": "2026-01-02" if v is not None else None, "duoarea": "R", "product": "P", "process": "V", "series": "S", "value": v} for v in values]
    return json.dumps({"response": {"total": total, "data": data}})


def listings(spark, *rows):
    return spark.createDataFrame(rows, "listing_id long, route string, request_start string")


def test_each_page_is_asked_once_per_attempt(spark, tmp_path):
    asked = str(tmp_path / "asked")

    def transport(url, timeout):
        offset = int(url.split("offset=")[1].split("&")[0])
        with open(asked, "a") as log:
            log.write(f"{offset}\n")
        with open(asked) as log:
            before = log.read().split().count(str(offset))
        if offset == 50 and before == 1:
            raise TimeoutError
        return (200, '{"response": {"data": [') if offset == 50 and before == 2 else (200, body("120", "1", "2"))

    wh = Warehouse(spark, str(tmp_path / "wh"))
    found = api_loads.load_from_api(wh, listings(spark, (7, "petroleum/pnp/wiup", "2020-01-01")), series_api.over_network("http://api.example.test", transport=transport), retry_wait=0)
    assert found.rows.count() == 6 and rows_of(found.rows.select("feed").distinct()) == {("input_utilization",): 1}
    assert collections.Counter(open(asked).read().split()) == {"0": 1, "50": 3, "100": 1}
    assert [(r.pages, r.unanswered, r.valid_records, r.failure) for r in found.report.collect()] == [(3, 0, 6, None)]


def test_listings_load_whole_or_fail_with_a_reason(spark, tmp_path):
    at = dt.datetime(2026, 1, 5)
    move, use = "petroleum/move/wimpc", "petroleum/pnp/wiup"
    replies = [(1, 1, move, "a", 0, 200, body(60, "1", "1", None)), (2, 1, move, "a", 50, 200, body(60, "x", "3")),
               (3, 2, move, "a", 0, 200, body(60, "5")), *[(10 + i, 2, move, "a", 50, 503, "{}") for i in range(4)], (20, 2, move, "a", 50, 200, body(60, "5")),
               (30, 3, use, "a", 0, 200, body(0)), (31, 4, use, "a", 0, None, None), (32, 5, use, "a", 50, 200, body(60, "1")), (33, 6, use, "a", 0, 200, body(2, None, "NaN")),
               (34, 7, "another/route", "a", 0, 200, body(1, "1"))]
    table = spark.createDataFrame([(r[0], *r[1:5], at + dt.timedelta(seconds=r[0]), *r[5:]) for r in replies], SERIES_API_REPLIES)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):
        found = api_loads.load_from_api(wh, table, series_api.recorded, run="one", prepare=series_api.with_replies(table), retry_wait=0)
        assert rows_of(found.rows.select("listing_id", "value", "loaded_at")) == {(1, "1", at + dt.timedelta(seconds=2)): 2, (1, "3", at + dt.timedelta(seconds=2)): 1}
        assert {r.listing_id: r.failure for r in found.report.collect()} == {
            1: None, 2: "unanswered_page", 3: "no_valid_records", 4: "unanswered_page", 5: "unanswered_page", 6: "no_valid_records", 7: "no_valid_records"}
        assert wh.read_log("raw", "raw_petroleum_import_export", RAW_SERIES).count() == 3
        assert wh.read_log("raw", "raw_petroleum_input_utilization", RAW_SERIES) is None
        assert wh.read_log("raw", api_loads.LANDED_PAGES).where(F.col("attempts").isNull()).count() == 3


def test_nothing_to_fetch(spark, tmp_path):
    found = api_loads.load_from_api(Warehouse(spark, str(tmp_path)), spark.createDataFrame([], "listing_id long, route string, request_start string"), series_api.recorded)
    assert found.rows.count() == 0 and found.report.count() == 0
