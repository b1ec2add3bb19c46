"""Generic operators: record unwrapping, raw appends, cursor loads, one-run history, stream refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import parse_date
from sluice.operators.incremental import incremental_load, incremental_upsert, scd2_snapshot
from sluice.operators.quality import check_not_null, count_new_rows
from sluice.operators.relational import entity_totals, expand_and_format, left_join_chain
from sluice.sources.payloads import unwrap_records
from sluice.sources.warehouse import append_raw
from sluice.streaming.refresh import stream_refresh

from comparison import rows_of

RECORD = T.StructType([T.StructField("period", T.StringType()), T.StructField("value", T.StringType())])


def test_unwrap_records_one_row_per_element_and_empty_arrays_give_none(spark):
    # Made-up API bodies.
    bodies = spark.createDataFrame([
        (1, '{"response": {"data": [{"period": "2024-01-05", "value": "7", "extra": 1}, {"period": null}]}}'),
        (2, '{"response": {"data": []}}'),
    ], "fetch_id int, body string")
    got = rows_of(unwrap_records(bodies, "body", "response.data", RECORD, keep=["fetch_id"]))
    assert got == rows_of(spark.createDataFrame([(1, "2024-01-05", "7"), (1, None, None)],
                                                "fetch_id int, period string, value string"))


def test_unwrap_records_fails_on_a_body_without_the_array(spark):
    bodies = spark.createDataFrame([('{"response": {"total": 0}}',)], "body string")
    with pytest.raises(Exception, match="no array at response.data"):
        unwrap_records(bodies, "body", "response.data", RECORD).collect()


def test_append_raw_creates_then_appends_without_dedup(spark, tmp_path):
    target = str(tmp_path / "raw" / "t")
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    append_raw(df, target)
    append_raw(df, target)
    assert rows_of(spark.read.parquet(target)) == rows_of(df.unionAll(df))


def test_append_raw_to_a_catalog_table_creates_its_schema(spark):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    append_raw(df, "sluice_raw_test.appended")
    append_raw(df, "sluice_raw_test.appended")
    assert spark.table("sluice_raw_test.appended").count() == 2


def test_incremental_load_starts_at_the_cursor_inclusive(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, 12, 0)
    source = spark.createDataFrame([("2024-01-05", "1"), ("2024-01-12", "2"), ("2024-01-19", "3")],
                                   "period string, value string")
    target = str(tmp_path / "raw")
    first = incremental_load(source, None, parse_date("period"), dt.date(2024, 1, 10), at=at, target=target)
    assert sorted(r["period"] for r in first.collect()) == ["2024-01-12", "2024-01-19"]
    raw = spark.read.parquet(target)
    assert {r["loaded_at"] for r in raw.collect()} == {at}
    # The next run starts at the latest loaded period, which is fetched again.
    again = incremental_load(source, raw, parse_date("period"), dt.date(2000, 1, 1), at=at, target=target)
    assert [r["period"] for r in again.collect()] == ["2024-01-19"]
    assert spark.read.parquet(target).count() == 3


def test_scd2_snapshot_follows_the_timestamp_rules(spark):
    schema = "id int, status string, updated date"
    d1, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    first = scd2_snapshot(None, spark.createDataFrame(
        [(1, "placed", d1), (2, "placed", d1), (3, "placed", d1), (4, "placed", d1), (None, "x", d1)], schema),
        "id", "updated")
    assert sorted((r["id"], r["valid_from"], r["valid_to"]) for r in first.collect()) == [
        (1, d1, None), (2, d1, None), (3, d1, None), (4, d1, None)]
    # 1 moves later, 2 changes status on the same date, 3 has a NULL date, 4 is missing.
    second = scd2_snapshot(first, spark.createDataFrame(
        [(1, "shipped", d3), (2, "shipped", d1), (3, "shipped", None)], schema), "id", "updated")
    got = sorted((r["id"], r["status"], r["valid_from"], r["valid_to"]) for r in second.collect())
    assert got == [(1, "placed", d1, d3), (1, "shipped", d3, None), (2, "placed", d1, None),
                   (3, "placed", d1, None), (4, "placed", d1, None)]
    # The open versions kept their identity.
    ids = {r["id"]: r["scd_id"] for r in first.collect()}
    assert all(r["scd_id"] == ids[r["id"]] for r in second.collect() if r["valid_from"] == d1)


def test_stream_refresh_appends_each_file_once_and_refreshes(spark, tmp_path):
    landing, raw, ckpt = str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    rows = spark.createDataFrame([(i, f"r{i}") for i in range(6)], "k int, v string")
    refreshed = []

    def refresh(session):
        refreshed.append(session.read.parquet(raw).count())

    stream = spark.readStream.schema(rows.schema).parquet
    rows.where(F.col("k") < 3).coalesce(1).write.parquet(landing)
    stream_refresh(stream(landing), raw, refresh, ckpt)
    rows.where(F.col("k") >= 3).coalesce(1).write.mode("append").parquet(landing)
    stream_refresh(stream(landing), raw, refresh, ckpt)
    stream_refresh(stream(landing), raw, refresh, ckpt)
    assert rows_of(spark.read.parquet(raw).drop("batch")) == rows_of(rows)
    assert refreshed == [3, 6]


def test_stream_refresh_replayed_after_a_stop_appends_once(spark, tmp_path):
    landing, raw, ckpt = str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    spark.range(5).write.parquet(landing)

    def stop(session):
        raise InterruptedError

    stream = spark.readStream.schema("id long").parquet
    with pytest.raises(Exception):
        stream_refresh(stream(landing), raw, stop, ckpt)
    assert spark.read.parquet(raw).count() == 5
    stream_refresh(stream(landing), raw, lambda session: None, ckpt)
    assert spark.read.parquet(raw).count() == 5


def test_incremental_upsert_takes_only_rows_past_the_watermark(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "id int, day int")

    old, new = table((1, 5), (2, 3), (None, 1)), table((1, 6), (2, 5), (3, 7), (3, 7), (None, 8), (4, None))
    assert rows_of(incremental_upsert(old, new, ["id"], "day")) == rows_of(table((2, 3), (None, 1), (1, 6), (3, 7), (3, 7), (None, 8)))
    assert rows_of(incremental_upsert(None, new, ["id"], "day")) == rows_of(new)
    assert rows_of(incremental_upsert(table((1, None)), new, ["id"], "day")) == rows_of(table((1, None)))


def test_joins_totals_and_sentences(spark):
    people = spark.createDataFrame([(1, "Ada"), (2, "Ben")], "person int, name string")
    orders = spark.createDataFrame([(1, 10), (1, 11), (3, 12)], "person int, ordered int")
    paid = spark.createDataFrame([(10, 5), (10, 6), (11, None)], "ordered int, amount int")
    joined = left_join_chain(people, [(orders, "person"), (paid, "ordered")])
    assert joined.count() == 4
    assert {tuple(r) for r in entity_totals(joined, ["name"], "ordered", "amount", "n", "total").collect()} == {("Ada", 3, 11), ("Ben", 0, None)}
    assert {r.n for r in entity_totals(joined, ["name"], "ordered", "amount", "n", "total", distinct=True).collect()} == {2, 0}
    lists = spark.createDataFrame([(1, ["x", "y"]), (2, []), (3, None)], "id int, items array<string>")
    found = expand_and_format(lists, "items", ["id"], "place", "text", ["item ", F.col("e")])
    assert [tuple(r) for r in found.sort("place").collect()] == [(1, 0, "item x"), (1, 1, "item y")]


def test_null_rows_and_new_rows_are_counted(spark):
    days = spark.createDataFrame([(1,), (2,), (None,)], "day int")
    assert check_not_null(days, "day").count() == 1
    assert [count_new_rows(days, "day", mark) for mark in (1, 2, None)] == [(1, "process"), (0, "skip"), (0, "skip")]
