"""Column functions: parsing rules, exact money and the snapshot id."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from sluice.functions import (cents_to_dollars, digits_to_long, format_cursor, is_decimal_text, is_iso_date,
                              json_field, month_start, parse_date, parse_numeric, scd_id)


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [(" 12 ", Decimal("12")), ("1e3", Decimal("1000")),
                                       ("1.2345675", Decimal("1.234568")), ("-0.5", Decimal("-0.5")),
                                       (None, None)])
def test_parse_numeric_trims_rounds_half_up_and_keeps_null(spark, text, want):
    assert one(spark, parse_numeric("s"), text) == want


@pytest.mark.parametrize("text", ["NA", "NaN", "", "--", "1,000"])
def test_parse_numeric_rejects_non_numbers(spark, text):
    with pytest.raises(PySparkException):
        one(spark, parse_numeric("s"), text)


@pytest.mark.parametrize("text,ok", [("2024-01-05", True), ("2024-02-30", False), ("2026-13-04", False),
                                     ("2026-W51", False), ("12/04/2026", False), ("2024-1-05", False),
                                     (" 2024-01-05", False)])
def test_is_iso_date_accepts_only_real_dates(spark, text, ok):
    assert one(spark, is_iso_date("s"), text) is ok


def test_parse_date_fails_on_malformed_text(spark):
    assert one(spark, parse_date("s"), "2024-01-05") == dt.date(2024, 1, 5)
    with pytest.raises(PySparkException):
        one(spark, parse_date("s"), "2024-01")


@pytest.mark.parametrize("text,ok", [("12", True), (" -1.5e-2 ", True), ("+3", True), ("NaN", False),
                                     ("Infinity", False), ("", False), ("n/a", False), ("1.", False)])
def test_is_decimal_text(spark, text, ok):
    assert one(spark, is_decimal_text("s"), text) is ok


def test_cents_to_dollars_is_exact_decimal(spark):
    df = spark.createDataFrame([(1999,), (-5,), (None,), (9_000_000_000_000_000_000,)], "c bigint")
    out = [r[0] for r in df.select(cents_to_dollars("c")).collect()]
    assert out == [Decimal("19.99"), Decimal("-0.05"), None, Decimal("90000000000000000.00")]
    assert str(df.select(cents_to_dollars("c")).schema[0].dataType) == "DecimalType(19,2)"


def test_month_start_and_cursor_text(spark):
    assert one(spark, month_start("d"), dt.date(2024, 2, 29), "d date") == dt.date(2024, 2, 1)
    assert one(spark, format_cursor("d", "2000-01-01"), None, "d date") == "2000-01-01"
    assert one(spark, format_cursor("d", "2000-01-01"), dt.date(2026, 12, 25), "d date") == "2026-12-25"


def test_json_field_and_digits(spark):
    assert one(spark, json_field("s", "$.k", "bigint"), '{"k": 69}') == 69
    assert one(spark, json_field("s", "$.k", "bigint"), '{"k": ') is None
    assert one(spark, digits_to_long("s"), "0042") == 42
    assert one(spark, digits_to_long("s"), "-3") is None


def test_scd_id_is_md5_of_key_and_date(spark):
    df = spark.createDataFrame([(7, dt.date(2024, 1, 9))], "k bigint, d date")
    got = df.select(scd_id("k", "d")).first()[0]
    assert got == hashlib.md5(b"7|2024-01-09").hexdigest()


def test_sizing_settings_scale_with_input():
    from sluice.session import MIB, sizing_settings
    small = sizing_settings(10 * MIB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    tb = sizing_settings(1024 * 1024 * MIB, total_cores=4000)
    assert tb["spark.sql.shuffle.partitions"] == str(1024 * 1024 // 128)
    huge = sizing_settings(100 * 1024 * 1024 * MIB, total_cores=8000)
    assert huge["spark.sql.shuffle.partitions"] == str(100 * 1024 * 1024 // 128)
    assert huge["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(100 * 1024 * 1024 // 128)
    assert huge["spark.sql.files.maxPartitionBytes"] == str(128 * MIB)
