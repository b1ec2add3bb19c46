"""Declared schemas of every input and model.

Inputs are declared rather than inferred, so a changed upstream shape fails
loudly at the edge instead of leaking into the marts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven text fields of one series record, as the API names them.
SERIES_RECORD_FIELDS = [
    "period", "duoarea", "area-name", "product", "product-name", "process",
    "process-name", "series", "series-description", "value", "units",
]

# The same fields as raw-table columns: hyphens become underscores.
SERIES_TEXT_COLUMNS = [f.replace("-", "_") for f in SERIES_RECORD_FIELDS]

# Observation key of the weekly series, on raw text. Windows sort by it in this order, which puts
# the weeks of a series next to each other: their texts repeat, so shuffled and spilled rows compress well.
SERIES_KEY = ["duoarea", "product", "process", "series", "period"]

RAW_SERIES = T.StructType(
    [T.StructField(c, T.StringType()) for c in SERIES_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

SERIES_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request_start", T.StringType()),
    T.StructField("request_offset", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CREW_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])

RAW_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

RAW_PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", T.LongType()),
])

ORDER_BATCHES = T.StructType(RAW_ORDERS.fields + [T.StructField("batch_date", T.DateType())])

STG_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

ORDERS_SNAPSHOT = T.StructType(STG_ORDERS.fields + [
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.DateType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

MONTHLY_MART = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("total_value", T.DecimalType(38, 6)),
    T.StructField("units", T.StringType()),
])

# Accepted values of the shop checks.
ORDER_STATUSES = ["placed", "shipped", "completed", "return_pending", "returned"]
PAYMENT_METHODS = ["credit_card", "coupon", "bank_transfer", "gift_card"]

# Replies of the series API, recorded so that a read can be repeated without the network.
SERIES_API_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("request_start", T.StringType()),
    T.StructField("request_offset", T.LongType()),
    T.StructField("replied_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Series feeds: raw table suffix, API route, default request start,
# whether the next request starts at the table's latest period, and records in a full page.
FEEDS = {
    "consumption": {"route": "petroleum/cons/wpsup", "default_start": "2000-01-01", "cursor": True, "page_length": 5000},
    "import_export": {"route": "petroleum/move/wimpc", "default_start": "2020-01-01", "cursor": False, "page_length": 50},
    "input_utilization": {"route": "petroleum/pnp/wiup", "default_start": "2020-01-01", "cursor": False, "page_length": 50},
}


def raw_table_name(feed: str) -> str:
    return f"raw_petroleum_{feed}"


def staged_model_name(feed: str) -> str:
    return f"stg_petroleum_{feed}"
