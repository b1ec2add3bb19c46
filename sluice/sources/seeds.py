"""Seed files: small headered CSV (or any Spark format) loaded with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Null marker for CSV reads; control characters never occur in seed text.
NO_FIELD_HOLDS_THIS = "\u0000\u0001"


def load_seed(spark: SparkSession, path: str, schema: StructType, format: str = "csv", **options) -> DataFrame:
    """Read a seed with its declared schema, failing on malformed fields.

    CSV seeds have a header row, whose names must be those of the schema in
    the same order, or the load fails; an empty unquoted field is NULL, a quoted
    one is empty text, and blanks inside quotes are kept. A field that does
    not fit its type fails the load (``FAILFAST``) instead of turning NULL.
    Seeds stored in another format are read as they are and cast to the
    declared types with ANSI casts, which fail the same way.
    """
    if format == "csv":
        # Spark turns any field equal to ``nullValue`` into NULL, and a quoted
        # empty field reads as empty text first, so with the default ``""`` it
        # would become NULL too. A marker no field holds keeps NULL for the
        # unquoted empty field only.
        opts = {"header": "true", "mode": "FAILFAST", "enforceSchema": "false", "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": NO_FIELD_HOLDS_THIS, **options}
        return spark.read.schema(schema).options(**opts).csv(path)
    df = spark.read.format(format).options(**options).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
