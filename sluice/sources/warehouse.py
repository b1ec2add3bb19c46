"""Reading and writing warehouse tables.

A warehouse is a folder of layers (``raw``, ``staging``, ``marts``,
``snapshots`` and ``audit`` for check reports), each holding one folder per table, on any file system Spark
can reach. Raw tables are append-only load logs in which every batch is a partition
of its own, so writing a batch again replaces it instead of doubling its rows. Tables of
which a run replaces some parts are partitioned too, and Spark overwrites just those
partitions. Small tables that a run replaces as a whole are written as numbered
versions: a new version is written beside the old ones and readers take the
newest version whose write committed (Spark's ``_SUCCESS`` marker), so a
failed or repeated run never leaves a half-written table behind and a table
is never overwritten while it is being read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LAYERS = ("raw", "staging", "marts", "snapshots", "audit")

_VERSION = re.compile(r"^v(\d{8})$")


def scan_source(spark: SparkSession, name: str, base: str, format: str = "parquet",
                schema: StructType | None = None, **options) -> DataFrame:
    """Read a named source table stored as ``{base}/{name}.{format}``."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{base.rstrip('/')}/{name}.{format}")


def append_raw(df: DataFrame, target: str, format: str = "parquet", **options) -> None:
    """Append rows to a raw table without deduplicating, creating it if missing.

    ``target`` is a folder path (it holds ``/`` or a scheme), a JDBC table
    name when ``format="jdbc"`` (pass ``url`` and credentials as options; the
    rows are written by the executors in parallel, one connection per
    partition), or a catalog table ``schema.table`` whose schema is created
    when missing.
    """
    writer = df.write.mode("append").format(format).options(**options)
    if format == "jdbc":
        writer.option("dbtable", target).save()
    elif "/" in target or ":" in target:
        writer.save(target)
    else:
        if "." in target:
            schema = target.rsplit(".", 1)[0]
            df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
        writer.saveAsTable(target)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() or not (name.startswith("_") or name.startswith(".")):
            return True
    return False


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Write rows to a partitioned folder; the partitions that they lie in are replaced, all others keep their files.

    Each partition's files come in place by one rename once every task has ended, so a
    partition is there as a whole or not at all. Rows may be read from partitions that they replace.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


class Warehouse:
    """Layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root}/{layer}/{name}"

    # Append-only tables, a partition for each batch ----------------------

    def append(self, df: DataFrame, layer: str, name: str, batch: str | None = None) -> None:
        """Add rows to a log as one batch; a batch of that name that is there already is replaced."""
        replace_partitions(df.withColumn("batch", F.lit(batch or uuid.uuid4().hex)), self.path(layer, name), ["batch"])

    def read_log(self, layer: str, name: str, schema: StructType | None = None, batches: Collection[str] | None = None) -> DataFrame | None:
        """The rows of a log, or only those of some batches; None when it does not exist or holds none."""
        path = self.path(layer, name)
        if not has_data_files(self.spark, path):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())]))
        rows = reader.parquet(path)
        return (rows if batches is None else rows.where(F.col("batch").isin(list(batches)))).drop("batch")

    def batches(self, layer: str, name: str) -> set[str]:
        """The names of a log's batches."""
        return {d.removeprefix("batch=") for d in list_dirs(self.spark, self.path(layer, name)) if d.startswith("batch=")}

    def unseen_batches(self, layer: str, name: str, reader: str) -> set[str]:
        """The batches of a log that ``reader``, a name for some later step, has not marked as done."""
        seen = self.read_log("audit", f"{name}_seen_by_{reader}")
        return self.batches(layer, name) - ({r.seen for r in seen.distinct().collect()} if seen is not None else set())

    def mark_seen(self, name: str, reader: str, batches: Collection[str]) -> None:
        if batches:
            self.append(self.spark.createDataFrame([(b,) for b in batches], "seen string").coalesce(1), "audit", f"{name}_seen_by_{reader}")

    # Tables of which runs replace parts -----------------------------------

    def replace_parts(self, df: DataFrame, layer: str, name: str, by: str) -> None:
        """Replace the partitions of a table that the rows lie in."""
        replace_partitions(df, self.path(layer, name), [by])

    def read_parts(self, layer: str, name: str, schema: StructType) -> DataFrame | None:
        """A partitioned table, or None when it does not exist or has no rows."""
        path = self.path(layer, name)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names) if has_data_files(self.spark, path) else None

    # Versioned tables ---------------------------------------------------

    def _committed_versions(self, layer: str, name: str) -> list[int]:
        base = self.path(layer, name)
        out = []
        for d in list_dirs(self.spark, base):
            m = _VERSION.match(d)
            if m and path_exists(self.spark, f"{base}/{d}/_SUCCESS"):
                out.append(int(m.group(1)))
        return out

    def _all_versions(self, layer: str, name: str) -> list[int]:
        base = self.path(layer, name)
        return [int(m.group(1)) for d in list_dirs(self.spark, base) if (m := _VERSION.match(d))]

    def current_path(self, layer: str, name: str) -> str | None:
        versions = self._committed_versions(layer, name)
        if not versions:
            return None
        return f"{self.path(layer, name)}/v{max(versions):08d}"

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The newest committed version of a table, or None."""
        path = self.current_path(layer, name)
        return None if path is None else self.spark.read.parquet(path)

    def write_version(self, df: DataFrame, layer: str, name: str,
                      partition_by: list[str] | None = None, require: Mapping[str, Column] | None = None) -> str:
        """Write a new version of a table and return its path.

        The new version is numbered above every existing folder, committed or
        not, so a retried run never writes into a folder a failed run left.
        Every version holds the whole table, so it is compressed well (Zstandard).

        ``require`` names aggregates over the rows that must be true. They are computed while the
        rows are written, without a second scan. If one is not true, an error
        names it and the version stays uncommitted, so readers keep the one before.
        """
        existing = self._all_versions(layer, name)
        path = f"{self.path(layer, name)}/v{(max(existing) + 1 if existing else 1):08d}"
        seen = Observation()
        if require:
            df = df.observe(seen, *(rule.alias(rule_name) for rule_name, rule in require.items()))
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if require:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
            broken = [rule_name for rule_name in require if seen.get.get(rule_name) is not True]
            if broken:
                raise ValueError(f"{layer}.{name} is not written, because this does not hold: {', '.join(broken)}")
            touch(self.spark, f"{path}/_SUCCESS")
        else:
            writer.parquet(path)
        return path


def publish_model(df: DataFrame, name: str, layer: str | None = None, materialized: str = "view",
                  warehouse: Warehouse | None = None, require: Mapping[str, Column] | None = None) -> DataFrame:
    """Make a model queryable by name with ``spark.sql``.

    A view is registered as a session temporary view (views carry no layer).
    A table is first written as a new version in ``layer`` of the warehouse
    and the view then points at the stored rows, so later readers do not
    recompute the model. ``require`` is what must hold for its rows (see ``Warehouse.write_version``).
    """
    if materialized == "view":
        df.createOrReplaceTempView(name)
        return df
    if materialized != "table":
        raise ValueError(f"unknown materialization {materialized!r}")
    if warehouse is None or layer is None:
        raise ValueError("a table needs a warehouse and a layer")
    path = warehouse.write_version(df, layer, name, require=require)
    stored = df.sparkSession.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored
