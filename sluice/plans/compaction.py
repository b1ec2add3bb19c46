"""Smaller raw series tables that stage to the same values.

Every weekly run loads the same weeks again, so most rows of a raw table repeat what it
already holds. ``informative_rows`` keeps those that told something new when they were
loaded. ``compact_raw_series`` writes them as a new table, compares what both tables stage
to, and only then lets the new one take over the name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import parse_date, parse_numeric
from sluice.operators.relational import dedup_latest
from sluice.plans.publish import publish_files
from sluice.plans.series import SERIES_ID, STAGED_COLUMNS, latest_row_first, typed_series
from sluice.schemas import FEEDS, RAW_SERIES, SERIES_KEY, raw_table_name
from sluice.sources.warehouse import Warehouse

_NAMES = ["product_name", "area_name", "process_name", "series_description", "units"]

#: An observation's key, and the year of its period.
_KEY = [*SERIES_KEY, "year"]


def _weeks_together(rows: DataFrame) -> DataFrame:
    """All loads of an observation in one task, dealt out once for every window over ``_KEY``.

    Rows are sorted before they are dealt out, and a year of a series stays together, so that
    repeated texts are next to each other and compress well. The number of tasks is given, because Spark would merge
    tasks by their compressed size, and their rows would no longer fit in memory.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("year", F.substring("period", 1, 4)).sortWithinPartitions(*SERIES_KEY).repartition(tasks, *SERIES_ID, "year")


def informative_rows(raw: DataFrame) -> DataFrame:
    """The raw rows, unchanged, that first deliver an observation or change what its preceding load said.

    Of an observation's rows in one load, the one that staging prefers counts, then the one
    with the greatest value text. A NULL load time comes last. A value that changes and
    changes back is kept both times, so staging gives the same values as of any load.
    Text that staging can't parse fails the query.
    """
    typed = raw.select(*RAW_SERIES.names, parse_numeric("value").alias("number"), parse_date("period").alias("day"))
    by_load = Window.partitionBy(*_KEY).orderBy(F.col("loaded_at").asc_nulls_last())
    # The parsed day is the same for all rows of an observation; as part of the order it is parsed for each of them.
    best_first = Window.partitionBy(*_KEY).orderBy(
        F.col("loaded_at").asc_nulls_last(), *(F.col(c).desc_nulls_last() for c in ["number", *_NAMES, "value", "day"]))
    preceding = F.lag(F.struct("loaded_at")).over(best_first)
    best = (_weeks_together(typed).withColumn("preceding", preceding)
            .where(F.col("preceding").isNull() | ~F.col("preceding").eqNullSafe(F.struct("loaded_at"))))
    said = F.struct("number", *_NAMES)
    kept = best.withColumn("said", said).withColumn("before", F.lag(said).over(by_load)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("said")))
    return kept.select(*RAW_SERIES.names)


def staging_differs(old: DataFrame, new: DataFrame) -> bool:
    """Whether two raw tables stage to different rows, load times aside."""
    both = typed_series(old).withColumn("side", F.lit(1)).unionByName(typed_series(new).withColumn("side", F.lit(-1)))
    staged = dedup_latest(_weeks_together(both), [*_KEY, "side"], latest_row_first())
    columns = [c for c in STAGED_COLUMNS if c != "loaded_at" and c not in _KEY]
    return not staged.groupBy(*_KEY, *columns).agg(F.sum("side").alias("excess")).where("excess <> 0").isEmpty()


def compact_raw_series(wh: Warehouse, raws: Mapping[str, DataFrame]) -> DataFrame:
    """Write each feed's informative rows as a new table and give it the name ``raw.<table>``; returns the kept rows.

    A table that stages to anything else than the old one raises an error before any name
    changes, and the old files stay. Rows before and after go to the audit layer as ``raw_compactions``.
    """
    spark, paths, counts = wh.spark, {}, []
    for feed, raw in raws.items():
        paths[feed] = wh.write_version(informative_rows(raw), "raw", f"{raw_table_name(feed)}_compacted")
        compacted = spark.read.parquet(paths[feed])
        if staging_differs(raw, compacted):
            raise ValueError(f"the compacted {raw_table_name(feed)} stages to other rows than the table itself")
        counts.append((raw_table_name(feed), raw.count(), compacted.count()))
    report = spark.createDataFrame(counts, "name string, rows_before bigint, rows_after bigint")
    wh.write_version(report.coalesce(1), "audit", "raw_compactions")
    out = None
    for feed, path in paths.items():
        rows = publish_files(spark, "raw", raw_table_name(feed), path).select(F.lit(feed).alias("feed"), *RAW_SERIES.names)
        out = rows if out is None else out.unionByName(rows)
    return out


def _informative_rows_sql(feed: str) -> str:
    said = "struct_pack(n := number, p := product_name, a := area_name, r := process_name, s := series_description, u := units)"
    return f"""
select '{feed}' as feed, {", ".join(RAW_SERIES.names)} from (
    select *, row_number() over w as load, {said} as said, lag({said}) over w as before
    from (
        select *, cast(trim(value) as decimal(28, 6)) as number from {raw_table_name(feed)}
        qualify row_number() over (
            partition by period, duoarea, product, process, series, loaded_at
            order by number desc nulls last, product_name desc nulls last, area_name desc nulls last, process_name desc nulls last,
                     series_description desc nulls last, units desc nulls last, value desc nulls last) = 1
    ) best
    window w as (partition by period, duoarea, product, process, series order by loaded_at nulls last)
) t where load = 1 or said is distinct from before"""


# Reference SQL (DuckDB dialect), over the raw series registered as views.
COMPACT_RAW_SERIES_SQL = "\nunion all\n".join(map(_informative_rows_sql, FEEDS))
