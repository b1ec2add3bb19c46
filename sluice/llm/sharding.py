"""Documents dealt into shards by vector bin packing.

What has to stay together, rows of equal text, is one group with three sizes: bytes,
tokens and rows. Each group goes to the shard where the dot product of its sizes with
the shard's free room is highest, largest groups first. The smallest ones count with their
bytes alone, so that they even out what the other two sizes have cost.

A group larger than a shard's share is divided evenly over all shards. A group that takes
a noticeable part of a shard is placed next, on the driver; there
can only be a fixed number of those, however large the input. All other groups are dealt into blocks by
a hash, and every block fills its own part of the room that is left. The blocks are
placed in parallel, and their small errors even out over the shards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import Workspace

SIZES = ["bytes", "tokens", "rows"]
#: A group with this part of a shard's share is placed on its own: at most 3 * 64 * shards of them.
LARGE = 1 / 64
#: Groups that hold this part of the bytes, from the smallest on, are placed by their bytes alone.
EVENING = 0.5
#: Groups placed together by one call, and rows numbered together.
BLOCK = 20_000


def place(sizes: np.ndarray, room: np.ndarray, evening: float = 0.0) -> np.ndarray:
    """The shard of each group, for groups (n, 3) and free room (shards, 3), both in parts of the whole.

    ``room`` is reduced by what is placed. The last groups that hold the part ``evening`` of the
    bytes are placed by their bytes alone.
    """
    out = np.zeros(len(sizes), np.int32)
    order = np.argsort(-sizes.max(axis=1), kind="stable")
    first = int(np.searchsorted(sizes[order, 0].cumsum(), (1 - evening) * sizes[:, 0].sum())) if evening else len(order)
    last = order[first:][np.argsort(-sizes[order[first:], 0], kind="stable")]
    for own, counted in ((order[:first], np.array([1, 1, 1])), (last, np.array([1, 0, 0]))):
        for i in own:
            out[i] = shard = int(np.argmax(room @ (sizes[i] * counted)))
            room[shard] -= sizes[i]
    return out


def shard_documents(documents: DataFrame, shards: int, row_bytes: int = 16, tokens: Column | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (from 0, without gaps, in each shard).

    ``size`` is the UTF-8 length of the text plus ``row_bytes``; shards get nearly equal
    sizes, tokens and rows. ``tokens`` counts a row's tokens, by default its runs of
    letters, digits or other signs. Rows of equal text share a shard, unless they take
    more than a shard's share. A null text counts as an empty one. Rows without a doc_id
    and repeated rows are placed like others; other columns are ignored.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    count = tokens if tokens is not None else F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"))
    rows = work.store(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + row_bytes).cast("long").alias("bytes"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("text_key"), count.cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows")), "rows")

    totals = rows.agg(*(F.sum(c) for c in SIZES)).first()
    whole = np.array([max(1, v or 0) for v in totals], float)
    part = F.greatest(*(F.col(c) / float(v) for c, v in zip(SIZES, whole)))
    groups = work.store(rows.groupBy("text_key").agg(*(F.sum(c).alias(c) for c in SIZES)).withColumn("part", part), "groups")

    # There are fewer than 3 * shards groups beyond a shard's share. Their rows are numbered in blocks, so none has to fit into one task.
    divided = groups.where(F.col("part") > 1 / shards).select("text_key", F.ceil(F.col("rows") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    in_order = Window.partitionBy("text_key", "block").orderBy("doc_id")
    spread = rows.join(F.broadcast(divided), "text_key").withColumn("block", block).withColumn(
        "shard", F.pmod(F.row_number().over(in_order) + F.xxhash64("text_key", "block"), F.lit(shards)).cast("int"))
    spread = work.store(spread.select("doc_id", *SIZES, "text_crc32", "shard"), "divided")
    room = np.full((shards, 3), 1 / shards)
    for taken in spread.groupBy("shard").agg(*(F.sum(c).alias(c) for c in SIZES)).collect():
        room[taken["shard"]] -= np.array([taken[c] for c in SIZES]) / whole
    large = groups.where((F.col("part") <= 1 / shards) & (F.col("part") > LARGE / shards)).select("text_key", *SIZES).orderBy("text_key").toPandas()
    large["shard"] = place(large[SIZES].to_numpy(float) / whole, room, EVENING)
    room = np.maximum(room, 0)
    room /= np.maximum(room.sum(axis=0), 1e-12)
    placed_large = spark.createDataFrame(large[["text_key", "shard"]], "text_key string, shard int")

    small = groups.where(F.col("part") <= LARGE / shards)
    blocks = max(1, math.ceil(small.count() / BLOCK))

    def place_block(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("text_key", ignore_index=True)
        sizes = own[SIZES].to_numpy(float)
        sizes /= np.maximum(sizes.sum(axis=0), 1)
        # Starts at another shard in each block, so that ties don't favour the first shards.
        turn = (key[0] * 7) % shards
        return pd.DataFrame({"text_key": own["text_key"], "shard": (place(sizes, np.roll(room, -turn, axis=0), EVENING) + turn) % shards})

    placed_small = small.groupBy(F.pmod(F.xxhash64("text_key"), F.lit(blocks)).alias("block")).applyInPandas(
        place_block, "text_key string, shard int")
    in_large = rows.join(F.broadcast(divided.select("text_key")), "text_key", "left_anti").join(F.broadcast(placed_large), "text_key", "left")
    dealt = in_large.where("shard is not null").union(
        in_large.where("shard is null").drop("shard").join(placed_small, "text_key").select(*in_large.columns))
    columns = ["doc_id", F.col("bytes").alias("size"), "text_crc32", "shard"]
    dealt = work.store(dealt.select(*columns).union(spread.select(*columns)), "dealt")
    return numbered(dealt, int(totals["sum(rows)"] or 0) if totals else 0, shards)


def numbered(dealt: DataFrame, count: int, shards: int) -> DataFrame:
    """Adds ``slot``: a number from 0 without gaps in each shard.

    Rows are numbered within blocks, and the sizes of the earlier blocks of the shard are
    added, so that no shard has to fit into one task.
    """
    blocks = max(1, math.ceil(count / shards / BLOCK))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("earlier"))
    place_in_block = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("place", place_in_block).join(before, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("place") - 1).cast("long").alias("slot")))
