"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets.

1. One pass over the texts makes, for each document, the size and a fingerprint of its
   set of word shingles, and a MinHash signature. One permutation deals the shingles
   over the signature's bins and keeps the smallest of each bin; an empty bin borrows
   from a bin that a fixed hash sequence names (optimal densification).
2. Documents with the same fingerprint are one node, so exact copies make no pairs.
3. Bands of the signature are bucket keys. A bucket proposes a star: edges from one
   centre to all its members, never all pairs. The first few bands go first: they join
   most of a large group, whose members then need no edges from the other bands.
4. Proposed edges are confirmed by the exact Jaccard similarity of whole sets, and
   confirmed edges become components.
5. A bucket whose members still lie in several components proposes once more, from the
   member whose shingles are the most common: an original that many copies resemble,
   while the copies do not resemble each other.
6. What is still split is compared exactly. Two sets over the threshold have one of their
   rarest shingles in common (prefix filter), so documents of different components are
   joined on those, and no link depends on the choice of a centre.

Links are symmetric but not transitive; a component holds all documents that a chain
of links joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import packed, unpacked
from sluice.llm.tables import Workspace, connected_components
from sluice.llm.words import SPACED, _mix, chunks, split_words, stable_hash, word_windows

SKETCH = "doc_id long, n_shingles long, low long, high long, bands array<long>"
#: Bands that propose in the first round.
FIRST_BANDS = 4
#: Cells in which shingles are counted to tell rare ones from common ones.
CELLS = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    A text with fewer words than a shingle has one: the whole sequence. Without a word
    the set is empty.
    """
    found = split_words(texts, SPACED)
    hashes, first = word_windows(found, words)
    cut = np.searchsorted(first, found.bounds)
    out = []
    for i in range(len(texts)):
        own = hashes[cut[i]:cut[i + 1]]
        if not len(own) and found.bounds[i] < found.bounds[i + 1]:
            own = np.zeros(1, np.uint64)
            for h in found.hashes[found.bounds[i]:found.bounds[i + 1]]:
                own = _mix(own * np.uint64(5) + h + np.uint64(1))
        out.append(np.unique(own))
    return out


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation MinHash with optimal densification; one row of ``bins`` values per set.

    Rows of empty sets hold the largest value throughout.
    """
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sets), bins), empty)
    if not any(map(len, sets)):
        return out
    hashes = stable_hash(np.concatenate(sets), 11)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    np.minimum.at(out.reshape(-1), owner * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    known = out.copy()
    row, column = np.nonzero((known == empty) & np.array([len(s) > 0 for s in sets])[:, None])
    attempt = 0
    while len(row):
        lender = (stable_hash(column * 2**20 + attempt, 13) % np.uint64(bins)).astype(np.int64)
        value = known[row, lender]
        out[row, column] = value
        still = value == empty
        row, column, attempt = row[still], column[still], attempt + 1
    return out


def _sketches(shingle_words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part.column("text"), shingle_words)
                values = signatures(sets, bands * rows).reshape(len(sets), bands, rows)
                keys = np.broadcast_to(stable_hash(np.arange(bands), 17), (len(sets), bands))
                for i in range(rows):
                    keys = _mix(keys * np.uint64(3) + values[:, :, i])
                totals = [np.array([stable_hash(s, seed).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for seed in (19, 23)]
                offsets = pa.array(np.arange(len(sets) + 1) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, totals),
                     pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(keys).reshape(-1).view(np.int64)))],
                    names=["doc_id", "n_shingles", "low", "high", "bands"])
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part.column("text"), shingle_words)
                offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["node", "shingles"])
    return run


def _rarest(counts: np.ndarray, percent: int):
    """For each set its first shingles by rarity, as many as the prefix filter needs, and how common its shingles are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, common = [], []
            for own in batch.column("shingles"):
                own = own.values.to_numpy()
                often = counts.value[own & (CELLS - 1)]
                rare.append(own[np.lexsort((own, often))[:len(own) - (percent * len(own) + 99) // 100 + 1]])
                common.append(float(often.mean()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([len(x) for x in batch.column("shingles")], pa.int64()),
                                              pa.array(rare, pa.list_(pa.int64())), pa.array(common, pa.float64())], names=["node", "size", "rare", "common"])
    return run


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """node, size, rare and common of each set; all sets order their shingles alike."""
    cells = sets.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(F.lit(CELLS - 1)).alias("cell")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    return sets.mapInArrow(_rarest(shared, percent), "node long, size long, rare array<long>, common double")


def _pairs_by_rarest(rare: DataFrame, percent: int) -> DataFrame:
    """Every pair of nodes in different components that can reach ``percent``, from (node, component, size, rare).

    The largest component of a shingle's nodes stands on one side of the join only, so it is not joined with itself.
    """
    placed = rare.select("node", "component", "size", F.posexplode("rare").alias("at", "shingle"))
    lists = placed.groupBy("shingle").agg(F.mode("component").alias("largest"), F.min("component").alias("first"), F.max("component").alias("last")).where("first <> last")
    placed = placed.join(lists.select("shingle", "largest"), "shingle")
    others = placed.where("component <> largest").select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "at")))
    # If this is the first shingle in common, no more than what follows it can be.
    most = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    return (placed.join(others, "shingle").where("component <> other_component")
            .where(F.col("component").eqNullSafe(F.col("largest")) | (F.col("node") < F.col("other_node")))
            .where((100 + percent) * most >= percent * (F.col("size") + F.col("other_size")))
            .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).dropDuplicates())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets have at least ``percent`` hundredths in common."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(right, "b").join(left, "a")
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))
            .select("a", "b"))


def near_duplicate_components(documents: DataFrame, percent: int = 80, shingle_words: int = 5,
                              bands: int = 32, rows: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included; ``kept`` marks that document. A pair at the threshold shares no bucket
    with a probability of (1 - (percent / 100) ** rows) ** bands, 3e-6 by default.

    A text that is null or has no word has no shingle and is linked with nothing. A row
    without a doc_id is never linked: its component_id is null and it is kept. Ids are
    expected to be unique; rows that share an id count as one document, and each is
    returned. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = work.store(texts.mapInArrow(_sketches(shingle_words, bands, rows), SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = work.store(usable.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("node")), "classes")

    nodes = usable.join(classes.withColumnRenamed("node", "doc_id"), ["low", "high", "n_shingles", "doc_id"])
    buckets = nodes.select(F.posexplode("bands").alias("band", "bucket"), F.col("doc_id").alias("node"), "n_shingles")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = work.store(buckets.join(shared, "bucket").withColumn("component", F.col("node")), "members")
    wanted = members.select("node").distinct()
    sets = work.store(texts.join(wanted.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
                      .mapInArrow(_sets(shingle_words), "node long, shingles array<long>"), "sets")

    components = rare = None
    for turn in ("first bands", "all bands", "most common", "rarest shingles"):
        if turn == "rarest shingles":
            left = members.select("node", "component").distinct()
            pairs = _pairs_by_rarest(rare.join(left, "node"), percent)
        else:
            proposing = members.where(F.col("band") < FIRST_BANDS) if turn == "first bands" else members
            order = F.col("node")
            if turn == "most common":
                rare = work.store(_rare_shingles(sets.join(members.select("node").distinct(), "node", "left_semi"), percent), "rare")
                proposing, order = members.join(rare.select("node", "common"), "node"), -F.col("common")
            chosen = (proposing.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "node", "n_shingles", "component")).alias("c"))
                      .select("bucket", F.col("c.node").alias("centre"), F.col("c.n_shingles").alias("size"), F.col("c.component").alias("other")))
            pairs = (proposing.join(chosen, "bucket")
                     .where("component <> other")
                     .where(100 * F.least("size", "n_shingles") >= percent * F.greatest("size", "n_shingles"))
                     .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).dropDuplicates())
        linked = _confirmed(pairs, sets, percent)
        if components is not None:
            label = components.withColumnRenamed("node", "a").withColumnRenamed("component", "to_a")
            linked = linked.join(label, "a", "left").select(F.coalesce("to_a", "a").alias("a"), "b")
            label = label.withColumnRenamed("a", "b").withColumnRenamed("to_a", "to_b")
            linked = linked.join(label, "b", "left").select("a", F.coalesce("to_b", "b").alias("b"))
        joined = connected_components(linked, work)
        if components is None:
            components = work.store(joined, "components")
        else:
            moved = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
            older = components.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            components = work.store(older.union(joined.join(components, "node", "left_anti")), "components")
        if turn == "rarest shingles":
            break
        members = members.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = members.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first <> last")
        # A bucket of two has been compared in full by its first star.
        members = work.store(members.where(F.col("members") > (1 if turn == "first bands" else 2)).join(split.select("bucket"), "bucket", "left_semi")
                             .select("band", "bucket", "node", "n_shingles", "members", "component"), "members")
        if members.isEmpty():
            break

    labelled = classes.join(components, "node", "left").select("low", "high", "n_shingles", F.coalesce("component", "node").alias("label"))
    return (sketches.join(labelled, ["low", "high", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``documents`` with one document of each component: that with the smallest doc_id.

    Of rows that share a doc_id all stay if one does, and so do rows without a doc_id.
    """
    found = near_duplicate_components(documents, percent, shingle_words)
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    return unpacked(packed(documents).join(dropped, F.col("doc_id").cast("long") == F.col("dropped"), "left_anti"), documents)
