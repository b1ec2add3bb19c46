"""Byte strings that occur more than once in a corpus, found with sorted suffixes.

Every string of ``length`` bytes holds one anchor, its smallest k-gram under a fixed
hash. Equal strings have equal anchors at equal places, so only strings with equal
anchors have to meet:

1. Each text is cut into contexts: the stretch of all strings that share one anchor.
   Only hashes leave this step.
2. Where a whole context occurs twice, all its bytes are repeated. That settles copies
   and the inside of long shared passages by counting alone.
3. What remains are contexts that share an anchor but not all their bytes, at the edges
   of shared passages. Their bytes are gathered by anchor and sorted into an enhanced
   suffix array. A stack scan over the common prefixes gives the tree of intervals; an
   interval whose occurrences follow different bytes is a maximal repeat, and all its
   occurrences are marked.
4. An anchor with too many different contexts for one suffix array has its strings
   counted by hash instead, which needs no group in one place.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice.llm.columns import packed, unpacked
from sluice.llm.spans import cut, without_spans
from sluice.llm.tables import Workspace
from sluice.llm.words import BASE, BYTE_CODES, _mix, chunks, powers, utf8

INVERSE = pow(BASE, -1, 2**64)
#: Bytes of contexts in one suffix array, and contexts of one anchor that may share one.
ARRAY_BYTES = 500_000
CONTEXTS = 5_000
#: Low bits that hold a place within a chunk of text.
PLACE_BITS = 31


@functools.lru_cache(maxsize=1)
def _tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(1 << bits), powers(1 << bits, INVERSE)


class RollingHash:
    """Hashes of any stretches of one byte array."""

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = _tables(max(16, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self.power[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        n = max(0, len(self.sums) - size)
        return _mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n])


def contexts(data: np.ndarray, at: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The contexts of some texts: text, start in the text, strings in it, and two hashes."""
    gram = min(32, length // 2 + 1)
    width = length - gram + 1
    rolling = RollingHash(data)
    grams = rolling.grams(gram)
    if len(data) < length:
        return dict.fromkeys(("text", "start", "strings"), np.zeros(0, np.int64)) | dict.fromkeys(("anchor", "context"), np.zeros(0, np.uint64))
    order = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
    # Smallest of each run of ``width`` from the running minima of blocks, forwards and backwards.
    blocks = np.full(-(-len(order) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(order)] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    strings = len(data) - length + 1
    anchor = (np.minimum(behind[:strings], ahead[width - 1:width - 1 + strings]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(at) >= length
    np.add.at(inside, at[:-1][long], 1)
    np.add.at(inside, at[1:][long] - length + 1, -1)
    inside = np.cumsum(inside)[:strings] > 0
    new = np.ones(strings + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    new[at[at < strings]] = True
    first = np.flatnonzero(new)
    first, after = first[:-1], first[1:]
    kept = inside[first]
    first, after = first[kept], after[kept]
    text = np.searchsorted(at, first, "right") - 1
    return {"text": text, "start": first - at[text], "strings": after - first, "anchor": grams[anchor[first]],
            "context": rolling.of(first, after - 1 + length)}


def _context_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = contexts(*utf8(part.column("text")), length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(found["text"])), pa.array(found["start"]), pa.array(found["strings"]),
                     pa.array(found["anchor"].view(np.int64)), pa.array(found["context"].view(np.int64))],
                    names=["row", "start", "strings", "anchor", "context"])
    return run


def suffix_order(data: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Rank of each suffix by its first ``longest`` bytes or more, and the ranks by 8, 16, ... bytes."""
    key = np.zeros(len(data), np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + len(data)]
    rank, size, levels = np.unique(key, return_inverse=True)[1].astype(np.uint64) + np.uint64(1), 8, []
    while size < longest:
        levels.append((size, rank))
        later = np.zeros(len(data), np.uint64)
        later[:max(0, len(data) - size)] = rank[size:]
        rank = np.unique((rank << np.uint64(32)) | later, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        size *= 2
    return rank, levels


def common_prefixes(data: np.ndarray, levels: list[tuple[int, np.ndarray]], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at two lists of places have in common, up to twice the largest level."""
    common, n = np.zeros(len(one), np.int64), len(data)
    for size, rank in reversed(levels):
        for _ in range(2 if size == levels[-1][0] else 1):
            a, b = one + common, other + common
            fits = (a < n) & (b < n)
            fits[fits] = rank[a[fits]] == rank[b[fits]]
            common[fits] += size
    for _ in range(8):
        a, b = one + common, other + common
        fits = (a < n) & (b < n)
        fits[fits] = data[a[fits]] == data[b[fits]]
        common[fits] += 1
    return common


def maximal_repeats(places: np.ndarray, common: np.ndarray, before: np.ndarray, shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all places of every maximal repeat of at least ``shortest`` bytes.

    ``places`` are sorted suffixes, ``common[i]`` is what suffix i shares with suffix
    i - 1, and ``before`` names what stands left of each; negative names differ from all
    others. A stack holds the open intervals of the common-prefix tree. An interval is
    left-diverse if its last change of ``before`` lies inside it.
    """
    changed = np.ones(len(places), bool)
    changed[1:] = (before[1:] != before[:-1]) | (before[1:] < 0)
    last_change = np.maximum.accumulate(np.where(changed, np.arange(len(places)), 0)).tolist()
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > depth:
            length, first = stack.pop()
            if last_change[i - 1] > first:
                yield length, places[first:i]
        if depth >= shortest and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def repeated_in_block(texts: list[bytes], strings: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(text, start, end) of repeats among the texts, from suffixes that start in the first ``strings`` bytes of each."""
    pieces = []
    for i, text in enumerate(texts):
        # The byte 255 never occurs in UTF-8, and the number makes each end unique.
        pieces += [text, b"\xff" + i.to_bytes(7, "big")]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = np.concatenate([[0], np.cumsum(sizes + 8)[:-1]])
    rank, levels = suffix_order(data, int(sizes.max()) + 8)
    owner = np.repeat(np.arange(len(texts)), strings)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings) + begin[owner]
    order = np.argsort(rank[place], kind="stable")
    place, owner = place[order], owner[order]
    room = begin[owner] + sizes[owner] - place
    common = np.zeros(len(place), np.int64)
    common[1:] = np.minimum(common_prefixes(data, levels, place[:-1], place[1:]), np.minimum(room[:-1], room[1:]))
    near = common >= length
    wanted = np.flatnonzero(near | np.append(near[1:], False))
    place, owner, common = place[wanted], owner[wanted], np.where(near, common, 0)[wanted]
    before = np.where(place > begin[owner], data[place - 1].astype(np.int64), -1)
    reach = np.zeros(len(data), np.int64)
    for size, places in maximal_repeats(place, common, before, length):
        reach[places] = np.maximum(reach[places], size)
    start = np.flatnonzero(reach)
    text = np.searchsorted(begin, start, "right") - 1
    return list(zip(text.tolist(), (start - begin[text]).tolist(), (start - begin[text] + reach[start]).tolist()))


def _blocks(length: int):
    """Suffix arrays over the contexts of whole anchors, which arrive in order of the anchor."""
    def solve(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_in_block([r["data"] for r in rows], np.array([r["strings"] for r in rows]), length) if len(rows) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i]["row"] for i, _, _ in found], pa.int64()), pa.array([rows[i]["start"] + a for i, a, _ in found], pa.int64()),
             pa.array([rows[i]["start"] + b for i, _, b in found], pa.int64())], names=["row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, anchor = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["anchor"] != anchor and size > ARRAY_BYTES:
                    yield solve(waiting)
                    waiting, size = [], 0
                anchor = row["anchor"]
                waiting.append(row)
                size += len(row["data"])
        yield solve(waiting)
    return run


def _fetch(length: int):
    """The bytes of the wanted contexts of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"row": [], "start": [], "strings": [], "anchor": [], "many": [], "data": []}
            for row, text, wanted in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                data = text.encode()
                for w in wanted:
                    for name in ("start", "strings", "anchor", "many"):
                        out[name].append(w[name])
                    out["row"].append(row)
                    out["data"].append(data[w["start"]:w["start"] + w["strings"] - 1 + length])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out.values(), kinds)], names=list(out))
    return run


def _strings(length: int):
    """A hash for every string of the contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = RollingHash(np.frombuffer(row["data"], np.uint8)).grams(length)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), row["row"])), pa.array(row["start"] + np.arange(len(hashes))),
                                                  pa.array(hashes.view(np.int64))], names=["row", "start", "string"])
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the found ranges of each text into sorted spans that neither touch nor overlap."""
    for batch in batches:
        out = []
        for found in batch.column("found").to_pylist():
            spans: list[dict] = []
            for s in sorted(found or (), key=lambda s: s["start"]):
                if spans and s["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], s["end"])
                else:
                    spans.append(dict(s))
            out.append(spans)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["row", "spans"])


def _identified(documents: DataFrame) -> DataFrame:
    return documents.withColumn("row", F.xxhash64("doc_id", "text"))


def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """row and spans: for each text with repeats, the byte ranges covered by repeated strings.

    ``row`` is a hash of doc_id and text. A string of ``length`` bytes is repeated if it
    also starts anywhere else, in the same text or another. Overlapping occurrences count.
    """
    work = Workspace(documents.sparkSession, "repeats")
    texts = _identified(documents.select("doc_id", "text")).where(F.octet_length("text") >= length)
    rows = work.store(texts.select("row", "text").mapInArrow(_context_rows(length), "row long, start long, strings long, anchor long, context long"), "contexts")
    different = work.store(rows.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "strings")).alias("one")), "different")
    whole = rows.join(different.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "row", "start", (F.col("start") + F.col("strings") - 1 + length).alias("end"))

    mixed = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor", (F.col("kinds") > CONTEXTS).alias("many"))
    wanted = different.join(mixed, "anchor").select("one.*", "anchor", "many")
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "strings", "anchor", "many")).alias("wanted"))
    edges = work.store(texts.select("row", "text").join(wanted, "row").mapInArrow(
        _fetch(length), "row long, start long, strings long, anchor long, many boolean, data binary").dropDuplicates(["row", "start"]), "edges")
    sorted_out = (edges.where("not many").repartition("anchor").sortWithinPartitions("anchor")
                  .mapInArrow(_blocks(length), "row long, start long, end long"))
    strings = edges.where("many").mapInArrow(_strings(length), "row long, start long, string long")
    counted = strings.join(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "string").select(
        "row", "start", (F.col("start") + length).alias("end"))
    found = whole.union(sorted_out).union(counted).distinct()
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("found")).mapInArrow(
        _merged, "row long, spans array<struct<start:long,end:long>>")


@F.pandas_udf(StringType())
def _kept_sha256(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([hashlib.sha256(cut((text or "").encode(), [(s["start"], s["end"]) for s in (() if of is None else of)])).hexdigest()
                      for text, of in zip(texts, spans)])


def with_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with a column ``spans``: the repeated byte ranges of each text, or null.

    A null text, or one shorter than ``length``, has none. Rows that repeat exactly are
    repeats of each other. A column ``spans`` of the input is replaced; other columns stay.
    """
    documents = documents.drop("spans")
    found = _identified(packed(documents)).join(repeated_spans(documents, length), "row", "left")
    return unpacked(found, documents, "spans")


def repeat_digests(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256, the hash of the bytes that no repeat covers."""
    found = with_repeats(documents.select("doc_id", "text"), length)
    spans = F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>"))
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        removed.alias("n_removed"),
                        F.size(spans).cast("long").alias("n_spans"), _kept_sha256("text", "spans").alias("kept_sha256"))


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with repeated byte ranges cut out of their texts; no row goes, and all columns stay."""
    found = with_repeats(packed(documents), length)
    return unpacked(found.withColumn("text", without_spans("text", "spans")), documents)
