"""Benchmark text found in training documents with a suffix automaton of the test items.

All test items go into one generalised suffix automaton over their normalised words. A
document's words are streamed through it; the automaton holds, at each word, the longest
run ending there that occurs in some item. Where that run reaches the window length, its
last words are a hit. An item shorter than a window counts where it occurs as a whole.

Only stretches in which every pair of neighbouring words occurs in some item are
streamed; elsewhere no run can grow to a window.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.columns import packed, unpacked
from sluice.llm.spans import without_spans
from sluice.llm.tables import Workspace
from sluice.llm.words import ALNUM, Words, chunks, split_words, utf8

#: Words of test items in one automaton, which every Python worker holds (about 150 MB).
#: A larger benchmark is taken in blocks, one pass over the documents for each.
BLOCK_WORDS = 250_000
FILTER_BITS = 22

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])

KINDS = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()),
         "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}


class ItemAutomaton:
    """Generalised suffix automaton of sequences of word hashes, with the items at its states."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items = [name for name, _ in items]
        ends, paths = defaultdict(list), []
        for number, (_, words) in enumerate(items):
            state, path = 0, []
            for word in words:
                state = self._extend(state, word)
                path.append(state)
            paths.append(path)
            if 0 < len(words) < window:
                ends[state].append(number)
        # For each state, itself or the nearest suffix that is exactly as long as a window needs.
        order = sorted(range(len(self.link)), key=self.length.__getitem__)
        self.windowed, self.whole = [0] * len(order), [0] * len(order)
        for state in order[1:]:
            up = self.link[state]
            if self.length[state] >= window:
                self.windowed[state] = state if self.length[up] < window else self.windowed[up]
            self.whole[state] = state if state in ends else self.whole[up]
        holders = defaultdict(set)
        for number, path in enumerate(paths):
            for state in path[window - 1:]:
                holders[self.windowed[state]].add(number)
        self.holders, self.ends = dict(holders), dict(ends)

    def _add(self, length: int, link: int, after: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(after)
        return len(self.link) - 1

    def _redirected(self, state: int, word: int) -> int:
        """The state for ``state`` and ``word``, split off if longer runs lead there too."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._redirected(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._redirected(last, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, list[int]]]:
        """(index of the last word, words in the hit, items) for every window that occurs."""
        state = run = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if word not in self.next[state]:
                continue
            state, run = self.next[state][word], run + 1
            if run >= self.window:
                yield i, self.window, self.holders[self.windowed[state]]
            short = self.whole[state if run == self.length[state] else self.link[state]]
            while short:
                yield i, self.length[short], self.ends[short]
                short = self.whole[self.link[short]]


def _pair_filter(items: list[list[int]], shortest: int) -> np.ndarray:
    """Marks, by low bits, the word pairs of the items; single words if an item has only one."""
    keys = [np.array(words, np.uint64) for words in items]
    if shortest > 1:
        keys = [_pairs(k) for k in keys]
    table = np.zeros(1 << FILTER_BITS, bool)
    for k in keys:
        table[k & np.uint64((1 << FILTER_BITS) - 1)] = True
    return table


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(3) + (hashes[1:] ^ (hashes[1:] >> np.uint64(29)))


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, table, shortest = shared.value
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"), ALNUM)
                hit, items = _hits(words, automaton, table, shortest)
                found = {"n_words": np.diff(words.bounds), "n_hit": np.diff(np.append(0, np.cumsum(hit))[words.bounds]),
                         "items": items, "spans": _byte_spans(words, hit, utf8(part.column("text"))[1])}
                if "n_words" in part.schema.names:
                    _merge(part, words, found)
                columns = {name: part.column(name) for name in part.schema.names} | {k: pa.array(v, KINDS[k]) for k, v in found.items()}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def _hits(words: Words, automaton: ItemAutomaton, table: np.ndarray, shortest: int) -> tuple[np.ndarray, list[list[str]]]:
    """Marks the words inside occurring windows, and lists the items for each text."""
    n, low = len(words.hashes), np.uint64((1 << FILTER_BITS) - 1)
    known = np.zeros(n + 1, np.int8)
    if shortest > 1 and n > 1:
        known[:n - 1] = table[_pairs(words.hashes) & low]
        last = words.bounds[1:] - 1
        known[last[last >= 0]] = 0
    elif shortest == 1:
        known[:n] = table[words.hashes & low]
    change = np.diff(known, prepend=np.int8(0))
    first, after = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + (shortest > 1)
    long = after - first >= shortest
    hit, items = np.zeros(n, bool), defaultdict(set)
    for a, b in zip(first[long], after[long]):
        # Single words may run on into the next text; the automaton must not.
        cuts = words.bounds[np.searchsorted(words.bounds, a, "right"):np.searchsorted(words.bounds, b, "left")]
        for c, d in zip([a, *cuts], [*cuts, b]):
            own = items[int(np.searchsorted(words.bounds, c, "right")) - 1]
            for i, length, numbers in automaton.matches(words.hashes[c:d].tolist()):
                hit[c + i + 1 - length:c + i + 1] = True
                own.update(numbers)
    return hit, [sorted(automaton.items[x] for x in items.get(i, ())) for i in range(len(words.bounds) - 1)]


def _byte_spans(words: Words, hit: np.ndarray, at: np.ndarray) -> list[list[dict]]:
    """For each text the byte ranges of its runs of hit words, from the text's start."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[words.bounds] = True
    begins = np.flatnonzero(hit & (~np.append(False, hit)[:-1] | edge[:-1]))
    ends = np.flatnonzero(hit & (~np.append(hit, False)[1:] | edge[1:]))
    spans: list[list[dict]] = [[] for _ in range(len(at) - 1)]
    for a, b, text in zip(begins, ends, np.searchsorted(words.bounds, begins, "right") - 1):
        spans[text].append({"start": words.starts[a] - at[text], "end": words.ends[b] - at[text]})
    return spans


def _merge(part: pa.RecordBatch, words: Words, found: dict) -> None:
    """Adds to ``found`` what earlier blocks of items have found in the same texts."""
    at = utf8(part.column("text"))[1]
    counts = []
    for i, (items, spans) in enumerate(zip(part.column("items").to_pylist(), part.column("spans").to_pylist())):
        found["items"][i] = sorted(found["items"][i] + items)
        joined: list[dict] = []
        for span in sorted(found["spans"][i] + spans, key=lambda s: s["start"]):
            if joined and span["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(dict(span))
        found["spans"][i] = joined
        own = words.starts[words.bounds[i]:words.bounds[i + 1]] - at[i]
        counts.append(sum(int(np.searchsorted(own, s["end"]) - np.searchsorted(own, s["start"])) for s in joined))
    found["n_hit"] = counts


def _item_words(items: DataFrame) -> list[tuple[str, list[int]]]:
    rows = items.toArrow()
    words = split_words(rows.column("text"), ALNUM)
    hashes = words.hashes.tolist()
    return [(name, hashes[a:b]) for name, a, b in zip(rows.column("item_id").to_pylist(), words.bounds, words.bounds[1:]) if b > a]


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All columns of ``documents``, and what of each text occurs in ``benchmark``.

    Added columns: n_words, n_hit (words inside any window that occurs), items (sorted
    item_ids, as text, with such windows) and spans (byte ranges of the hit runs). Words
    are runs of letters and digits, compared without regard to ASCII case. Columns of
    these names that ``documents`` already has are replaced.

    A null or empty text has no words and no hits; so has an item, which is ignored, as
    is an item without an item_id. Items with equal texts are all listed.
    """
    spark = documents.sparkSession
    names = {f.name for f in FOUND}
    documents = documents.drop(*(c for c in documents.columns if c in names)).withColumn("text", F.col("text").cast("string"))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    # With the gap after it a word takes at least two characters, so this counts no fewer than all words.
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_words))
    work = Workspace(spark, "overlaps") if blocks > 1 else None
    schema = T.StructType([*documents.schema.fields, *FOUND.fields])
    for block in range(blocks):
        own = _item_words(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        shortest = min([window, *(len(words) for _, words in own)])
        shared = spark.sparkContext.broadcast((ItemAutomaton(own, window), _pair_filter([w for _, w in own], shortest), shortest))
        documents = documents.mapInArrow(_scan(shared), schema)
        if work and block < blocks - 1:
            documents = work.store(documents, "found")
    return documents


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """``documents`` with benchmark passages cut out of their texts.

    A document of which more than the share ``most_covered`` of its words is benchmark
    text is removed. The columns stay as they are; texts without a hit are unchanged.
    """
    found = benchmark_overlaps(packed(documents), benchmark, window)
    return unpacked(found.where("n_hit <= n_words * {}".format(float(most_covered)))
                    .withColumn("text", F.when(F.col("n_hit") > 0, without_spans("text", "spans")).otherwise(F.col("text"))), documents)
