"""Documents packed into training windows by the sum-of-squares rule.

Each document becomes its token ids and one end id. What fills whole windows is cut off
at once; the remainder is placed online. A level array counts the open windows by how
full they are, and a remainder goes where the sum of the squared counts grows least,
which keeps a partner open for remainders of every size. Where cutting is allowed, as
here, the few windows that stay open at the end are emptied and refilled without a gap.

Every task packs the documents it reads, so nothing is shuffled and a lost task can run
again with the same result.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import chunks

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks that have ids of their own, also where they stand in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Runs of white space that are too long for the tokenizer's pattern.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.cache
def encoding(path: str):
    """The tokenizer of a ranks file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(tokenizer, text: str) -> list[int]:
    """The ids of a text of any kind and length."""
    try:
        return tokenizer.encode(text, allowed_special="all")
    except ValueError:
        # The pattern takes a run of white space as one piece, but for the last sign if a word follows.
        out, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            out += tokenizer.encode(text[at:run.start()], allowed_special="all") + tokenizer._encode_single_piece(text[run.start():end])
            at = end
        if not at:
            raise
        return out + tokenizer.encode(text[at:], allowed_special="all")


class SumOfSquaresPacker:
    """Places pieces into windows of ``size`` ids and returns the windows that are full.

    A piece is (document, start, ids, ids of the document); a window is a list of pieces.
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list] = defaultdict(list)

    def add(self, document, ids: np.ndarray) -> list[list]:
        total, full = len(ids), []
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            full.append([(document, start, ids[start:start + self.size], total)])
        if whole < total:
            full += self.place((document, whole, ids[whole:], total))
        return full

    def place(self, piece: tuple) -> list[list]:
        length = len(piece[2])
        # Leaving level h changes its squared count by 1 - 2 n(h), reaching h + length by 1 + 2 n(h + length).
        growth = 2 * (self.levels[length:] - self.levels[:self.size + 1 - length]) + 2
        growth[self.levels[:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.levels[length] + 1
        growth[-1] -= 1
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))
        window = self.windows[level].pop() if level else []
        window.append(piece)
        if level:
            self.levels[level] -= 1
        level += length
        if level == self.size:
            return [window]
        self.levels[level] += 1
        self.windows[level].append(window)
        return []

    def finish(self) -> list[list]:
        """Empty all open windows and fill them up by cutting.

        What is left over goes into windows whose lengths are powers of two, which need no padding.
        """
        pieces = [p for level in sorted(self.windows, reverse=True) for window in self.windows[level] for p in window]
        left = sum(len(p[2]) for p in pieces)
        self.levels[:] = 0
        self.windows.clear()
        full, window, room = [], [], self.size
        for document, start, ids, total in pieces:
            while len(ids):
                if not window:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                part = ids[:room]
                window.append((document, start, part, total))
                start, ids, room, left = start + len(part), ids[len(part):], room - len(part), left - len(part)
                if not room:
                    full.append(window)
                    window = []
        return full


def _pack(ranks_path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks_path)
        packer = SumOfSquaresPacker(size)
        number = TaskContext.get().partitionId() << 36

        def rows(windows: list[list]) -> pa.RecordBatch:
            nonlocal number
            columns = [[], [], [], [], [], []]
            for window in windows:
                offset = 0
                for document, start, ids, total in window:
                    for column, value in zip(columns, (document, start, ids.tobytes(), total, number, offset)):
                        column.append(value)
                    offset += len(ids)
                number += 1
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in chunks(batch):
                full = []
                for document, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    full += packer.add(document, np.array([*token_ids(tokenizer, text or ""), end_id], "<u4"))
                yield rows(full)
        yield rows(packer.finish())
    return run


def pack_documents(documents: DataFrame, ranks_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with its place in a window of at most ``size`` ids.

    Columns: doc_id, start (ids of the document before the piece), ids (little-endian
    unsigned 32-bit), doc_tokens (ids of the document, end id included), sequence_id and
    offset (ids before the piece in its window). Windows are full, but for at most a few
    per task whose lengths are smaller powers of two. ``size`` must be a power of two.

    A null or empty text is its end id alone. A row without a doc_id is packed like any
    other, repeated rows are packed each, and other columns are ignored.
    """
    if size < 1 or size & (size - 1):
        raise ValueError(f"the window size must be a power of two, not {size}")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(ranks_path, size, end_id), PIECES)
