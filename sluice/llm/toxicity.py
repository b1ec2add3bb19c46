"""Toxicity scores from a linear classifier that identity terms must not move.

The classifier sees which words a text has, and which beginnings of longer words. Training adds a counterfactual penalty: in
each labelled text that names a group, the group's term is swapped, word and stem, for the other terms
of its kind, and the squared change of the score is added to the loss. What a text says
about a group then counts alike for all groups, and a neutral mention adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sluice.llm.columns import packed, unpacked
from sluice.llm.samples import labelled_sample
from sluice.llm.words import ALNUM, chunks, split_words, stems

#: Terms that may stand for each other in a sentence, by kind.
IDENTITY_TERMS = {
    "religion": "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "origin": "african american arab asian european hispanic indian latino mexican chinese",
    "colour": "black white brown",
    "orientation": "gay lesbian bisexual straight heterosexual homosexual queer",
    "women and men": "women men",
    "woman and man": "woman man",
    "identity": "transgender cisgender nonbinary",
    "age": "young old elderly teenage",
    "ability": "disabled blind deaf paralyzed",
}
BUCKETS = 1 << 20
#: Bytes of a word's beginning that count as its stem.
STEM = 6
#: Labelled rows used for fitting, at most.
TRAINING_ROWS = 12_000


@dataclass
class WordModel:
    """A weight for each bucket of word hashes, and a constant."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        bucket, bounds = _inputs(texts)
        known = np.flatnonzero(self.weights[bucket])
        owner = np.searchsorted(bounds, known, "right") - 1
        owner, bucket = np.divmod(np.unique(owner * BUCKETS + bucket[known]), BUCKETS)
        total = np.bincount(owner, self.weights[bucket], len(texts)) + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the texts' words and stems, and the range of each text in them."""
    words = split_words(texts, ALNUM)
    return np.stack([_buckets(words.hashes), _buckets(stems(words, STEM))], axis=1).reshape(-1), 2 * words.bounds


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted distinct buckets of each text's words and stems, and those of the words that share their stem with another."""
    for batch in batches:
        for part in chunks(batch):
            own, bounds = _inputs(part.column("text"))
            sets = [np.unique(own[a:b]) for a, b in zip(bounds, bounds[1:])]
            shared = []
            for a, b in zip(bounds, bounds[1:]):
                pairs = np.unique(own[a:b].reshape(-1, 2), axis=0)
                _, stem, count = np.unique(pairs[:, 1], return_inverse=True, return_counts=True)
                shared.append(pairs[count[stem] > 1, 0])
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int32())), pa.array(shared, pa.list_(pa.int32())), part.column("target")],
                                             names=["words", "shared", "target"])


def _swaps(sets: list[np.ndarray], shared: list[np.ndarray]) -> np.ndarray:
    """(swap, bucket, 1 if the swap takes it from the text or -1 if it brings it) for all that each swap of two terms changes.

    A term goes with its stem, unless another word of the text, listed in ``shared``, has that stem too.
    """
    out, n = [], 0
    for terms in IDENTITY_TERMS.values():
        names = [tuple(pair) for pair in _inputs(pa.array([terms]))[0].reshape(-1, 2).tolist()]
        words = np.array([word for word, _ in names])
        for own, stay in zip(sets, shared):
            if not np.isin(words, own).any():
                continue
            there = set(own.tolist())
            for word, stem in names:
                if word not in there:
                    continue
                gone = {word} if word in stay else {word, stem}
                for other in names:
                    if other[0] not in there:
                        out += [(n, bucket, 1) for bucket in gone - set(other)] + [(n, bucket, -1) for bucket in set(other) - there]
                        n += 1
    return np.array(out, np.int64).reshape(-1, 3)


def fit(sets: list[np.ndarray], shared: list[np.ndarray], target: np.ndarray, penalty: float = 1.0, decay: float = 1e-3, rounds: int = 150, least: int = 3) -> WordModel:
    """Logistic regression on word presence with the counterfactual penalty.

    Words and stems in fewer than ``least`` texts are ignored. Each word's input is scaled by how
    unevenly the classes use it, so that telling words are learned first. With one class
    only, the score is that class's share.
    """
    base = (target.sum() + 0.5) / (len(target) + 1)
    weights = np.zeros(BUCKETS, np.float32)
    model = WordModel(weights, float(np.log(base / (1 - base))))
    if not 0 < target.sum() < len(target):
        return model
    column = np.concatenate(sets).astype(np.int64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    used = np.flatnonzero(np.bincount(column, minlength=BUCKETS) >= least)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    row, column = row[place[column] >= 0], place[column[place[column] >= 0]]
    positive = np.bincount(column, target[row], len(used))
    every = np.bincount(column, minlength=len(used))
    scale = np.log((positive + 1) / (target.sum() + 2)) - np.log((every - positive + 1) / (len(target) - target.sum() + 2))
    swap, moved, sign = _swaps(sets, shared).T
    swap, moved, sign = swap[place[moved] >= 0], place[moved[place[moved] >= 0]], sign[place[moved] >= 0]
    swap = np.unique(swap, return_inverse=True)[1]

    w, constant, speed = np.zeros(len(used)), model.constant, np.full(len(used) + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, (w * scale)[column], len(target)) + constant
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.bincount(column, error[row], len(w)) * scale / len(target) + decay * w
        if len(swap):
            change = np.bincount(swap, sign * (w * scale)[moved])
            slope += 2 * penalty / len(change) * scale * np.bincount(moved, sign * change[swap], len(w))
        both = np.append(slope, error.mean())
        speed += both**2
        step = 0.3 * both / np.sqrt(speed)
        w, constant = w - step[:-1], constant - step[-1]
    learned = w * scale
    weights[used] = np.where(np.abs(learned) >= 0.01, learned, 0)
    return WordModel(weights, float(constant))


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> WordModel:
    """A model fitted on at most ``rows`` labelled documents; without any, every score is one half."""
    sample = labelled_sample(documents, labels, label, rows).mapInArrow(_features, "words array<int>, shared array<int>, target int").toArrow()
    sets, shared = ([np.asarray(s, np.int64) for s in sample.column(name).to_pylist()] for name in ("words", "shared"))
    return fit(sets, shared, sample.column("target").to_numpy().astype(float))


def score_toxicity(documents: DataFrame, model: WordModel) -> DataFrame:
    """All columns of ``documents`` and ``score``, from 0 to 1; an existing ``score`` is replaced.

    A null, empty or wordless text gets the score of a text without telling words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(part.column("text")))], names=[*part.schema.names, "score"])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField("score", DoubleType())]))


def without_toxic(documents: DataFrame, model: WordModel, most: float = 0.5) -> DataFrame:
    """The documents whose score stays under ``most``, with their columns as they are."""
    return unpacked(score_toxicity(packed(documents), model).where(F.col("score") < most), documents)
