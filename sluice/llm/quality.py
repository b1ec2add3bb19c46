"""Document quality from the text and from where it comes from.

A logistic classifier on signs of damaged text gives each document evidence of its own.
The documents of a host, and of each path below it, are then pooled: a host's share of
good documents is shrunk toward the share of all, and a path's share toward its host's,
the more the fewer documents it has. How strongly to shrink is estimated from how much
the shares differ (empirical Bayes). A document's final probability combines its own
evidence with the share of its path, from which its own part has been taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.samples import labelled_sample
from sluice.llm.tables import Workspace
from sluice.llm.words import SPACED, chunks, split_words, utf8

TRAINING_ROWS = 20_000


def text_signs(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text: shares of signs, capitals, digits, repeats and lengths."""
    data, at = utf8(texts)
    words = split_words(texts, SPACED)

    def share(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[bounds]) / np.maximum(1, np.diff(bounds))

    def of_bytes(low: str) -> np.ndarray:
        return share(np.isin(data, np.frombuffer(low.encode(), np.uint8)), at)

    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    count = np.diff(words.bounds)
    raw = np.stack([
        of_bytes("#*$%&|<>~^=_{}[]\\@+"), of_bytes("!?"), of_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), of_bytes("0123456789"), of_bytes("|"),
        share(again, words.bounds), np.minimum(1, np.log1p(count) / 10), np.minimum(1, np.diff(at) / np.maximum(1, count) / 50)], axis=1)
    return np.concatenate([raw, np.sqrt(raw)], axis=1)


def fit_logistic(x: np.ndarray, target: np.ndarray, decay: float = 1e-3, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) / max(1, len(x)) + decay * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / max(1, len(x)) + decay * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            signs = pa.array(list(text_signs(part.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([signs, part.column("target")], names=["signs", "target"])


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth, from how far the groups' shares differ beyond chance."""
    chance = prior * (1 - prior)
    beyond, room = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - prior) ** 2 - chance), F.sum(chance * (F.col("n") - 1))).first()
    return 1 / min(0.5, max(1e-4, beyond / room if room else 0)) - 1


def quality_posteriors(documents: DataFrame, labels: DataFrame, host: Column, path: Column, label: str = "quality",
                       rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, host, path, evidence, path_share, score and kept for each document.

    ``evidence`` is the classifier's probability that the text is good, ``path_share``
    the shrunk share of good documents on its path without itself, and ``score`` the
    probability from both; documents with one half or more are ``kept``. At most ``rows``
    labelled documents are used for fitting.

    Documents with a null host or path form a group of their own. A null or empty text
    is judged by its signs like any other. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "quality")
    sample = labelled_sample(documents, labels, label, rows).mapInArrow(_signs, "signs array<double>, target int").toArrow()
    target = sample.column("target").to_numpy().astype(float)
    if len(target):
        weights = fit_logistic(np.array(sample.column("signs").to_pylist(), float), target)
    else:
        weights = np.zeros(text_signs(pa.array([""])).shape[1] + 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                z = text_signs(part.column("text")) @ weights[:-1] + weights[-1]
                columns = [part.column(name) for name in ("doc_id", "host", "path")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], names=["doc_id", "host", "path", "evidence"])

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                             F.coalesce(path.cast("string"), F.lit("")).alias("path"), "text")
    judged = work.store(named.mapInArrow(judge, "doc_id long, host string, path string, evidence double"), "judged")

    paths = work.store(judged.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count(F.lit(1)).alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    worth = _strength(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.col("good") + worth * overall) / (F.col("n") + worth)).alias("host_share"))
    paths = paths.join(hosts, "host")
    worth = _strength(paths, F.col("host_share"))

    others = (F.col("good") - F.col("evidence") + worth * F.col("host_share")) / (F.col("n") - 1 + worth)
    together = _log_odds(F.col("evidence")) + _log_odds(F.col("path_share")) - float(np.log(overall / max(1e-9, 1 - overall)))
    return (judged.join(paths, ["host", "path"]).withColumn("path_share", others)
            .select("doc_id", "host", "path", "evidence", "path_share", (1 / (1 + F.exp(-together))).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))
