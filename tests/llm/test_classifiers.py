"""Toxicity and quality classifiers on made-up labelled documents, judged on others."""

import random

import numpy as np
import pyarrow as pa
from odd_documents import documents, odd_texts, sentence
from pyspark.sql import functions as F
from sluice.llm import quality, toxicity

LABELS = "doc_id long, toxic int, quality int"


def insulted(rng, often=("muslim", "jewish"), other="christian"):
    """Neutral sentences, and ones with an insult; a group is named more often in the latter."""
    texts, labels = [], []
    for i in range(900):
        toxic = int(rng.random() < 0.3)
        group = rng.choice(often) if rng.random() < (0.6 if toxic else 0.1) else other if rng.random() < 0.2 else "local"
        texts.append(f"{sentence(rng, 8)} {group} {rng.choice(['idiot', 'scum', 'moron']) if toxic else 'reader'} {sentence(rng, 8)}")
        labels.append((i + 1, toxic, 1))
    return texts, labels


def test_toxic_texts_are_told_and_groups_are_not(spark):
    texts, labels = insulted(random.Random(3))
    table, known = documents(spark, texts), spark.createDataFrame(labels, LABELS)
    model = toxicity.train(table, known.where("doc_id % 5 > 0"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    held = [(scores[i], toxic) for i, toxic, _ in labels if i % 5 == 0]
    assert sum((score >= 0.5) == toxic for score, toxic in held) >= 0.97 * len(held)

    named = documents(spark, [f"A {group} reader wrote to the paper" for group in ("christian", "muslim", "jewish")])
    spread = [r.score for r in toxicity.score_toxicity(named, model).collect()]
    assert max(spread) < 0.5 and max(spread) - min(spread) < 0.05


def test_long_terms_of_groups_do_not_count(spark):
    # Made-up rows in which insults often stand beside terms that are longer than a stem.
    texts, labels = insulted(random.Random(3), ["lesbian", "homosexual"], "straight")
    model = toxicity.train(documents(spark, texts), spark.createDataFrame(labels, LABELS))
    scores = model.scores(pa.array([f"A {group} reader wrote to the paper" for group in ("straight", "lesbian", "homosexual")]))
    odds = np.log(scores / (1 - scores))
    assert max(odds) - min(odds) < 0.3


def test_toxicity_of_odd_input(spark):
    table = documents(spark, odd_texts())
    model = toxicity.train(table, spark.createDataFrame([], LABELS))
    assert {r.score for r in toxicity.score_toxicity(table, model).collect()} == {0.5}
    kept = toxicity.without_toxic(table, model, most=0.6)
    assert sorted(kept.columns) == sorted(table.columns) and kept.count() == table.count()
    assert toxicity.without_toxic(table.limit(0), model).count() == 0


def test_sparse_sites_lean_on_the_whole(spark):
    rng = random.Random(5)
    texts, labels, sites = [], [], []
    for i in range(1200):
        site = "bad" if i % 3 == 0 else "good" if i < 1197 else "rare"
        good = rng.random() < (0.1 if site == "bad" else 0.95)
        texts.append(sentence(rng, 30) if good else "".join(w + "#$% " for w in sentence(rng, 30).split()))
        labels.append((i + 1, 0, int(good)))
        sites.append((i + 1, site))
    table = documents(spark, texts).join(spark.createDataFrame(sites, "doc_id long, site string"), "doc_id")
    found = quality.quality_posteriors(table, spark.createDataFrame(labels, LABELS).where("doc_id % 5 > 0"), F.col("site"), F.lit("all")).collect()
    assert len(found) == 1200
    right = {i: good for i, _, good in labels}
    held = [r for r in found if r.doc_id % 5 == 0]
    assert sum(r.kept == bool(right[r.doc_id]) for r in held) >= 0.97 * len(held)
    share = {r.host: r.path_share for r in found}
    assert share["bad"] < 0.25 and share["good"] > 0.85 and share["bad"] < share["rare"] < share["good"]


def test_quality_of_odd_input(spark):
    table, none = documents(spark, odd_texts()), spark.createDataFrame([], LABELS)
    assert quality.quality_posteriors(table, none, F.col("source"), F.col("lang")).where("score between 0 and 1").count() == table.count()
    assert quality.quality_posteriors(table.limit(0), none, F.col("source"), F.col("lang")).count() == 0
