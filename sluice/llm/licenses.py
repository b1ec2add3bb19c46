"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where the pair
stands in a template. A match votes for its diagonal, the document position at which the
template would begin. Words that were put in or left out move the rest of a notice to a
neighbouring diagonal, so near diagonals are merged. A merged span is verified by how many
of the template's words its matches cover, and by the words that name the license: those
must stand together, as one word more or less there may name another license.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.words import ALNUM, chunks, split_words, word_windows

#: Phrases that count only where all their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices, and the licenses that they name. Words in brackets are the name, which must stand together.
NOTICES = {
    "licensed under the [apache license version 2.0]": "apache-2.0",
    "released under the [mit license]": "mit",
    "licensed under the [mit license]": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the [gnu general public license version 2]": "gpl-2.0",
    "licensed under the [gnu general public license version 3]": "gpl-3.0",
    "licensed under the [gnu lesser general public license]": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the [mozilla public license]": "mpl",
    "licensed under [cc by 4.0]": "cc-by-4.0",
    "licensed under [cc by-sa 4.0]": "cc-by-sa-4.0",
    "licensed under [cc by-nc 4.0]": "cc-by-nc-4.0",
    "licensed under a [creative commons attribution 4.0] international license": "cc-by-4.0",
}
#: Templates with more text than this are joined by a shuffle.
BROADCAST_CHARS = 10_000_000
#: Share of a notice's words that a span must cover.
COVERED = 0.9
#: Words that may be put in or left out at one place of a notice; long notices bear an eighth of their words.
SHIFT = 4


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the hashes of its word pairs, in order."""
    for batch in batches:
        for part in chunks(batch):
            words = split_words(part.column("text"), ALNUM)
            pairs, _ = word_windows(words, 2)
            ends = np.cumsum(np.maximum(np.diff(words.bounds) - 1, 0))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(pairs.view(np.int64)))], names=["row", "pairs"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            count = np.diff(split_words(part.column("text"), ALNUM).bounds)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), pa.array(count, pa.int64())], names=["doc_id", "row", "n_words"])


def _templates(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template: pair, place, and what the template stands for."""
    texts = [*phrases, *notices]
    words = split_words(pa.array(texts, pa.string()), ALNUM)
    sizes = np.diff(words.bounds).tolist()
    if texts and min(sizes) < 2:
        raise ValueError("a template needs at least two words")
    pairs, first = word_windows(words, 2)
    owner = np.searchsorted(words.bounds, first, "right") - 1
    labels = [*phrases.values(), *notices.values()]
    # The name's first pair and the end of its pairs; both are 0 without a name.
    parts = [text.partition("[")[::2] for text in texts]
    before, inside = (np.diff(split_words(pa.array(part, pa.string()), ALNUM).bounds).tolist()
                      for part in ([a for a, _ in parts], [b.partition("]")[0] for _, b in parts]))
    names = [(a, a + n - 1) if n else (0, 0) for a, n in zip(before, inside)]
    rows = [(pair, int(place - words.bounds[i]), int(i), sizes[i], labels[i], bool(i < len(phrases)), *names[i])
            for pair, place, i in zip(pairs.view(np.int64).tolist(), first, owner)]
    return spark.createDataFrame(rows, "pair long, place int, template int, size int, label string, phrase boolean, name int, name_end int")


def license_spans(texts: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, covered: float = COVERED) -> DataFrame:
    """Spans of ``texts`` (row, text) that share words with a template.

    Columns: row, label, phrase (whether the template is one), start (the span's first
    word, from 0), share (of the template's words) and found (whether that is enough: all
    for a phrase, ``covered`` for a notice, or all but one word where its name stands together). Rows with the same ``row`` count as one.
    """
    templates = _templates(texts.sparkSession, phrases, notices)
    if sum(map(len, [*phrases, *notices])) <= BROADCAST_CHARS:
        templates = F.broadcast(templates)
    pairs = texts.select("row", "text").mapInArrow(_pairs, "row long, pairs array<long>").select("row", F.posexplode("pairs").alias("at", "pair"))
    votes = pairs.join(templates, "pair").withColumn("diagonal", F.col("at") - F.col("place"))
    what = ["row", "template", "size", "label", "phrase", "name", "name_end"]
    of_name = F.size(F.filter("places", lambda p: (p >= F.col("name")) & (p < F.col("name_end"))))
    diagonals = (votes.groupBy(*what, "diagonal").agg(F.collect_set("place").alias("places"))
                 .withColumn("named", of_name == F.col("name_end") - F.col("name")))

    shift = F.when(F.col("phrase"), 0).otherwise(F.greatest(F.lit(SHIFT), F.floor(F.col("size") / 8)))
    along = Window.partitionBy(*what).orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > shift, F.lit(True))
    spans = (diagonals.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(along))
             .groupBy(*what, "span").agg(F.min("diagonal").alias("start"), F.flatten(F.collect_list("places")).alias("places"), F.max("named").alias("named")))
    words = F.size(F.array_union("places", F.transform("places", lambda p: p + 1)))
    enough = (F.when(F.col("phrase"), 1.0).when(F.col("name_end") > 0, F.least(F.lit(covered), (F.col("size") - 1) / F.col("size")))
              .otherwise(covered))
    return (spans.withColumn("share", words / F.col("size"))
            .select("row", "label", "phrase", F.greatest("start", F.lit(0)).cast("long").alias("start"), "share",
                    (F.col("named") & (F.col("share") >= enough)).alias("found")))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: what it says about its license.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and last_word (the
    first word of the first and last such place, or null), base_labels (of the phrases),
    labels (of phrases and notices; both sorted, joined by commas) and score (the largest
    share of any template's words that stand together, 0 without any).

    A null or empty text has no words and no labels. Repeated rows are each returned, and
    other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    spans = license_spans(texts, phrases, notices)
    base = F.col("phrase") & F.col("found")

    def joined(which):
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    said = spans.groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"), F.max("share").alias("score"))
    counted = texts.mapInArrow(_word_counts, "doc_id long, row long, n_words long")
    return counted.join(said, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
