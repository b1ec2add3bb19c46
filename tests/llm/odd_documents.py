"""Documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["river", "stone", "Über", "garden", "light", "naïve", "wind", "old", "path", "winter", "日本", "seven"]) + str(rng.randrange(60))
                    for _ in range(words))


def documents(spark, texts: list, partitions: int = 3):
    """A table of the given texts with ids from 1, and with column names that operators use themselves."""
    rows = [(i + 1, text, "en", None if i % 5 == 0 else f"site{i % 3}", len(text or ""), 0.5, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd_texts() -> list:
    rng = random.Random(7)
    return [None, "", " ", "\n\n", "word", "two words", "\x00\x07", "a b c", "é" * 300, sentence(rng, 30_000), "same text here", "same text here"]
