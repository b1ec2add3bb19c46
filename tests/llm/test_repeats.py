"""Repeated byte strings against a count of every string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from odd_documents import documents, odd_texts, sentence
from sluice.llm import repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        covered = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                covered[i:i + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~covered[:-1]]) if d else b""
        yield len(d), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


def shared_passages(rng):
    passages = [sentence(rng, rng.randrange(3, 30)) for _ in range(12)]
    texts = odd_texts()[:8] + ["ab" * 200, "a" * 500, "a" * 90]
    for _ in range(60):
        texts.append(" ".join(rng.choice([rng.choice(passages)[rng.randrange(9):], sentence(rng, 6)]) for _ in range(rng.randrange(1, 7))))
    return texts + [texts[20]] * 3


@pytest.mark.parametrize("contexts", [repeats.CONTEXTS, 1])
def test_same_spans_as_every_string(spark, monkeypatch, contexts):
    """Once with suffix arrays, and once with every anchor over the limit for them."""
    monkeypatch.setattr(repeats, "CONTEXTS", contexts)
    texts = shared_passages(random.Random(8))
    for length in (50, 200):
        found = repeats.repeat_digests(documents(spark, texts), length).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in found] == list(expected(texts, length))


def test_columns_stay_and_no_row_goes(spark):
    passage = sentence(random.Random(9), 40)
    table = documents(spark, ["start " + passage, passage + " end", None, "short"])
    found = repeats.without_repeats(table)
    assert found.columns == table.columns
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["start ", " end", None, "short"]
    assert repeats.without_repeats(table.limit(0)).count() == 0
