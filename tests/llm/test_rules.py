"""Measures of the voting rules against plain counts, and the rates that they estimate."""

import random
import re
from collections import Counter

from odd_documents import documents, odd_texts, sentence
from sluice.llm.rules import MISTAKEN, estimate, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures(spark):
    rng = random.Random(3)
    texts = odd_texts() + ["a b c a b c a", "a a a a", "x\ny\r\nx\n \n\nx", "# 5 <b>\U0001f600</b> | $"]
    texts += ["\n".join(sentence(rng, rng.randrange(1, 4)) for _ in range(rng.randrange(80))) for _ in range(40)]
    texts += [" ".join(rng.choice("abcd") for _ in range(n)) for n in (20, 60, 200)]
    found = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), text and text[:200]
        assert r.kept is False or not r.base_failed


def test_clean_stays_and_junk_goes(spark):
    rng = random.Random(4)
    clean = [sentence(rng, 200) for _ in range(80)]
    junk = ["".join(w + "*** $$$ " for w in sentence(rng, 120).split()) for _ in range(10)] + [sentence(rng, 120).upper().replace(" ", "!! ") for _ in range(10)]
    kept = [r.kept for r in judge_quality(documents(spark, clean + junk)).orderBy("doc_id").collect()]
    assert kept == [True] * 80 + [False] * 20


def test_rare_but_clear_junk_goes(spark):
    rng = random.Random(7)
    clean = [sentence(rng, 60) for _ in range(2000)]
    some = " ".join(w.upper() if i % 2 else w for i, w in enumerate(sentence(rng, 60).split()))
    kept = [r.kept for r in judge_quality(documents(spark, [*clean, some, sentence(rng, 60).upper()])).orderBy("doc_id").collect()]
    assert kept == [True] * 2001 + [False]


def test_rates_of_made_up_votes():
    """Seven rules, and seven kinds of bad documents that three of the rules find each."""
    rng, rows = random.Random(5), Counter()
    good = [0.003, 0.008, 0.005, 0.004, 0.006, 0.005, 0.003]
    bad = [[{0: 0.85, 1: 0.7, 3: 0.7}.get((rule - kind) % 7, 0.02) for rule in range(7)] for kind in range(7)]
    for _ in range(50_000):
        rates = good if rng.random() < 0.8 else rng.choice(bad)
        rows[tuple(None if rng.random() < 0.1 else int(rng.random() < rate) for rate in rates)] += 1
    found = estimate(list(rows.items()), 7, rounds=200)
    assert abs(found.shares[0] - 0.8) < 0.01
    assert all(MISTAKEN[0] <= rate <= MISTAKEN[1] for rate in found.rates[0])
    assert all(abs(rate - true) < 0.05 for own, truth in zip(found.rates[1:], bad) for rate, true in zip(own, truth))


def test_no_documents(spark):
    assert judge_quality(documents(spark, ["x"]).limit(0)).count() == 0
