"""Benchmark text in documents against a search for every window."""

import random
import re

from odd_documents import documents, odd_texts, sentence
from sluice.llm.decontamination import benchmark_overlaps, decontaminate

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def made(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, rng.choice([3, 9, 10, 11, 40]))) for i in range(30)]
    items += [(30, items[4][1]), (31, None), (32, ""), (33, "river stone light"), (34, "one two one two one two one two one two one two")]
    texts = odd_texts()[:9]
    for _ in range(80):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            words = (items[rng.randrange(31)][1] or "").split()
            at = rng.randrange(len(words) or 1)
            parts += [sentence(rng, rng.randrange(5)), " ".join(words[at:at + rng.randrange(30)]).upper()]
        texts.append(", ".join(parts))
    texts.append("one two " * 20)
    return items, texts, spark.createDataFrame(items, "item_id long, text string")


def test_same_hits_as_every_window(spark):
    items, texts, benchmark = made(spark)
    for block_words in (10**6, 300):
        found = benchmark_overlaps(documents(spark, texts), benchmark, window=10, block_words=block_words).orderBy("doc_id").collect()
        assert len(found) == len(texts)
        for r, text in zip(found, texts):
            assert (r.n_words, r.n_hit, list(r["items"])) == expected(text, items, 10), text


def test_passages_are_cut(spark):
    items, texts, benchmark = made(spark)
    passage = items[4][1] if len(items[4][1].split()) >= 10 else next(t for _, t in items if t and len(t.split()) >= 10)
    clean = "These words stand in no item of the benchmark, so that they all stay where they are, every one of them, to the last."
    table = documents(spark, [clean, clean + " " + passage[:len(passage)] + " end.", passage, None])
    kept = {r.doc_id: r.text for r in decontaminate(table, benchmark, most_covered=0.7).collect()}
    assert kept[1] == clean and kept[2] == clean + "  end." and 3 not in kept and kept[4] is None


def test_empty_tables(spark):
    _, texts, benchmark = made(spark)
    assert benchmark_overlaps(documents(spark, ["x"]).limit(0), benchmark).count() == 0
    assert benchmark_overlaps(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0
