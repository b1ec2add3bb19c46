"""Near-duplicate components against all pairs compared in full."""

import random
import re

from odd_documents import documents, odd_texts, sentence
from sluice.llm.near_duplicates import near_duplicate_components, without_near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def components(texts, size):
    sets, label = [shingles(t, size) for t in texts], list(range(1, len(texts) + 1))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


def near_copies(rng):
    """Texts with copies, chains of small changes, and pairs around the threshold."""
    texts = odd_texts()
    for _ in range(30):
        words = sentence(rng, rng.randrange(8, 80)).split()
        for _ in range(rng.randrange(1, 8)):
            texts.append(" ".join(words))
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    rng.shuffle(texts)
    return texts


def test_same_components_as_all_pairs(spark):
    texts = near_copies(random.Random(4))
    for size in (2, 5):
        found = near_duplicate_components(documents(spark, texts), shingle_words=size).orderBy("doc_id").collect()
        assert ([r.n_shingles for r in found], [r.component_id for r in found]) == components(texts, size)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_component_stays(spark):
    table = documents(spark, ["a b c d e f", "A b c d e f", None, None, "", "x"])
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_no_documents(spark):
    assert near_duplicate_components(documents(spark, ["x"]).limit(0)).count() == 0


def edited(rng, words, edits):
    """The words with some replaced, each in its own tenth of the text."""
    words = list(words)
    for part in rng.sample(range(10), edits):
        words[part * len(words) // 10 + rng.randrange(5, 19)] = f"new{rng.randrange(10**9)}"
    return words


def test_links_in_large_groups(spark):
    """Copies that resemble only their original, and pairs among many texts of one template."""
    rng = random.Random(6)
    original, template = ([f"{kind}{i}" for i in range(240)] for kind in "ot")
    texts = [edited(rng, original, 4) for _ in range(300)]
    texts.insert(170, original)
    for i in range(200):
        texts.append(edited(rng, template, 5))
        if i % 4 == 0:
            texts.append(edited(rng, texts[-1], 1))
    texts = [" ".join(words) for words in texts]
    found = near_duplicate_components(documents(spark, texts)).orderBy("doc_id").collect()
    labels = components(texts, 5)[1]
    assert set(labels[:301]) == {1} and len(set(labels[301:])) > 100
    assert [r.component_id for r in found] == labels
