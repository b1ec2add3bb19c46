"""Personal data against the patterns as they stand, and disguised repeats that were held out."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm.personal_data import KINDS, _disguised, find_personal_data, passes_luhn, plain_spans, train

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def brute_force(text):
    """The patterns in their plainest form."""
    out = [(*m.span(), 0) for m in re.finditer(EMAIL, text)]
    out += [(*m.span(), 1) for m in re.finditer(IP, text) if max(int(p) for p in m[0].split(".")) <= 255]
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


@settings(max_examples=3000, deadline=None)
@given(st.text(alphabet="a0159@..+-- _(%é٣", max_size=40))
def test_patterns_on_odd_texts(text):
    assert plain_spans(text) == brute_force(text)


def test_check_digits():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "+", "+1", "a@", "1.", "@", "(", "a.", "1@a.b", "+1 (2) "])
def test_long_texts_take_time_in_proportion(piece):
    began = time.time()
    plain_spans(piece * (400_000 // len(piece)))
    assert time.time() - began < 5


def made_up(rng, kind):
    """Invented addresses and numbers that follow the patterns."""
    if kind == 0:
        return f"{rng.choice('abcdefgh')}{rng.randrange(10**5)}@mail{rng.randrange(9)}.example.com"
    if kind == 1:
        return ".".join(str(rng.randrange(100, 256)) for _ in range(4))
    if kind == 3:
        return f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    while not passes_luhn(card := str(rng.randrange(10**15, 10**16))):
        pass
    return card


def test_disguised_repeats_are_found_and_other_numbers_are_not(spark):
    rng = random.Random(11)
    words = "the of a letter came on monday and went back".split()

    def text(*held):
        parts = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(len(held) + 1)]
        return " ".join(x for pair in zip(parts, [*held, ""]) for x in pair)

    plain = [text(made_up(rng, i % 4)) for i in range(400)] + [text(str(rng.randrange(10**15, 10**16))) for _ in range(100)]
    field = train(spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string"))
    held_out, expected = [], []
    for i in range(400):
        kind = i % 4
        one = made_up(rng, kind)
        other = _disguised(one, kind, rng) if i % 8 < 4 else re.sub("[0-9]", lambda _: str(rng.randrange(10)), _disguised(one, kind, rng))
        held_out.append(text(one, other) + " 2026-01-05")
        # An address with "(at)" is one, whether it repeats another or not.
        expected.append((KINDS[kind], other) if i % 8 < 4 or kind == 0 else None)
    held_out += [None, "", "no number", "at 12:30 in 1999"]
    rows = [(i, t, "x") for i, t in enumerate(held_out)] * 2
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), field).collect()
    assert len(found) == len(rows)
    right = 0
    for r in found:
        text_ = held_out[r.doc_id] or ""
        assert [(s.start, s.end, KINDS.index(s.kind)) for s in r.spans if s.plain] == brute_force(text_)
        added = [(s.kind, text_[s.start:s.end]) for s in r.spans if not s.plain]
        right += added == ([expected[r.doc_id]] if r.doc_id < 400 and expected[r.doc_id] else [])
    assert right / len(rows) > 0.95


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    field = train(empty)
    assert find_personal_data(empty, field).count() == 0
    row = find_personal_data(spark.createDataFrame([(None, "a@b.c and 1234567890")], "doc_id long, text string"), field).first()
    assert row.doc_id is None and [s.kind for s in row.spans] == ["email"]
