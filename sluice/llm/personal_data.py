"""Personal data in texts: patterns find the plain cases, a random field their disguised repeats.

Addresses, IP numbers, card numbers and phone numbers that follow their pattern are always
reported. A document often repeats them in a form that no pattern accepts: a card number
with a wrong digit, a phone number without its country code, an address with "(at)". Such
mentions are nodes of a conditional random field, in which neighbouring mentions and, however
far apart, similar ones share potentials. Messages passed along these links let a plain
mention decide about its disguised repeats, while other long numbers stay what they are.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.vectors import schema_with_id
from sluice.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
#: Documents used for fitting, at most, and the longest of them in bytes.
TRAINING_ROWS, TRAINING_BYTES = 20_000, 100_000

# Possessive repeats and the checks of what stands before keep every search linear.
_LOCAL, _DOMAIN = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL, _NEXT_EMAIL = re.compile(rf"(?<!{_LOCAL}){_LOCAL}++@{_DOMAIN}"), re.compile(rf"{_LOCAL}++@{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_ADDRESS = re.compile(rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{{1,63}}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{{1,63}})*")
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[ ().+-]{0,2}[0-9])*+")
_MAY_HOLD = r"[0-9@]|\(at\)|\[at\]"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all that follows a pattern, by start; places in code points."""
    out, at = [], 0
    if "@" in text:
        while found := _NEXT_EMAIL.match(text, at) or _EMAIL.search(text, at):
            at = found.end()
            out.append((*found.span(), 0))
    out += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


@dataclass
class Mentions:
    """What may be personal data in one text: places, features as bits, and pairs of similar mentions."""

    spans: list[tuple[int, int]]
    plain: list[int]
    bits: list[int]
    similar: list[tuple[int, int]]


def _keys(text: str) -> list[str]:
    """Similar mentions have one of these in common."""
    if re.search(r"[A-Za-z]", text):
        return [re.sub(r"\((?:at|dot)\)|\[(?:at|dot)\]|[^a-z0-9]", "", text.lower())]
    digits = _digits(text)
    return ["a" + digits[-5:], "b" + digits[-10:-5]]


def _alike(one: str, other: str) -> bool:
    """Whether two mentions differ by their separators, a country code or one digit at most."""
    if re.search(r"[A-Za-z]", one + other):
        return _keys(one) == _keys(other)
    a, b = _digits(one)[::-1], _digits(other)[::-1]
    return abs(len(a) - len(b)) <= 3 and min(len(a), len(b)) >= 7 and sum(x != y for x, y in zip(a, b)) <= 1


def _bits(text: str, plain: int) -> int:
    """The features of a mention, one bit each: its length, its form, and the pattern that it follows (1 to 4, or 0)."""
    digits, groups = len(_digits(text)), re.findall("[0-9]+", text)
    marks = [plain == k for k in range(5)] + [digits <= n for n in (6, 8, 10, 11, 12, 15, 16, 19)]
    marks += [len(groups) == n for n in (1, 2, 3, 4)] + [max(map(len, groups), default=0) <= n for n in (3, 4)]
    marks += [text[:1] == "+", "(" in text, "@" in text, bool(re.search("[A-Za-z]", text)), text.count(".") == 3, True]
    return sum(1 << i for i, mark in enumerate(marks) if mark)


N_BITS = 25


def mentions(text: str, plain: list[tuple[int, int, int]]) -> Mentions:
    """All mentions in a text, in order. Each is linked to the latest earlier one with the same key, if they are alike."""
    found = [m.span() for m in _ADDRESS.finditer(text)] if re.search(r"@|\(at\)|\[at\]", text) else []
    taken = iter([*found, (len(text) + 1, 0)])
    start, end = next(taken)
    for m in _NUMBER.finditer(text):
        while end and end <= m.start():
            start, end = next(taken)
        if m.end() <= start and (m.end() - m.start() >= 7 and (m[0].count(".") == 3 or len(_digits(m[0])) >= 7)):
            found.append(m.span())
    found.sort()
    kinds, at = [], 0
    reach = sorted(plain)
    for start, end in found:
        while at < len(reach) and reach[at][1] <= start:
            at += 1
        over = [k for s, e, k in reach[at:at + len(KINDS)] if s < end and e > start]
        kinds.append(min(over) + 1 if over else 0)
    texts, latest, similar = [text[a:b] for a, b in found], {}, set()
    for i, own in enumerate(texts):
        for key in _keys(own):
            if key in latest and _alike(texts[latest[key]], own):
                similar.add((latest[key], i))
            latest[key] = i
    return Mentions(found, kinds, [_bits(t, k) for t, k in zip(texts, kinds)], sorted(similar))


@dataclass
class Field:
    """Weights of the features by label, and potentials of neighbouring and of similar mentions; label 0 is no personal data."""

    own: np.ndarray
    chain: np.ndarray
    similar: np.ndarray

    def posteriors(self, bits: np.ndarray, chain: np.ndarray, similar: np.ndarray, rounds: int = 12) -> np.ndarray:
        """The label probabilities of all mentions by loopy message passing; links are rows of two places."""
        own = _unpacked(bits) @ self.own
        if not len(chain) + len(similar):
            return _softmax(own)
        links = np.vstack([chain, similar])
        pair = np.vstack([np.broadcast_to(self.chain, (len(chain), *self.chain.shape)), np.broadcast_to(self.similar, (len(similar), *self.similar.shape))])
        source, target, pair = np.append(links[:, 0], links[:, 1]), np.append(links[:, 1], links[:, 0]), np.vstack([pair, pair])
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            belief = own + _summed(target, sent, len(own))
            told = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
            sent = (sent + told - told.max(axis=1, keepdims=True)) / 2
        return _softmax(own + _summed(target, sent, len(own)))


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return (np.asarray(bits, np.int64)[:, None] >> np.arange(N_BITS) & 1).astype(float)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return scores / scores.sum(axis=1, keepdims=True)


def _summed(target: np.ndarray, sent: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(target, column, n) for column in sent.T], axis=1)


def _disguised(text: str, kind: int, rng: random.Random) -> str:
    """A plain mention in a form that its pattern doesn't accept."""
    if kind == 0:
        return text.replace("@", rng.choice(["(at)", " (at) ", "[at]"]))
    if kind == 1:
        return text.replace(".", "-")
    if kind == 3:
        groups = re.findall("[0-9]+", text)
        return rng.choice(["-", " ", "."]).join(groups[1:] if sum(map(len, groups[1:])) >= 7 else groups)
    digits = list(_digits(text))
    at = rng.randrange(len(digits))
    digits[at] = str((int(digits[at]) + rng.randrange(1, 9)) % 10)
    return "".join(digits)


def _lesson(text: str) -> Iterator[tuple[int, int, list[int], list[int]]]:
    """(features, label, labels of the neighbours, labels of similar mentions) of a text's mentions.

    Disguised repeats of its plain mentions are added to the text, and for each some numbers
    that are no personal data: one of the same form with other digits, and others of any form.
    """
    rng = random.Random(zlib.crc32(text.encode()))
    added, base = [], plain_spans(text)
    for start, end, kind in base[:20]:
        repeat = _disguised(text[start:end], kind, rng)
        added.append((repeat, kind + 1))
        if kind:
            added.append((re.sub("[0-9]", lambda _: str(rng.randrange(10)), repeat), 0))
        for _ in range(3):
            groups = (str(rng.randrange(10 ** rng.randrange(1, 9))) for _ in range(rng.randrange(1, 5)))
            added.append((rng.choice(["-", " ", ".", ""]).join(groups), 0))
    rng.shuffle(added)
    labels = {}
    for repeat, label in added:
        text += " ; "
        labels[len(text)] = label
        text += repeat
    found = mentions(text, plain_spans(text))
    truth = [labels.get(start, plain) if not plain else plain for (start, _), plain in zip(found.spans, found.plain)]
    near, alike = [[] for _ in truth], [[] for _ in truth]
    for links, pairs in ((near, zip(range(len(truth)), range(1, len(truth)))), (alike, found.similar)):
        for a, b in pairs:
            links[a].append(truth[b])
            links[b].append(truth[a])
    yield from zip(found.bits, truth, near, alike)


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for text in batch.column(0).to_pylist() for row in _lesson(text)]
        yield pa.RecordBatch.from_pylist([dict(zip(("bits", "label", "near", "alike"), row)) for row in rows], pa.schema(
            {"bits": pa.int64(), "label": pa.int32(), "near": pa.list_(pa.int32()), "alike": pa.list_(pa.int32())}))


def fit(bits: np.ndarray, labels: np.ndarray, near: np.ndarray, alike: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> Field:
    """Potentials that make each label likely given its mention and the labels it is linked to.

    ``near`` and ``alike`` count the linked mentions by label. Without data, nothing is personal
    but what follows a pattern.
    """
    n = len(KINDS) + 1
    x = np.hstack([_unpacked(bits), near, alike])
    weights, speed, truth = np.zeros((x.shape[1], n)), np.full((x.shape[1], n), 1e-8), np.eye(n)[labels]
    for _ in range(rounds if len(x) else 0):
        slope = x.T @ (_softmax(x @ weights) - truth) / len(x) + decay * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    own, chain, similar = np.split(weights, [N_BITS, N_BITS + n])
    if not len(x):
        own[-1, 0] = 5
    return Field(own, (chain + chain.T) / 2, (similar + similar.T) / 2)


def train(documents: DataFrame, rows: int = TRAINING_ROWS) -> Field:
    """A field fitted on at most ``rows`` documents of up to 100,000 bytes, drawn by a hash of the id; no labels are needed."""
    drawn = documents.where(F.col("doc_id").isNotNull()).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi").where(
        F.col("text").rlike(_MAY_HOLD) & (F.octet_length("text") <= TRAINING_BYTES)).select("text")
    found = texts.mapInArrow(_lessons, "bits long, label int, near array<int>, alike array<int>").toArrow()
    n = len(KINDS) + 1
    counts = [np.array([np.bincount(v, minlength=n) for v in found.column(c).to_pylist()], float).reshape(-1, n) for c in ("near", "alike")]
    return fit(found.column("bits").to_numpy(), found.column("label").to_numpy(), *counts)


def all_spans(texts: list[str], field: Field) -> list[list[tuple[int, int, int, bool]]]:
    """(start, end, kind, whether it follows a pattern) of the personal data in each text, by start and kind."""
    plain = [plain_spans(text) for text in texts]
    found = [mentions(text, spans) for text, spans in zip(texts, plain)]
    first = np.cumsum([0, *(len(f.spans) for f in found)])
    out = [[(*span, True) for span in spans] for spans in plain]
    if first[-1]:
        inner = np.setdiff1d(np.arange(first[-1] - 1), first[1:-1] - 1)
        similar = np.array([(a + at, b + at) for f, at in zip(found, first) for a, b in f.similar], np.int64).reshape(-1, 2)
        odds = field.posteriors(np.array([b for f in found for b in f.bits]), np.stack([inner, inner + 1], axis=1), similar)
        label = np.where(odds.max(axis=1) >= 0.5, odds.argmax(axis=1), 0)
        for i in np.flatnonzero(label):
            text = int(np.searchsorted(first, i, "right")) - 1
            at = i - first[text]
            if not found[text].plain[at]:
                out[text].append((*found[text].spans[at], int(label[i]) - 1, False))
    return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in out]


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """doc_id and ``spans`` of each document: an array of (kind, start, end, plain), by start and then kind.

    Places are code points, ends exclusive. ``plain`` marks what follows a pattern; the others are
    disguised repeats, which never overlap a plain span. A null or empty text has no spans;
    repeated rows each get theirs, and other columns don't matter. Texts are read whole, one
    after the other, and time grows in proportion to their length.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "plain": pa.bool_()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                held = np.flatnonzero(np.asarray(pc.fill_null(pc.match_substring_regex(part.column("text"), _MAY_HOLD), False)))
                found = all_spans(part.column("text").take(pa.array(held)).to_pylist(), shared.value)
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for i, of in zip(held, found):
                    spans[i] = [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, b, k, p in of]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, schema_with_id(
        documents, "doc_id", "spans array<struct<kind: string, start: long, end: long, plain: boolean>>"))
