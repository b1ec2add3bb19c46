"""Packed windows give every document back, id by id."""

import base64
import random
from collections import defaultdict

import numpy as np
import pytest

from odd_documents import documents, odd_texts, sentence
from sluice.llm.packing import SumOfSquaresPacker, encoding, pack_documents, token_ids


@pytest.fixture(scope="session")
def byte_ranks(tmp_path_factory):
    """A made-up vocabulary in which every byte is its own token."""
    path = tmp_path_factory.mktemp("ranks") / "bytes.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    return str(path)


def test_round_trip(spark, byte_ranks):
    rng = random.Random(1)
    texts = odd_texts() + [sentence(rng, rng.randrange(1, 60)) for _ in range(400)] + ["<|endoftext|>"]
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark, texts), byte_ranks, size=256, end_id=1).collect():
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, len(ids)))
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts, 1):
        ids = []
        for start, part, total in sorted(pieces[i]):
            assert start == len(ids)
            ids += part
        assert len(ids) == total
        assert ids == ([50256] if text == "<|endoftext|>" else list((text or "").encode())) + [1]
    for parts in windows.values():
        full = 0
        for offset, length in sorted(parts):
            assert offset == full
            full += length
        assert full <= 256 and full & (full - 1) == 0


def test_a_place_with_the_least_sum_of_squares():
    rng, packer = random.Random(2), SumOfSquaresPacker(64)
    for n in range(500):
        length, before = rng.randrange(1, 64), packer.levels[:64].copy()
        packer.place((n, 0, np.zeros(length, np.uint32), length))
        sums = []
        for level in range(65 - length):
            after = before.copy()
            if level and not after[level]:
                continue
            after[level] -= level > 0
            if level + length < 64:
                after[level + length] += 1
            sums.append(int((after**2).sum()))
        assert int((packer.levels[:64]**2).sum()) == min(sums)


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "a\n" + "\n " * 600_000 + "\tb c" + " " * 20_000])
def test_very_long_blank_runs(byte_ranks, text):
    assert token_ids(encoding(byte_ranks), text) == list(text.encode())


def test_no_documents_and_a_wrong_size(spark, byte_ranks):
    assert pack_documents(documents(spark, ["x"]).limit(0), byte_ranks).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, ["x"]), byte_ranks, size=1000)
