"""Shards are balanced, complete and keep equal texts together."""

import random
import zlib
from collections import Counter, defaultdict

from odd_documents import documents, odd_texts, sentence
from sluice.llm.sharding import shard_documents


def test_all_rows_in_balanced_shards(spark):
    rng = random.Random(1)
    texts = odd_texts()[:9] + [sentence(rng, rng.randrange(1, 120)) for _ in range(3000)] + ["copied text"] * 900 + [sentence(rng, 50)] * 20
    found = shard_documents(documents(spark, texts), shards=8).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, len(texts) + 1))
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        data = (texts[r.doc_id - 1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    counts = [len(s) for s in slots.values()]
    assert max(counts) < 1.05 * min(counts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only the text with more rows than a shard's share is divided.
    assert [data for data, shards in homes.items() if len(shards) > 1] == [b"copied text"]


def test_few_or_no_documents(spark):
    assert shard_documents(documents(spark, ["x", None]), shards=8).count() == 2
    assert shard_documents(documents(spark, ["x"]).limit(0), shards=8).count() == 0
