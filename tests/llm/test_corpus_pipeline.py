"""The whole pipeline over a small folder of made-up tables."""

import base64
import random

import numpy as np

import corpus_pipeline
from odd_documents import sentence

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    item, shared = sentence(rng, 30), sentence(rng, 60)
    clean = [sentence(rng, 80) for _ in range(200)]
    toxic = [sentence(rng, 40) + " you worthless idiot " + sentence(rng, 40) for _ in range(100)]
    special = [clean[0], clean[1] + " " + item, clean[2] + " " + shared + " " + sentence(rng, 80), shared + " " + sentence(rng, 80), None, ""]
    texts = clean[3:] + toxic + special
    rows = [(i, text, "en", "site", len(text or "")) for i, text in enumerate(texts)]
    labels = [(i, 1, int(197 <= i < 297)) for i in range(297)]
    tables = {"documents": (rows, DOCUMENTS), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    ranks = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))

    docs = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        docs.setdefault(r.doc_id, []).append((r.start, np.frombuffer(bytes(r.ids), "<u4").astype(np.uint8).tobytes()))
    left = {i: b"".join(part for _, part in sorted(parts))[:-1].decode() for i, parts in docs.items()}
    assert {i for i in range(297) if i in left} == set(range(197))
    assert all(left[i] == texts[i] for i in range(197))
    assert item not in left[298] and left[298].startswith(clean[1])
    assert shared not in left[299] and shared not in left[300]
    assert left[301] == left[302] == ""
