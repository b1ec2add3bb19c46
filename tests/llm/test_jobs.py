"""Whole jobs over the smallest tables against plain Python."""

import hashlib
import os

import pytest
from test_personal_data import KINDS, brute_force
from test_vectors import looped

from sluice.llm import jobs
from sluice.sources.warehouse import scan_source


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_personal_data_in_the_documents(spark, folder):
    texts = {r.doc_id: r.text or "" for r in scan_source(spark, "documents", folder).select("doc_id", "text").collect()}
    found = jobs.personal_data_spans(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        spans = brute_force(texts[r.doc_id])
        listed = [f"{KINDS[k]}:{a}:{b}" for a, b, k in spans]
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s[2] == k for s in spans) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_clusters_of_the_embeddings(spark, folder):
    vectors = [(r.vec_id, r.embedding) for r in scan_source(spark, "embeddings", folder).collect()]
    expected, centroids = looped(vectors, 64, 16, 3)
    found = jobs.embedding_clusters(spark, folder).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    for r in found:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
