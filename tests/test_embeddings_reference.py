"""Embedding statistics against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riverbend.plans import embedding_jobs as jobs
from riverbend.plans import embeddings_sql as sql
from tests.compare import duck_rows, spark_rows

CASES = [
    (jobs.embedding_vector_stats, sql.EMBEDDING_VECTOR_STATS),
    (jobs.embedding_position_stats, sql.EMBEDDING_POSITION_STATS),
]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf_dir, job, reference):
    got = sorted(spark_rows(job(spark, sf_dir)), key=lambda r: (r[0], r[1]))
    want = sorted(duck_rows(duck, reference), key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
