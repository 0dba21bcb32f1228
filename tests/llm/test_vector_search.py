"""Bit-sliced search against scoring every pair."""

import math
import random

from cratedig.llm import vector_search as V


def brute_force(rows, queries, k):
    def whole(v):
        return None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(1024 * x) for x in v]

    rows = [(i, w) for i, v in rows if i is not None and (w := whole(v)) is not None]
    found = set()
    for q, v in queries:
        if q is not None and (w := whole(v)) is not None:
            scores = sorted((-sum(a * b for a, b in zip(w, x)), i) for i, x in rows if i != q)[:k]
            found |= {(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)}
    return found


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_ROWS", 150)
    monkeypatch.setattr(V, "BLOCK_QUERIES", 20)
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(12)]) for i in range(500)]
    rows += [(1000 + i, rows[5][1]) for i in range(60)]
    rows += [(2001, None), (2002, [None] * 12), (2003, [math.nan] * 12), (2004, [math.inf] * 12), (2005, []), (2006, [9.5, -3.0]), (2007, [0.0] * 12), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    queries = [(i, v) for i, v in rows if i is None or i % 10 == 5 or i > 2000]
    asked = spark.createDataFrame(queries, vectors.schema)
    for k in (1, 10):
        assert {tuple(r) for r in V.top_k(vectors, asked, k).collect()} == brute_force(rows, queries, k)
    assert V.top_k(vectors.limit(0), asked).count() == 0 and V.top_k(vectors, asked.limit(0)).count() == 0
    few = vectors.where("vec_id < 4")
    assert {tuple(r) for r in V.top_k(few, few).collect()} == brute_force(rows[:4], rows[:4], 10)
