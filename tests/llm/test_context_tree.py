"""Context-tree weighting against the textbook recursion, and word scores against counting."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratedig.llm import context_tree as C

TRAIN = ["the cat sat", "The dog  ran\nfast", "", None, "été à la mer 12", "the cat"]
TEST = ["the cat", "xyzzy plugh", "", None, "THE dog sat " * 3000, "été"]


def symbols(text):
    """Each byte with the `DEPTH` before it, nearest first."""
    data = b" " * C.DEPTH + " ".join((text or "").lower().split()).encode() + b"\xff"
    return [(tuple(data[i - C.DEPTH : i][::-1]), data[i]) for i in range(C.DEPTH, len(data))]


def gram(context, byte):
    return sum(b << 8 * i for i, b in enumerate((byte, *context)))


def test_tree_equals_recursion(spark):
    seen, children = Counter(), {}
    for text in TRAIN:
        for context, byte in symbols(text):
            for bit in range(8):
                node, value = byte >> (8 - bit) | 1 << bit, byte >> (7 - bit) & 1
                for depth in range(C.DEPTH + 1):
                    seen[context[:depth], node, value] += 1
                    children.setdefault(context[: depth - 1], set()).add(context[:depth]) if depth else None

    def pair(context, node):
        return seen[context, node, 0], seen[context, node, 1]

    @cache
    def log_weighted(context, node):
        a, b = pair(context, node)
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == C.DEPTH or not a + b:
            return own, own, 0.0
        deeper = sum(log_weighted(c, node)[0] for c in children[context])
        return np.logaddexp(own, deeper) - math.log(2), own, deeper

    def chance(context, node, depth=0, shorter=0.5):
        a, b = pair(context[:depth], node)
        estimate = (b + 0.5) / (a + b + 1) if a + b else shorter
        if depth == C.DEPTH or not a + b:
            return estimate
        _, own, deeper = log_weighted(context[:depth], node)
        stop = 1 / (1 + math.exp(min(deeper - own, 700)))
        return stop * estimate + (1 - stop) * chance(context, node, depth + 1, estimate)

    tree = C.fit(spark.createDataFrame([(t,) for t in TRAIN], "text string"))
    for text in TEST[:2] + TEST[5:]:
        for context, byte in symbols(text):
            expected = 1.0
            for bit in range(8):
                one = chance(context, byte >> (8 - bit) | 1 << bit)
                expected *= one if byte >> (7 - bit) & 1 else 1 - one
            assert tree.log10(np.array([gram(context, byte)], np.uint64))[0] == pytest.approx(math.log10(expected), abs=1e-3)


@pytest.mark.parametrize("contexts", [10, 1000])
def test_bytes_add_up_to_one(spark, monkeypatch, contexts):
    monkeypatch.setattr(C, "CONTEXTS", contexts)
    tree = C.fit(spark.createDataFrame([(t,) for t in TRAIN], "text string"))
    for context, _ in symbols("the cat") + symbols("xyz"):
        assert (10 ** tree.log10(np.array([gram(context, b) for b in range(256)], np.uint64))).sum() == pytest.approx(1, abs=1e-4)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(C, "FREQUENT", 12)
    rows = [(i, t, True) for i, t in enumerate(TRAIN)] + [(None, t, False) for t in TEST]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_known boolean")
    counts = Counter(w for t in TRAIN for w in [*(t or "").lower().split(), None])
    total, bottom = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    tree = C.fit(docs.where("n_known").select("text"))
    found = C.score_texts(docs, F.col("n_known")).collect()
    expected = []
    for i, text, trained in rows:
        words = [*(text or "").lower().split(), None]
        score = tree.log10(np.array([gram(*s) for s in symbols(text)], np.uint64)).sum()
        expected.append((i, trained, len(words), sum(w in counts for w in words), total, sum(math.log10(counts[w] + 1) - bottom for w in words), score))
    by_key = sorted((tuple(r) for r in found), key=lambda r: (str(r[0]), r[2], r[3], round(r[5], 3)))
    expected.sort(key=lambda r: (str(r[0]), r[2], r[3], round(r[5], 3)))
    for a, b in zip(by_key, expected, strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-5)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = C.score_texts(docs, F.lit(False)).first()
    assert row.n_known == row.train_tokens == row.base_score == 0 and row.score == pytest.approx(4 * 8 * math.log10(0.5), rel=1e-4)
    assert C.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_bit_that_very_many_observations_lack():
    """After a hundred million equal bytes another one is unlikely, not impossible."""
    n = 100_000_000
    counts = [(np.array([int.from_bytes(b"a" * (depth + 1))], np.uint64), np.array([n])) for depth in range(C.DEPTH + 1)]
    found = C.ContextTree(counts).log10(np.array([int.from_bytes(b"aaaaa" + bytes([x])) for x in (0x61, 0xE1)], np.uint64))
    assert abs(found[0]) < 1e-6 and -12 < found[1] < -8


def test_rare_contexts_count_in_full(spark, monkeypatch):
    """Scores are the same whether the chances of a context are sent to all workers or joined."""
    docs = spark.createDataFrame([(i, t, i < len(TRAIN)) for i, t in enumerate(TRAIN + TEST)], "doc_id long, text string, learn boolean")

    def scores():
        return [r.score for r in C.score_texts(docs, F.col("learn")).orderBy("id").collect()]

    expected = scores()
    monkeypatch.setattr(C, "CONTEXTS", 10)
    assert scores() == pytest.approx(expected, rel=1e-5)
