"""Fingerprints and groups against direct computation."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from cratedig.llm import simhash as S
from cratedig.operators.components import connected_components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(values, distance=3):
    """The smallest row that each row reaches, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def _texts():
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["Ab", "cé", "dEf", "g", "hi", "日本"], k=pick.randint(3, 90))) for _ in range(40)]
    for t in texts[:12]:
        texts += [t + " end", t.replace(" ", "\n\t", 2), t]
    return [*texts, None, "", " \n", "One", "one TWO", "x " * 70_000]


def test_fingerprints():
    texts = _texts()
    assert S.fingerprints(pa.array(texts)).tolist() == [fingerprint(t) for t in texts]


def test_local_links(monkeypatch):
    monkeypatch.setattr(S, "_LEAF", 8)
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 64, 120, dtype=np.uint64)
    near = [v ^ np.uint64(1 << int(a) | 1 << int(b)) for v in values[:40] for a, b in rng.integers(0, 64, (3, 2))]
    ball = [np.uint64(1 << int(a) | 1 << int(b)) for a, b in rng.integers(0, 64, (60, 2))]
    values = np.unique(np.array([*values, *near, *ball], np.uint64))
    assert S.local_links(values).tolist() == reach(values.tolist())


def test_groups(spark, monkeypatch):
    monkeypatch.setattr(S, "SAMPLE", 50)
    texts = _texts()
    rows = [(len(texts) - i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[0], "x"), (None, "nobody else has this", "x")], "doc_id long, text string, component string")
    found = {(r.id, r.component) for r in S.near_duplicate_groups(docs).collect()}
    rows.sort()
    label = reach([fingerprint(t) for _, t, _ in rows])
    expected = {(i, rows[label[k]][0]) for k, (i, _, _) in enumerate(rows)}
    assert found - expected == {(None, dict(expected)[len(texts)]), (None, None)} and expected <= found
    kept = S.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {b for _, b in expected} | {None}
    assert S.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100 + i, 200) for i in range(30)] + [(7, 7), (300, 301), (300, 301)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 100, 300: 300, 301: 300}


def test_keep_first_of_repeated_and_null_ids(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (5, "a b c d"), (None, "w x y z"), (None, "w x y z"), (7, "other words stand here"), (7, "and again quite others")]
    kept = S.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame([rows[0], rows[4], *rows[6:]], "doc_id long, text string").collect())
