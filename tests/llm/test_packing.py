"""Packed pieces must give every document back, and waste little."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cratedig.llm import packing as P
from cratedig.llm import tokens


def best_fit(sizes, length):
    """Sequences that best-fit decreasing opens, piece by piece."""
    gaps = []
    for s in sorted(sizes, reverse=True):
        fits = [g for g in gaps if g >= s]
        gap = min(fits) if fits else length
        if fits:
            gaps.remove(gap)
        gaps.append(gap - s)
    return len(gaps)


def test_plan_equals_piecewise_best_fit():
    pick = random.Random(2)
    for length in (10, 64, 200):
        sizes = [min(length, int(pick.expovariate(5 / length)) + 1) for _ in range(600)]
        runs = P.plan({s: sizes.count(s) for s in set(sizes)}, length)
        used = {s + i for n, s, _ in runs for i in range(n)}
        assert sum(n for n, _, _ in runs) == len(sizes)
        assert len(used) <= best_fit(sizes, length) and used == set(range(len(used)))
    assert P.plan({}) == []


def test_round_trip(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(["one", "zwei", "три", "…"], k=pick.randint(0, 60))) for _ in range(80)] + [None, "", "again"] * 3 + ["long " * 5000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    packed = P.pack(P.pieces(docs, "doc_id", "text", tokens.tokenizer_path(), 64, with_ids=True), 64).collect()
    whole = Tokenizer.from_file(tokens.tokenizer_path())
    found, places = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.id, r.piece)):
        assert r.start == len(found[r.id]) and r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.piece == 0 or r.length == 64
        found[r.id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert found == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    for spans in places.values():
        end = 0
        for offset, size in sorted(spans):
            assert offset == end
            end += size
        assert end <= 64
    assert len(places) <= 1.05 * math.ceil(sum(map(len, found.values())) / 64) + 1
    assert P.pack(P.pieces(docs.limit(0), "doc_id", "text", tokens.tokenizer_path())).count() == 0


def test_sequences(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d"), (None, "e")], "doc_id long, text string")
    packed = P.pack(P.pieces(docs, "doc_id", "text", tokens.tokenizer_path(), with_ids=True))
    (only,) = P.sequences(packed).collect()
    assert only.ids == [i for r in sorted(packed.collect(), key=lambda r: r.offset) for i in r.ids] and only.ids.count(0) == 3
