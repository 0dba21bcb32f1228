"""Removed passages against looking every window up."""

import random
import re
from collections import Counter

import pytest

from cratedig.llm import repeats as R


def expected(texts, k):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + k]) for w in words for i in range(len(w) - k + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - k + 1) if seen[tuple(w[i : i + k])] > 1 for j in range(i, i + k)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("k", [1, 4, 7, 35])
def test_equals_search(spark, k):
    pick = random.Random(k)

    def fresh(n):
        return [pick.choice("abcdefghé") + str(pick.randint(0, 10**6)) for _ in range(n)]

    shared = [fresh(n) for n in (k - 1, k, k + 1, 2 * k, 80) if n]
    texts = []
    for _ in range(60):
        parts = [pick.choice([fresh(pick.randint(0, 30)), pick.choice(shared)]) for _ in range(pick.randint(1, 5))]
        texts.append(pick.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [None, "", " ", "x " * 500, texts[0], texts[0], "Once " * (k - 1) or None, " ".join(fresh(40_000))]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    found = Counter((r.id, r.n_words, r.n_removed, r.kept) for r in R.remove_repeats(docs, window=k).collect())
    assert found == Counter((i if i % 9 else None, *e) for i, e in enumerate(expected(texts, k)))


def test_empty(spark):
    assert R.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_patterned_words_stay_apart(spark):
    """Words and passages of two parts in mirrored order, which sums over powers cannot tell apart."""
    one = "a"
    while len(one) < 1024:
        one += one.translate({97: 98, 98: 97})
    two = one.translate({97: 98, 98: 97})
    passages = [" ".join(x[:32]) for x in (one, two)]
    texts = [f"{one} " + " ".join(f"w{i}" for i in range(34)), f"{two} " + " ".join(f"w{i}" for i in range(34)), f"1 2 3 {passages[0]}", f"1 2 3 {passages[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in R.remove_repeats(docs).collect()] == [0] * 4
