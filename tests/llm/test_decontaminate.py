"""Benchmark windows against a word-by-word search."""

import re

import pytest

from cratedig.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = " ".join(f"w{i}" for i in range(20))
DOCS = [
    (1, "Intro, " + ITEM.upper().replace(" ", " -- ") + " outro"),
    (2, "short Item here"),
    (3, " ".join(f"w{i}" for i in range(12))),
    (4, None),
    (5, ""),
    (6, ITEM + " " + ITEM),
    (None, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 é"),
    (8, "filler " * 2000 + ITEM),
    (9, "w5 w6"),
    (1, "Intro, " + ITEM),
]
ITEMS = [(10, ITEM), (2, "Short ITEM"), (None, "filler here"), (7, None), (8, "--"), (9, ITEM), (9, "été")]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, hit, items = words(text), set(), set()
    for item, item_text in ITEMS:
        w = words(item_text)
        k = min(13, len(w))
        for window in {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if k else ():
            for i in range(len(own) - k + 1):
                if tuple(own[i : i + k]) == window:
                    hit.update(range(i, i + k))
                    items |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(items)


@pytest.mark.parametrize("block", [1 << 24, 60])
def test_marks_equal_search(spark, monkeypatch, block):
    monkeypatch.setattr(D, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, contamination string").coalesce(1)
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    marked, name = D.mark(docs, bench)
    rows = marked.collect()
    assert name != "contamination" and len(rows) == len(DOCS)
    for row in rows:
        assert (row[name].n_words, row[name].n_hit, row[name].item_ids) == expected(row.text)


def test_removal(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    kept = {r.text for r in D.drop_contaminated(docs, bench).collect()}
    assert kept == {t for _, t in DOCS if not (n := expected_one(t))[1] or 20 * n[1] < n[0]}
    cut = {r.text for r in D.remove_spans(docs, bench).collect()}
    assert {"Intro,  outro", "", " é", None, "", "w5 w6", "filler " * 2000} <= cut
    assert D.drop_contaminated(docs.limit(0), bench).count() == 0
    assert D.drop_contaminated(docs, bench.limit(0)).count() == len(DOCS)


def expected_one(text):
    own, w = words(text), words(ITEM)
    hit = {j for i in range(len(own) - 12) for s in range(8) if own[i : i + 13] == w[s : s + 13] for j in range(i, i + 13)}
    return len(own), len(hit)
