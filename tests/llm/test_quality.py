"""The rule ensemble on texts made up for the test."""

import random

from cratedig.llm import quality as Q


def _texts(n, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 8))) for _ in range(pick.randint(5, 60))]
        bad = i % 3 == 0
        rows.append((i, " ".join(w.upper() + "!!" if i % 2 else words[0] for w in words) if bad else " ".join(words) + ".", int(not bad)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    model = Q.fit(spark.createDataFrame(_texts(300, 1), "id long, text string, label int").drop("id"))
    assert 0 < len(model.weights) < 100
    rows = [(i, t, y, "clash") for i, t, y in _texts(150, 2)] + [(None, None, None, "x"), (7, "", None, "x"), (8, "long text " * 50_000, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, `text statistics` string")
    scored = Q.score_documents(docs, model)
    assert scored.columns == [*docs.columns, "score"]
    found = scored.collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= Q.THRESHOLD) == bool(r.label) for r in found if r.label is not None) >= 0.97 * 151


def test_missing_classes(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), (None, None)], "text string, label int")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert Q.score_documents(docs, Q.fit(rows)).first().score > 0.99
    assert Q.score_documents(docs, Q.fit(rows.limit(0))).first().score == 0.5


def test_paths_of_a_described_forest():
    tree = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 1.5)\n     If (feature 1 > 2.0)\n      Predict: 0.0\n     Else (feature 1 <= 2.0)\n      Predict: 1.0\n    Else (feature 0 > 1.5)\n     Predict: 1.0"
    a, b, c, d = ("x", False, 1.5), ("y", True, 2.0), ("y", False, 2.0), ("x", True, 1.5)
    assert set(Q._paths(tree, ["x", "y"])) == {(a,), (a, b), (a, c), (d,)}


def test_fold(spark):
    import zlib

    rows = spark.range(50).withColumn("h", Q.held_out("id")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
    assert spark.sql("select cast(null as bigint) as id").select(Q.held_out("id")).first()[0] is False
