"""Word-first language identification on a few sentences written for the test."""

import math

from cratedig.llm import language as L

TRAIN = [
    ("the cat sat on the mat and the dog ran with the ball", "en"),
    ("this is the house that they built when it was warm", "en"),
    ("die katze saß auf der matte und der hund lief mit dem ball", "de"),
    ("das ist das haus das sie gebaut haben als es schön war", "de"),
    ("кошка сидела на ковре", "ru"),
    ("no label", None),
    (None, "en"),
]


def test_words_then_grams(spark):
    model = L.fit(spark.createDataFrame(TRAIN, "text string, lang string"))
    rows = [
        (1, "The dog and the ball", "en"),
        (2, "DER HUND und das Haus", "de"),
        (3, "schönste katzen häuser", "de"),
        (4, "собака сидит", "ru"),
        (5, None, "und"),
        (6, "", "und"),
        (7, "123 -- 4!", "und"),
        (None, "the the the", "en"),
        (8, "the cat " * 100_000, "en"),
        (8, "the cat " * 100_000, "en"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = L.add_language(docs, model).collect()
    assert [r.lang_pred for r in found] == [r.n for r in found] and len(found) == len(rows)
    assert all(0 <= r.score <= 1 for r in found)


def test_known_word_score_is_its_log_frequency(spark):
    model = L.fit(spark.createDataFrame([("a a b", "x"), ("a b b b", "y")], "text string, lang string"))
    found = L.add_language(spark.createDataFrame([("a",)], "text string"), model).first()
    x, y = 2.5 / 4.0, 1.5 / 5.0
    assert found.lang_pred == "x" and math.isclose(found.score, x / (x + y), rel_tol=1e-5)


def test_no_training_rows(spark):
    model = L.fit(spark.createDataFrame([], "text string, lang string"))
    assert L.add_language(spark.createDataFrame([("a",)], "text string"), model).first().lang_pred == "und"


def test_rare_language_is_learned(spark, scratch):
    rows = [(i, "the cat and the dog", "en") for i in range(2_000)] + [(i, "кошка сидела на ковре", "ru") for i in range(2_000, 2_008)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.lang_pred for r in L.document_languages(spark, scratch, sample_rows=20).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_each_language_keeps_its_words(spark):
    model = L.fit(spark.createDataFrame([("a b a b a b", "x"), ("c d", "y")], "text string, lang string"), table_rows=2)
    assert model.languages == ["x", "y"] and len(model.words.keys) == 4
