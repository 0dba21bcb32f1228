"""Totals after changes against counting the documents that are left."""

import pytest
from tokenizers import Tokenizer

from cratedig.llm import token_counts as C
from cratedig.llm import tokens

SCHEMA = "change string, source string, lang string, tokenizer string, n_tokens long, old_tokens long, tokens string"


def totals(rollup):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in rollup.totals().collect()}


def test_changes_and_repeats(spark, scratch):
    rollup = C.TokenRollup(spark, scratch + "/rollup")
    assert totals(rollup) == {}

    def batch(*rows):
        return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)

    first = batch(("insert", "a", "en", "t", 5, None), ("insert", "a", "en", "t", 7, None), ("insert", None, None, "t", None, None), ("insert", "b", "de", "t", 1, None))
    assert rollup.commit("1", first) and not rollup.commit("1", first)
    assert rollup.commit("2", batch(("delete", "a", "en", "t", 5, None), ("revise", "a", "en", "t", 10, 7), ("delete", "b", "de", "t", 1, None)))
    assert rollup.commit("3", first.limit(0))
    expected = {("a", "en", "t"): (1, 10), (None, None, "t"): (1, 0)}
    assert totals(rollup) == totals(C.TokenRollup(spark, scratch + "/rollup")) == expected
    with pytest.raises(Exception, match="unknown change"):
        rollup.commit("4", batch(("replace", "a", "en", "t", 5, None)))
    assert totals(rollup) == expected


def test_interrupted_attempt_is_not_counted(spark, scratch):
    rollup = C.TokenRollup(spark, scratch + "/rollup")
    spark.createDataFrame([("0", "a", "en", "t", 1, 9)], C._DELTAS).write.mode("append").parquet(rollup.root + "/deltas")
    assert totals(rollup) == {}


def test_lengths(spark):
    texts = ["Hello there", None, "", "día  日本 " * 3000]
    docs = spark.createDataFrame([(t, "s", None) for t in texts], "text string, source string, lang string")
    whole = Tokenizer.from_file(tokens.tokenizer_path())
    found = [r.n_tokens for r in C.token_lengths(docs, "text", tokens.tokenizer_path()).collect()]
    assert sorted(found) == sorted(len(whole.encode(t or "").ids) for t in texts)
