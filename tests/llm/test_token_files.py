"""Token files against encoding one document after another."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cratedig.llm import token_files as TF
from cratedig.llm import tokens


def test_planes():
    for ids in ([0], [1, 2, 300], [70_000, 5], [2**32 - 1, 0], list(range(1000))):
        assert TF.from_planes(TF.to_planes(np.array(ids, np.uint32)), len(ids)).tolist() == ids


@pytest.mark.parametrize("block", [7, 100, 15_000, 1 << 16])
def test_round_trip(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(TF, "PART_BYTES", 20_000)
    pick = random.Random(block)
    texts = [" ".join(pick.choices(["low", "tide", "été", "雨", "12", "\n"], k=pick.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "word " * 20_000, "x" * 30_000] + [texts[0]] * 50
    rows = [(i if i % 11 else None, t, "x") for i, t in enumerate(texts)] + [(8, "again", "x")]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    TF.write_tokens(docs, scratch + "/t", "doc_id", "text", tokens.tokenizer_path(), block=block)
    found = sorted(TF.read_tokens(spark, scratch + "/t", with_ids=True).collect(), key=lambda r: r.start)
    whole, at, corpus = Tokenizer.from_file(tokens.tokenizer_path()), 0, []
    expected = sorted((-1 if i is None else i, whole.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((-1 if r.id is None else r.id, r.ids) for r in found) == expected
    assert [-1 if r.id is None else r.id for r in found] == [i for i, _ in expected]
    for r in found:
        assert (r.start, r.length, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        at, corpus = at + r.length, corpus + r.ids
    for start, length in ((0, 1), (5, 300), (at - 10, 50), (at // 2, 7), (at, 5)):
        assert TF.read_span(spark, scratch + "/t", start, length, block).tolist() == corpus[start : start + length]


def test_empty(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    TF.write_tokens(docs, scratch + "/t", "doc_id", "text", tokens.tokenizer_path())
    assert TF.read_tokens(spark, scratch + "/t").count() == 0 and len(TF.read_span(spark, scratch + "/t", 0, 5)) == 0
