"""Ids put together from segments against encoding each text whole."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from cratedig.llm import tokens
from tests.conftest import data_dir


def test_ids_equal_whole_encoding():
    pick, whole = random.Random(3), Tokenizer.from_file(tokens.tokenizer_path())
    parts = [" ", "  ", "\n", "\t", " ", " ", "\u0085", "a", "don't", "É", "日本", "12", "!!", ".", "'s", "<|endoftext|>", "\x1c", "é", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(4000)] + [None, "", " ", "a ", " a", "  "]
    mirrored = "a"
    while len(mirrored) < 1024:
        mirrored += mirrored.translate({97: 98, 98: 97})
    texts += [mirrored, mirrored.translate({97: 98, 98: 97})]
    texts += pq.read_table(data_dir("sf0.001") + "/documents.parquet")["text"].to_pylist()
    ids, first = tokens.encoder(tokens.definition(tokens.tokenizer_path())).encode(pa.array(texts))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)
