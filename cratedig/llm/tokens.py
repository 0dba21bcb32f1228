"""Token ids of whole texts, for many texts at once.

Byte-level BPE never merges across the places where its split pattern cuts, and it always
cuts before a single space that stands next to a visible ASCII character. Texts are cut at those
spaces, each distinct segment is encoded once, and the ids of
a text are put together from its segments. The ids are those of encoding the text whole.
"""

from __future__ import annotations

import json
import os
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from cratedig.llm import text_arrays as T

#: The pattern by which byte-level BPE splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_VISIBLE = T.byte_table(bytes(range(0x21, 0x7F)))
#: Segments whose ids a worker remembers.
_REMEMBERED = 200_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that $TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """A byte-level BPE tokenizer, read from its JSON text."""

    def __init__(self, definition: str):
        self.definition = definition
        self.known: dict[bytes, list[int]] = {}
        parts = json.loads(definition)
        self.special = [t["content"].encode() for t in parts["added_tokens"]]
        self.fast = self._fast(parts["model"])

    @cached_property
    def tokenizer(self):
        """The tokenizer's own library, loaded when a text needs it."""
        # Spark already runs a worker for each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def _fast(self, model: dict) -> tiktoken.Encoding | None:
        """The same vocabulary in the library that is quicker with single words, if ids follow the order of merges."""
        letters, special = _byte_letters(), {s.decode() for s in self.special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            return None
        ranks = {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in special}
        return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, segments: list[bytes]) -> list[list[int]]:
        new = [s for s in segments if s not in self.known]
        if len(self.known) + len(new) > _REMEMBERED:
            self.known, new = {}, segments
        texts = [s.decode() for s in new]
        together = b"".join(new)
        if self.fast and not any(s in together for s in self.special):
            ids = map(self.fast.encode_ordinary, texts)
        else:
            ids = (e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        self.known.update(zip(new, ids))
        return [self.known[s] for s in segments]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end last. Null is empty."""
        data, bounds = T.text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            seen = _VISIBLE[data]
            cut[1:-2] = (data[1:-1] == 0x20) & (seen[:-2] | seen[2:])
        cut[bounds] = True
        # A space at a text's edge has no neighbour in the next text.
        last = bounds[1:][np.diff(bounds) > 1] - 1
        cut[last] &= ~((data[last] == 0x20) & ~_VISIBLE[data[last - 1]])
        starts = np.flatnonzero(cut[:-1])
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        offsets = np.append(starts, len(data)).astype(np.int64)
        segments = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        kind, pieces = segments.indices.to_numpy(), self._encode(segments.dictionary.to_pylist())
        sizes = np.array([len(p) for p in pieces])
        begin, flat = np.cumsum(sizes) - sizes, np.fromiter(chain.from_iterable(pieces), np.uint32)
        own = sizes[kind]
        total = np.concatenate([[0], np.cumsum(own)])
        ids = flat[np.arange(total[-1]) + np.repeat(begin[kind] - total[:-1], own)]
        return ids, total[np.searchsorted(starts, bounds)]


@cache
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and Python worker."""
    return Encoder(definition)


def definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job starts, so that workers need no such file."""
    return Path(path).read_text(encoding="utf-8")
