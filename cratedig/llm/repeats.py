"""Exact repeats removed from texts: passages of `window` words that occur anywhere else.

Every text is indexed by fixed blocks that lie end to end, half a window long, so that every
window holds at least one whole block. All rolling windows of block length, from all
texts, probe that index. A hit says where a longer repeat may lie; it is extended by comparing
the full windows around it, and their union is the maximal repeats of at least `window` words.

Texts are dealt to chunks of a few megabytes by a hash of their id. A chunk sends each
of its distinct probes and windows once, so a passage that very many texts share
costs one entry for each chunk, not for each text. Probes are compared by about 40 bits, which may let
through a false hit; windows by 128 bits.

Null and empty texts have no words. Repeated rows are repeats of each other. Windows
are judged on the given texts, not on what other removals leave.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T

CHUNK_BYTES = 3 << 20
_SECOND_BASE = 0xA24BAED4963EE407
_SENT = "bucket int, chunk int, keys binary"


def _hashes(texts: pa.ChunkedArray) -> tuple[T.Words, np.ndarray]:
    words = T.find_words(texts, T.NOT_SPACE, lower=False)
    return words, T.hash_spans(words.data, words.starts, words.ends)


def _probes(hashes: np.ndarray, first: np.ndarray, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and 31-bit key, as one number, of each rolling block; whether it is one of the index; its place."""
    grams = T.hash_windows(hashes, block)
    at = np.flatnonzero(T.inside(first, block))
    grams = grams[at]
    text = np.searchsorted(first, at, "right") - 1
    keys = (grams & np.uint64(0xFFFFFFFF)) % np.uint64(buckets) << np.uint64(31) | grams >> np.uint64(33)
    return keys, (at - first[text]) % block == 0, at


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, for sorted values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _send(chunk: int, buckets: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row for each bucket, whose numbers are sorted, with its keys as bytes."""
    starts = _runs(buckets)
    ends = np.append(starts[1:], len(buckets))
    parts = [keys[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
    return pa.table({"bucket": buckets[starts].astype(np.int32), "chunk": np.full(len(starts), chunk, np.int32), "keys": pa.array(parts, pa.binary())})


def _return(table: pa.Table, sender: np.ndarray, keys: np.ndarray) -> pa.Table:
    """Keys back to the chunks that sent them."""
    order = np.argsort(sender, kind="stable")
    chunks = table["chunk"].to_numpy()
    return _send(0, chunks[sender[order]], keys[order]).select(["bucket", "keys"]).rename_columns(["chunk", "keys"])


def _received(table: pa.Table, kind: str = "<u8") -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, kind), *(np.frombuffer(k, kind) for k in table["keys"].to_pylist())]))


def _among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept) of every row; kept has the words that are left, joined by one space."""
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, block = max(24, -(-size // CHUNK_BYTES)), (window + 1) // 2
    source = source.select(F.pmod(F.xxhash64("id", F.length("text")), F.lit(chunks)).cast("int").alias("chunk"), "id", "text")

    def probe(table: pa.Table) -> pa.Table:
        words, hashes = _hashes(table["text"])
        keys, indexed, _ = _probes(hashes, words.first, block, chunks)
        # The lowest bit says that the chunk has this block in its index.
        keys = np.sort(keys << np.uint64(1) | indexed)
        keys = keys[np.append(keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1), True)] if len(keys) else keys
        return _send(table["chunk"][0].as_py(), keys >> np.uint64(32), keys.astype("<u4"))

    def meet(table: pa.Table) -> pa.Table:
        """Blocks that one chunk indexes and another has too."""
        parts = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
        keys, sender = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(keys >> 1, kind="stable")
        starts = _runs(keys[order] >> 1)
        sizes = np.diff(np.append(starts, len(keys)))
        hit = order[np.repeat((sizes > 1) & (np.maximum.reduceat(keys[order] & 1, starts) == 1), sizes)]
        bucket = np.uint64(table["bucket"][0].as_py())
        return _return(table, sender[hit], bucket << np.uint64(31) | (keys[hit] >> 1).astype(np.uint64))

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        """The full windows around all hits, with two hashes each."""
        if not len(table):
            return _send(0, np.zeros(0, np.int64), np.zeros(0, np.uint64))
        words, hashes = _hashes(table["text"])
        keys, indexed, at = _probes(hashes, words.first, block, chunks)
        order = np.argsort(keys, kind="stable")
        starts = _runs(keys[order])
        sizes = np.diff(np.append(starts, len(keys)))
        here = np.zeros(len(keys), bool)
        if len(keys):
            here[order] = np.repeat((sizes > 1) & np.maximum.reduceat(indexed[order], starts), sizes)
        hit = np.zeros(len(hashes) + 1, np.int64)
        hit[at[here | _among(keys, _received(hits))] + 1] = 1
        hit = np.cumsum(hit)
        whole = T.inside(words.first, window)
        near = np.flatnonzero(whole & (hit[window - block + 1 :][: len(whole)] > hit[: len(whole)]))
        pairs = np.stack([T.hash_windows(hashes, window)[near], T.hash_windows(hashes, window, _SECOND_BASE)[near]], 1)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        pairs = pairs[_runs(pairs[:, 0])]
        bucket = (pairs[:, 0] % np.uint64(chunks)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return _send(table["chunk"][0].as_py(), bucket[order], pairs[order])

    def compare(table: pa.Table) -> pa.Table:
        """Windows that two chunks have."""
        parts = [np.frombuffer(k, "<u8").reshape(-1, 2) for k in table["keys"].to_pylist()]
        pairs, sender = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        same = (pairs[order][1:] == pairs[order][:-1]).all(1)
        found = order[np.append(same, False) | np.append(False, same)]
        return _return(table, sender[found], pairs[found, 0])

    def remove(table: pa.Table, repeated: pa.Table) -> pa.Table:
        words, hashes = _hashes(table["text"])
        at = np.flatnonzero(T.inside(words.first, window))
        windows = T.hash_windows(hashes, window)[at]
        order = np.argsort(windows, kind="stable")
        starts = _runs(windows[order])
        sizes, here = np.diff(np.append(starts, len(windows))), np.zeros(len(windows), bool)
        here[order] = np.repeat(sizes > 1, sizes)
        gone = T.cover(at[here | _among(windows, _received(repeated))], window, len(hashes))
        data, begin = words.joined()
        data = data[np.repeat(~gone, np.diff(begin))]
        ends = np.concatenate([[0], np.cumsum(T.per_text(np.where(gone, 0, np.diff(begin)), words.first))]).tolist()
        kept = [data[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends, ends[1:])]
        return pa.table({"id": table["id"], "n_words": np.diff(words.first), "n_removed": T.per_text(gone, words.first), "kept": pa.array(kept, pa.string())})

    texts = source.groupBy("chunk")
    hits = texts.applyInArrow(probe, _SENT).groupBy("bucket").applyInArrow(meet, "chunk int, keys binary")
    windows = texts.cogroup(hits.groupBy("chunk")).applyInArrow(extend, _SENT)
    repeated = windows.groupBy("bucket").applyInArrow(compare, "chunk int, keys binary")
    kind = source.schema["id"].dataType.simpleString()
    return texts.cogroup(repeated.groupBy("chunk")).applyInArrow(remove, f"id {kind}, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
