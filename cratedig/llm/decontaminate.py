"""Benchmark decontamination: find, and remove, training text that repeats test items.

A window is `n` consecutive words of a benchmark item; an item of fewer words is
one window. The windows' hashes are broadcast and looked up at every position of
every document, and a hit counts only after its words were compared. Benchmarks
over `BLOCK_BYTES` are split: each block of items is broadcast on its own and
scans the documents in turn. After every `BLOCKS_AT_ONCE` blocks the marks are written, so
that what the workers of one task hold stays bounded however large the benchmark is.

Null and empty texts have no words and are never contaminated. Items without
words match nothing; items with a null id mark words but are not named.
Other columns pass through untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T
from cratedig.llm.columns import unused_name
from cratedig.workspace import shared_dir

#: Text of benchmark items that is broadcast at once.
BLOCK_BYTES = 16 << 20
BLOCKS_AT_ONCE = 4
_FILTER_BITS = 20


class _Index:
    """Hashes of a block's windows by length, with the place of each to compare words."""

    def __init__(self, ids: list[str | None], texts: pa.Array, n: int):
        self.ids, self.words = ids, T.find_words(texts, T.LETTER_OR_DIGIT, lower=True)
        first, hashes = self.words.first, T.hash_spans(self.words.data, self.words.starts, self.words.ends)
        counts, self.by_length = np.diff(first), {}
        for k in np.unique(np.minimum(counts, n)).tolist():
            if not k:
                continue
            at = np.concatenate([np.arange(first[i], first[i + 1] - k + 1) for i in np.flatnonzero(np.minimum(counts, n) == k)])
            found = T.hash_windows(hashes, k)[at]
            order = np.argsort(found, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[found >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[k] = seen, found[order], at[order]

    def hits(self, words: T.Words) -> Iterator[tuple[int, int, list[int]]]:
        """Start, length and items of each window that occurs in the texts of `words`."""
        hashes = T.hash_spans(words.data, words.starts, words.ends)
        known: dict[tuple[int, bytes], list[int]] = {}
        for k, (seen, found, at) in self.by_length.items():
            g = T.hash_windows(hashes, k)
            maybe = np.flatnonzero(seen[g >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(found, g[maybe], "left"), np.searchsorted(found, g[maybe], "right")
            alone = T.inside(words.first, k)[maybe] & (high > low)
            for p, a, b in zip(maybe[alone].tolist(), low[alone].tolist(), high[alone].tolist()):
                text = words.text(p, p + k)
                if (items := known.get((k, text))) is None:
                    same = [q for q in at[a:b].tolist() if self.words.text(q, q + k) == text]
                    items = known[k, text] = sorted(set((np.searchsorted(self.words.first, same, "right") - 1).tolist()))
                if items:
                    yield p, k, items


def _indexes(benchmark: DataFrame, item_id: str, text: str, n: int) -> Iterator[_Index]:
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        yield _Index(part["id"].to_pylist(), part["text"].combine_chunks(), n)


def mark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", n: int = 13) -> tuple[DataFrame, str]:
    """`docs` with one more column, whose name is also returned: a struct of
    n_words, n_hit (words inside any window that occurs), item_ids (sorted as
    strings) and clean_text (the text without the hit words and what lies between them; null if nothing is hit).
    """
    spark: SparkSession = docs.sparkSession
    out = unused_name(docs, "contamination")
    kind = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:binary,clean_text:string>"
    marked = docs.withColumn(out, F.lit(None).cast(kind))
    schema, at = marked.schema, docs.columns.index(text)
    for block, index in enumerate(_indexes(benchmark, item_id, item_text, n)):
        if block and block % BLOCKS_AT_ONCE == 0:
            shared_dir(spark)
            marked = marked.checkpoint()
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in T.slices(batches, at):
                yield _scan(batch, at, shared.value)

        marked = marked.mapInArrow(scan, schema)
    return marked, out


def _scan(batch: pa.RecordBatch, at: int, index: _Index) -> pa.RecordBatch:
    """Add one index's hits to those that the last column has from earlier blocks."""
    words = T.find_words(batch.column(at), T.LETTER_OR_DIGIT, lower=True)
    raw, bounds = T.text_bytes(batch.column(at))
    first, before = words.first, batch.column(batch.num_columns - 1)
    items: dict[int, set[str]] = {}
    starts, lengths = [], []
    for row, old in enumerate(before.to_pylist() if before.null_count < len(before) else ()):
        spans = np.frombuffer(old["spans"] or b"", np.int64).reshape(-1, 2)
        starts += (spans[:, 0] + first[row]).tolist()
        lengths += spans[:, 1].tolist()
        items[row] = set(old["item_ids"])
    for p, k, found in index.hits(words):
        starts.append(p)
        lengths.append(k)
        items.setdefault(int(np.searchsorted(first, p, "right")) - 1, set()).update(index.ids[i] for i in found if index.ids[i] is not None)
    hit = T.cover(np.array(starts, np.int64), np.array(lengths, np.int64), int(first[-1]))
    counts, n_hit = np.diff(first), T.per_text(hit, first)
    edge = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    runs = np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)], 1)
    spans, clean = [None] * len(batch), [None] * len(batch)
    for row in np.flatnonzero(n_hit).tolist():
        # A run can go on into the next text: both are hit up to their edge.
        own = np.clip(runs[(runs[:, 1] > first[row]) & (runs[:, 0] < first[row + 1])], first[row], first[row + 1])
        spans[row] = np.stack([own[:, 0] - first[row], own[:, 1] - own[:, 0]], 1).tobytes()
        cuts = [bounds[row], *np.stack([words.starts[own[:, 0]], words.ends[own[:, 1] - 1]], 1).ravel().tolist(), bounds[row + 1]]
        clean[row] = b"".join(raw[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()
    kind = batch.schema.field(batch.num_columns - 1).type
    columns = [pa.array(counts), pa.array(n_hit), pa.array([sorted(items.get(i, ())) for i in range(len(batch))], pa.list_(pa.string())), pa.array(spans, pa.binary()), pa.array(clean, pa.string())]
    new = pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, kind)], fields=list(kind))
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], new], schema=batch.schema)


def is_contaminated(mark: str, share: int = 20) -> F.Column:
    """Whether at least one word in `share` lies in a benchmark window."""
    hit = F.col(f"`{mark}`.n_hit")
    return (hit > 0) & (hit * share >= F.col(f"`{mark}`.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """`docs` without the contaminated documents; the others stay as they are."""
    marked, name = mark(docs, benchmark, **options)
    return marked.where(~is_contaminated(name)).drop(name)


def remove_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All of `docs`, with every passage that benchmark windows cover cut out of the text."""
    marked, name = mark(docs, benchmark, text=text, **options)
    return marked.withColumn(text, F.coalesce(F.col(f"`{name}`.clean_text"), F.col(f"`{text}`"))).drop(name)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which: 13-word windows, one word in 20."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    marked, name = mark(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    items = F.col(f"{name}.item_ids")
    return marked.select(
        "doc_id",
        f"{name}.n_words",
        f"{name}.n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        is_contaminated(name).alias("contaminated"),
    )
