"""Exact top-k search by inner product over a bit-sliced index.

Vectors become whole numbers, floor(scale * x). A block of vectors stores the upper bits of
each attribute as slices: one bitmap over its rows for every attribute and bit. A query adds the
slices that the bits of its own values select, with carry-save additions on whole bitmaps,
which gives every row's approximate score, again as slices. Going down from the most
significant slice finds the k-th best of these; only rows that the cut-off bits could
lift over it are then scored exactly.

Vectors that are null, or hold null or non-finite components, take no part; missing
components of shorter vectors are 0. Ties go to the smaller id. Scores must fit a 64-bit integer.
Rows meet queries block by block: both tables may be of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of one index block, and queries that meet it at once.
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 4_096
SLICES = 5


def _integers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """The vectors as rows of whole numbers, filled up with zeros."""
    rows = vectors.combine_chunks()
    sizes = rows.value_lengths().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * rows.flatten().to_numpy().astype(np.float64))
    return out


def _add(planes: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps of given weights (powers of two): one bitmap for each bit of the sum, lowest first."""
    total, weight = [], 0
    while weight <= max(planes):
        rows = planes.pop(weight, None)
        while rows is not None and len(rows) > 1:
            if len(rows) == 2:
                a, b = rows
                new, carry = (a ^ b)[None], (a & b)[None]
            else:
                n = len(rows) // 3
                a, b, c = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
                either = a ^ b
                new, carry = np.concatenate([either ^ c, rows[3 * n :]]), a & b | either & c
            rows = new
            planes[weight + 1] = np.concatenate([planes[weight + 1], carry]) if weight + 1 in planes else carry
        total.append(rows[0] if rows is not None else None)
        weight += 1
        if not planes:
            break
    return total


class BitSlicedIndex:
    """Slices of a block of whole-number vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        low = values.min(initial=0)
        self.shift = max(0, int(values.max(initial=0) - low).bit_length() - SLICES)
        upper = (values - low) >> self.shift
        n = -(-len(ids) // 64) * 64
        self.rows = np.packbits(np.arange(n) < len(ids)).view(np.uint64)
        bits = np.zeros((values.shape[1], SLICES, n), np.uint8)
        bits[:, :, : len(ids)] = (upper.T[:, None] >> np.arange(SLICES)[:, None]) & 1
        slices = np.packbits(bits, axis=2).view(np.uint64)
        # Negative query values add what the attribute lacks to its maximum.
        self.slices = np.stack([slices, ~slices])

    def _scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the approximate scores, lowest first."""
        size, planes = np.abs(query), {}
        for bit in range(int(size.max(initial=0)).bit_length()):
            chosen = np.flatnonzero(size >> bit & 1)
            for b in range(SLICES if len(chosen) else 0):
                planes.setdefault(bit + b, []).append(self.slices[(query[chosen] < 0).astype(int), chosen, b])
        return _add({w: np.concatenate(p) for w, p in planes.items()}) if planes else []

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the k best."""
        scores = [np.zeros_like(self.rows) if s is None else s for s in self._scores(query)]
        sure, open_, limit = np.zeros_like(self.rows), self.rows, 0
        if len(self.ids) > k:
            for bit in range(len(scores) - 1, -1, -1):
                better = sure | open_ & scores[bit]
                if int(np.bitwise_count(better).sum()) >= k:
                    open_, limit = open_ & scores[bit], limit | 1 << bit
                else:
                    sure, open_ = better, open_ & ~scores[bit]
        limit = max(0, limit - (int(np.abs(query).sum()) if self.shift else 0))
        above, equal = np.zeros_like(self.rows), self.rows
        for bit in range(len(scores) - 1, -1, -1):
            if limit >> bit & 1:
                equal = equal & scores[bit]
            else:
                above, equal = above | equal & scores[bit], equal & ~scores[bit]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8)))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own."""
        width = max(len(query), self.values.shape[1])
        query = np.pad(query, (0, width - len(query)))[: self.values.shape[1]]
        rows = self.candidates(query, k + int((self.ids == query_id).sum()))
        rows = rows[self.ids[rows] != query_id]
        scores = self.values[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of `vectors` for each of `queries`, both (id, vector)."""

    def clean(df: DataFrame) -> DataFrame:
        df = df.toDF("id", "vector").select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))

    vectors, queries = clean(vectors), clean(queries)
    n_blocks, n_sets = -(-vectors.count() // BLOCK_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1

    def part(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = vectors.select(part(n_blocks).alias("block"), every(n_sets).alias("set"), "id", "vector")
    asked = queries.select(every(n_blocks).alias("block"), part(n_sets).alias("set"), "id", "vector")

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        index = BitSlicedIndex(block["id"].to_numpy(), _integers(block["vector"], scale))
        ids = queries["id"].to_numpy()
        found = [index.search(i, q, k) for i, q in zip(ids.tolist(), _integers(queries["vector"], scale))] if len(block) else []
        sizes = [len(i) for i, _ in found] or [0] * len(ids)
        none = [np.zeros(0, np.int64)]
        return pa.table({"query_id": np.repeat(ids, sizes), "vec_id": np.concatenate([i for i, _ in found] or none), "score": np.concatenate([s for _, s in found] or none)})

    found = rows.groupBy("block", "set").cogroup(asked.groupBy("block", "set")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.pmod("vec_id", F.lit(100)) == 0))
