"""Vectors grouped around k centroids (Lloyd's algorithm), dealt out by dimensions.

Vectors become whole numbers, floor(scale * x), and each chunk of them is cut into column blocks. A task with one
block knows a slice of every centroid, and finds exact partial distances to all of them. These
are added up by chunk, and the nearest centroid wins. The choices go back to the blocks, each of which
sums its own columns by centroid, so that no task ever needs whole vectors or whole centroids.

All sums are of whole numbers, so neither the number of tasks nor their order changes a result. Centroids
start as the vectors whose ids have the smallest hashes, and move to the mean of their
vectors, rounded down; one without vectors stays. Distances are squared; ties go to the smaller number.

Vectors that are null, hold null or non-finite components or have another number of dimensions take no part.
Repeated rows each count. With fewer vectors than centroids, each vector starts one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.vectors import finite_vectors, whole_numbers
from cratedig.workspace import shared_dir

#: Dimensions of a column block, and vectors of a chunk.
SHARD, CHUNK = 32, 4_096
#: Whole components stay below this, so that no squared distance leaves 64 bits.
_LIMIT = 1 << 25


def _blocks(vectors: DataFrame, dimensions: int, scale: int, width: int) -> DataFrame:
    """(chunk, shard, ids, columns): each chunk of vectors as column blocks; the first one carries the ids."""
    kind = vectors.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                values, chunk = whole_numbers(part.column(1), scale, dimensions, _LIMIT), chunk + 1
                shards = [np.ascontiguousarray(values[:, a : a + width]).astype("<i4").tobytes() for a in range(0, dimensions, width)]
                yield pa.RecordBatch.from_pydict({
                    "chunk": np.full(len(shards), chunk), "shard": np.arange(len(shards), dtype=np.int32),
                    "ids": pa.ListArray.from_arrays(pa.array([0] + [len(part)] * len(shards), pa.int32()), part.column(0)),
                    "columns": pa.array(shards, pa.binary()),
                })

    return vectors.mapInArrow(cut, f"chunk long, shard int, ids array<{kind}>, columns binary")


def _slice(columns: bytes, shard: int, dimensions: int, width: int) -> tuple[slice, np.ndarray]:
    """Which dimensions a column block has, and its values."""
    at = slice(shard * width, min((shard + 1) * width, dimensions))
    return at, np.frombuffer(columns, "<i4").reshape(-1, at.stop - at.start).astype(np.int64)


def _assign(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """(chunk, ids, clusters, distances): the nearest centroid of each vector of a chunk."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)
    kind = blocks.schema["ids"].dataType.simpleString()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                at, values = _slice(row.column(3)[0].as_py(), row.column(1)[0].as_py(), centroids.shape[1], width)
                distances = np.empty((len(values), len(centroids)), np.int64)
                for c, own in enumerate(centroids[:, at]):
                    away = values - own
                    distances[:, c] = np.einsum("ij,ij->i", away, away)
                yield pa.RecordBatch.from_arrays([row.column(0), row.column(2), pa.array([distances.tobytes()], pa.binary())], ["chunk", "ids", "distances"])

    def nearest(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d, np.int64) for d in table["distances"].to_pylist()).reshape(-1, len(shared.value))
        chosen = total.argmin(axis=1)
        best = total[np.arange(len(total)), chosen]
        ids = pa.concat_arrays([c.flatten() for c in table["ids"].chunks])
        ends = pa.array([0, len(ids)], pa.int32())
        return pa.table({
            "chunk": table["chunk"].slice(0, 1), "ids": pa.ListArray.from_arrays(ends, ids),
            "clusters": pa.ListArray.from_arrays(ends, pa.array(chosen.astype(np.int32))), "distances": pa.ListArray.from_arrays(ends, pa.array(best)),
        })

    sent = blocks.mapInArrow(partial, f"chunk long, ids {kind}, distances binary")
    return sent.groupBy("chunk").applyInArrow(nearest, f"chunk long, ids {kind}, clusters array<int>, distances array<long>")


def _move(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after each column block has summed its own slices; k times the dimensions numbers reach the driver."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, dimensions), np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for shard, columns, clusters in zip(*(batch.column(c).to_pylist() for c in range(3))):
                at, values = _slice(columns, shard, dimensions, width)
                order = np.argsort(clusters, kind="stable")
                found, starts, counts = np.unique(np.array(clusters)[order], return_index=True, return_counts=True)
                total[found, at] += np.add.reduceat(values[order], starts)
                n[found, at] += counts[:, None]
        place = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"place": place, "total": total.ravel()[place], "n": n.ravel()[place]})

    own = blocks.select("chunk", "shard", "columns").join(assigned.select("chunk", "clusters"), "chunk")
    summed = own.select("shard", "columns", "clusters").mapInArrow(sums, "place long, total long, n long")
    moved = centroids.ravel().copy()
    for r in summed.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r.place] = r.total // r.n
    return moved.reshape(k, dimensions)


def cluster(
    rows: DataFrame, id_column: str, vector: str, dimensions: int, k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1, width: int = SHARD
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector, and the final centroids."""
    spark = rows.sparkSession
    shared_dir(spark)
    vectors = finite_vectors(rows, id_column, vector).where(F.size("vector") == dimensions)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    kind = vectors.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long"), np.zeros((0, dimensions), np.int64)
    centroids = whole_numbers(pa.array([r.vector for r in first], pa.list_(pa.float64())), scale, dimensions, _LIMIT)
    blocks = _blocks(vectors, dimensions, scale, width).checkpoint()
    for _ in range(rounds):
        centroids = _move(blocks, _assign(blocks, centroids, width), centroids, width)
    found = _assign(blocks, centroids, width).select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v"))
    return found.select(F.col("v.ids").alias("id"), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance")), centroids


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, how tight each cluster is, and a digest of its centroid."""
    found, centroids = cluster(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id", "embedding", dimensions=64)
    found = found.checkpoint()
    digests = [(i, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row for each centroid.
    tight = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(digests), "cluster").checkpoint()
    total = tight.agg(F.sum("cluster_inertia").alias("inertia"))
    return found.join(F.broadcast(tight.crossJoin(F.broadcast(total))), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
