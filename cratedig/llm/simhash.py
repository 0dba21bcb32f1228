"""Near-duplicate detection: SimHash fingerprints linked through a vantage-point tree.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its
shingles. Two fingerprints within `distance` bits are linked, and links are
followed to whole groups.

The tree splits fingerprints by their Hamming distance from a vantage point. By the
triangle inequality two linked ones differ by at most `distance` there, so a shard that also takes a
narrow band beyond its boundary holds both ends of every link within it, and no other
shard needs to be searched. The top of the tree is fitted on a bounded sample and
deals all fingerprints to shards; each shard splits further the same way until a few
hundred are left, which are compared exactly. Equal fingerprints enter the search once, and a
shard returns one link per member, never its pairs.

Null and empty texts have fingerprint zero. Rows with a null id have a
fingerprint but start no group: they take the group of an equal fingerprint, or null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T
from cratedig.operators.components import connected_components
from cratedig.workspace import new_run_dir, shared_dir

SHINGLE, DISTANCE, SEED = 3, 3, 42
#: Fingerprints on which the top of the tree is fitted.
SAMPLE = 8_192
_LEAF = 256
_STEP = 1 << 16


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit number."""
    words = T.find_words(texts, T.NOT_SPACE, lower=True)
    (joined, begin), first = words.joined(), words.first
    counts = np.diff(first)
    n = np.where(counts == 0, 0, np.maximum(counts - shingle + 1, 1))
    text = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[text]
    end = np.minimum(start + shingle, first[text + 1])
    view, bits = memoryview(joined), np.zeros((len(n), 64), np.int64)
    for i in range(0, len(text), _STEP):
        part = slice(i, i + _STEP)
        hashes = np.fromiter((xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in zip(begin[start[part]].tolist(), (begin[end[part]] - 1).tolist())), np.uint64)
        new = np.flatnonzero(np.diff(text[part], prepend=-1))
        bits[text[part][new]] += np.add.reduceat(np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64), new, dtype=np.int64)
    return np.packbits(2 * bits > n[:, None]).view(">u8").astype(np.uint64)


class Node:
    """A vantage point with its inner and outer shard, or a leaf with a number."""

    def __init__(self, point: np.uint64 | None = None, radius: int = 0):
        self.point, self.radius, self.shard = point, radius, 0
        self.sides: list[Node] = []


def _split(values: np.ndarray, distance: int, tries: int = 6) -> tuple[np.uint64, int, int] | None:
    """The vantage point and radius that leave the least to compare, and the larger side; None if nothing helps."""
    best = None
    for point in values[:: max(1, len(values) // tries)][:tries]:
        up_to = np.cumsum(np.bincount(np.bitwise_count(values ^ point), minlength=65))
        radius = np.arange(65 - distance)
        inner, outer = up_to[radius + distance - 1], len(values) - up_to[radius] + np.bincount(np.bitwise_count(values ^ point), minlength=65)[radius]
        cost = inner.astype(float) ** 2 + outer.astype(float) ** 2
        r = int(cost.argmin())
        if best is None or cost[r] < best[0]:
            best = cost[r], point, r, int(max(inner[r], outer[r]))
    return best[1:] if best and best[3] < 0.95 * len(values) else None


def _sides(values: np.ndarray, point: np.uint64, radius: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Inner side: below radius + distance. Outer side: from radius on. Two values within `distance` share a side."""
    away = np.bitwise_count(values ^ point)
    return np.flatnonzero(away < radius + distance), np.flatnonzero(away >= radius)


def plant(values: np.ndarray, most: int, distance: int, shards: list[Node]) -> Node:
    """The top of the tree over a sample, split until no shard has over `most` of it."""
    found = _split(values, distance) if len(values) > most else None
    if not found:
        leaf = Node()
        leaf.shard = len(shards)
        shards.append(leaf)
        return leaf
    node = Node(found[0], found[1])
    node.sides = [plant(values[s], most, distance, shards) for s in _sides(values, node.point, node.radius, distance)]
    return node


def deal(node: Node, values: np.ndarray, rows: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the rows that belong to it."""
    if not node.sides:
        yield node.shard, rows
        return
    for side, chosen in zip(node.sides, _sides(values[rows], node.point, node.radius, distance)):
        yield from deal(side, values, rows[chosen], distance)


def _merge(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each of n rows reaches over the links a - b."""
    label = np.arange(n)
    while True:
        before, low = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def local_links(values: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """The smallest row that each row reaches over links within these fingerprints."""
    links: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [np.arange(len(values))]
    while todo:
        rows = todo.pop()
        own = values[rows]
        if len(rows) > _LEAF and (found := _split(own, distance)):
            todo += [rows[s] for s in _sides(own, found[0], found[1], distance)]
            continue
        for i in range(0, len(rows), _LEAF):
            a, b = np.nonzero(np.bitwise_count(own[i : i + _LEAF, None] ^ own[None, i:]) <= distance)
            a, b = rows[a[a < b] + i], rows[b[a < b] + i]
            if len(a) > len(rows):  # a dense group: one link for each member
                label = _merge(np.searchsorted(rows, a), np.searchsorted(rows, b), len(rows))
                a, b = rows, rows[label]
            links.append((a, b))
    return _merge(*(np.concatenate(x) for x in zip(*links)), len(values)) if links else np.arange(len(values))


def add_fingerprint(docs: DataFrame, id_column: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """(id, fingerprint) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1), shingle).view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(f"`{id_column}`").cast("long"), f"`{text}`").mapInArrow(run, "id long, fingerprint long")


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints that join all within `distance` bits."""
    n = prints.count()
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) <= int(1_000_000 * min(1, SAMPLE / max(n, 1)))).select("fingerprint").limit(2 * SAMPLE)
    values = np.sort(sample.toArrow()["fingerprint"].to_numpy().view(np.uint64))
    # At least some 64 shards, of 50,000 fingerprints at most.
    tree = plant(np.random.default_rng(5).permutation(values), max(16, int(len(values) * min(1 / 64, 50_000 / max(n, 1)))), distance, [])
    shared = prints.sparkSession.sparkContext.broadcast(tree)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_numpy().view(np.uint64)
            for shard, rows in deal(shared.value, own, np.arange(len(own)), distance):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard, np.int32)), *(c.take(pa.array(rows)) for c in batch.columns)], names=["shard", "id", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        label = local_links(shard["fingerprint"].to_numpy().view(np.uint64), distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    routed = prints.select("id", "fingerprint").mapInArrow(route, "shard int, id long, fingerprint long")
    return routed.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(id, fingerprint, component) of every document; component is the smallest id of its group."""
    shared_dir(docs.sparkSession)
    prints = add_fingerprint(docs, id_column, text, shingle).checkpoint()
    distinct = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(near_links(distinct, distance))
    # Written, so that a fingerprint of very many documents can be split in the last join.
    known = distinct.join(groups, distinct["id"] == groups["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component")).checkpoint()
    return prints.join(known, "fingerprint", "left").select("id", "fingerprint", "component")


def keep_first(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows with the same id one counts as the first; null ids come last.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    # Written, so that every row keeps its number.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_groups(rows.select("row", F.col(f"doc.`{text}`").alias("text")), "row", "text", **options)
    ids = rows.select("row", F.col(f"doc.`{id_column}`").alias("own"))
    order = F.struct(F.col("own").isNull(), "own", "row")
    first = ids.join(groups, ids["row"] == groups["id"]).groupBy("component").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{base}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
