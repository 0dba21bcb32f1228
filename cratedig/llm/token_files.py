"""Token ids of a corpus in compact files, in the order of the document ids.

The ids of all documents, each closed by an end id, form one long row. It is cut into blocks of a
fixed number of ids. A block is turned on its side: the lowest bytes of all its ids come first, then the
next ones, and each such plane is compressed on its own, as upper bytes repeat far more than lower ones.

A folder of token files holds two tables:

- `blocks` (part, block, n, planes, documents): the planes of each block, and id, start and length of the
  documents that begin in it. A part is a run of documents that one task wrote; starts count from its beginning.
- `parts` (part, first, n): where each part begins in the whole corpus. With it, any stretch of ids is found
  without reading other blocks.

Both are written and read by Spark, so the folder may lie in any store that Spark reaches. Null and empty
texts have an end id alone. Null document ids come first; documents that share an id are neighbours, in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T
from cratedig.llm import tokens
from cratedig.workspace import new_run_dir

#: Ids of a block, and bytes of text in a part.
BLOCK, PART_BYTES = 1 << 16, 32 << 20
END = 2


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block, lowest first, without upper ones that hold only zeros."""
    n = max(1, -(-int(ids.max(initial=0)).bit_length() // 8))
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(p.tobytes()) for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[:n]]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of a block."""
    out, decompressor = np.zeros((n, 4), np.uint8), zstandard.ZstdDecompressor()
    for i, plane in enumerate(planes):
        out[:, i] = np.frombuffer(decompressor.decompress(plane), np.uint8)
    return out.view("<u4").ravel()


def _list(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)


def write_tokens(docs: DataFrame, path: str, id_column: str, text: str, tokenizer: str, end: int = END, block: int = BLOCK) -> None:
    """Encode every text and write the ids to a new folder `path`."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokens.definition(tokenizer))
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    size = source.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    # Documents that share an id can be dealt to several parts.
    order = [F.col("id").asc_nulls_first(), F.col("tie")]
    ordered = source.withColumn("tie", F.rand(17)).repartitionByRange(-(-size // PART_BYTES) or 1, *order).sortWithinPartitions(*order)
    kind = source.schema["id"].dataType.simpleString()
    schema = f"part int, block int, n int, planes array<binary>, documents array<struct<id: {kind}, start: long, length: long>>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = tokens.encoder(definition.value), TaskContext.get().partitionId()
        # Ids not yet written, the place of their first one, and the documents that begin among them.
        ids, at, begun = np.zeros(0, "<u4"), 0, []

        def blocks(last: bool) -> pa.RecordBatch:
            nonlocal ids, at, begun
            cuts = [*range(0, len(ids) + 1, block)]
            cuts += [len(ids)] * (last and cuts[-1] < len(ids))
            documents = pa.concat_arrays(begun)
            ends = np.searchsorted(documents.field("start").to_numpy(), at + np.array(cuts[1:]))
            planes = [to_planes(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
            out = pa.RecordBatch.from_pydict({
                "part": np.full(len(planes), part, np.int32), "block": (at // block + np.arange(len(planes))).astype(np.int32),
                "n": np.diff(cuts).astype(np.int32), "planes": pa.array(planes, pa.list_(pa.binary())),
                "documents": _list(documents[: ends[-1]], ends),
            })
            ids, at, begun = ids[cuts[-1] :], at + cuts[-1], [documents[ends[-1] :]]
            return out

        for batch in T.slices(batches, 1):
            new, first = encoder.encode(batch.column(1))
            new, first = np.insert(new, first[1:], end).astype("<u4"), first + np.arange(len(first))
            begun.append(pa.StructArray.from_arrays([batch.column(0), pa.array(at + len(ids) + first[:-1]), pa.array(np.diff(first))], ["id", "start", "length"]))
            ids = np.concatenate([ids, new])
            if len(ids) >= block:
                yield blocks(last=False)
        if len(ids):
            yield blocks(last=True)

    ordered.select("id", "text").mapInArrow(pack, schema).write.option("compression", "none").parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n").alias("n"))
    # One row for each part, not for each document.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("first"), "n").coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(id, start, length, ids_crc32) of every document in the folder, and its ids if asked."""
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["documents"].dataType.elementType["id"].dataType.simpleString()
    schema = f"part int, id {kind}, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def decode(table: pa.Table) -> pa.Table:
        """The documents of one part, whose blocks are put in order first."""
        table = table.sort_by("block").combine_chunks()
        ids = np.concatenate([from_planes(p, n) for p, n in zip(table["planes"].to_pylist(), table["n"].to_pylist())])
        documents = pa.concat_arrays([c.flatten() for c in table["documents"].chunks])
        starts, lengths = (documents.field(c).to_numpy() for c in ("start", "length"))
        out = {
            "part": pa.array(np.full(len(starts), table["part"][0].as_py(), np.int32)), "id": documents.field("id"),
            "start": pa.array(starts), "length": pa.array(lengths),
            "ids_crc32": pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), lengths.tolist())], pa.int64()),
        }
        return pa.table(out | ({"ids": _list(pa.array(ids.view(np.int32)), np.cumsum(lengths))} if with_ids else {}))

    found = blocks.groupBy("part").applyInArrow(decode, schema)
    parts = spark.read.parquet(f"{path}/parts").select("part", "first")
    return found.join(F.broadcast(parts), "part").withColumn("start", F.col("first") + F.col("start")).drop("part", "first")


def read_span(spark: SparkSession, path: str, start: int, length: int, block: int = BLOCK) -> np.ndarray:
    """`length` ids of the corpus from place `start` on, or as many as there are; only their blocks are read."""
    parts = spark.read.parquet(f"{path}/parts").where((F.col("first") < start + length) & (F.col("first") + F.col("n") > start))
    place = F.col("first") + F.col("block").cast("long") * block
    found = spark.read.parquet(f"{path}/blocks").select("part", "block", F.col("n").alias("size"), "planes").join(F.broadcast(parts), "part")
    rows = found.where((place < start + length) & (place + F.col("size") > start)).select(place.alias("place"), "size", "planes").collect()
    rows.sort(key=lambda r: r.place)
    ids = np.concatenate([np.zeros(0, "<u4"), *(from_planes(r.planes, r.size) for r in rows)])
    skipped = start - rows[0].place if rows else 0
    return ids[skipped : skipped + length]


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's ids lie in the corpus, and their checksum, as read back from the files."""
    path = new_run_dir(spark, "token_files")
    write_tokens(spark.read.parquet(f"{base}/documents.parquet"), path, "doc_id", "text", tokenizer or tokens.tokenizer_path())
    return read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", F.col("length").alias("n_tokens"), "ids_crc32")
