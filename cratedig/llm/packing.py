"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are put in order of length over the whole cluster, and gaps are kept in order of size.
In each round the longest documents left are matched with the smallest gaps that hold them; where
several want the same gaps, they get them by rank; the gaps shrink, and the next
round follows. Documents of one length are interchangeable, and so are gaps of one
size, so a round matches a whole run of equals at once, and the plan of all
rounds is a table of runs bounded by the sequence length, not by the documents.
Each document then finds its run by its place in the order.

A document's tokens end with one end token, so null and empty texts take one
token. Longer documents are cut into full pieces behind a shorter first one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T
from cratedig.llm import tokens
from cratedig.operators.sequence import with_sequence
from cratedig.workspace import shared_dir

LENGTH = 2048
END = 0


def pieces(docs: DataFrame, id_column: str, text: str, tokenizer: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every piece of every document, and its token ids if asked."""
    definition = docs.sparkSession.sparkContext.broadcast(tokens.definition(tokenizer))
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(definition.value)
        for batch in T.slices(batches, 1):
            ids, first = encoder.encode(batch.column(1))
            ids, first = np.insert(ids, first[1:], END).astype("<u4"), first + np.arange(len(first))
            rows, starts, ends = [], [], []
            for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                cuts = [a, *range(a + ((b - a) % length or length), b + 1, length)]
                rows += [row] * (len(cuts) - 1)
                starts += cuts[:-1]
                ends += cuts[1:]
            rows, starts, ends = np.array(rows), np.array(starts), np.array(ends)
            out = {
                "id": batch.column(0).take(pa.array(rows)),
                "piece": pa.array((np.arange(len(rows)) - np.searchsorted(rows, rows)).astype(np.int32)),
                "start": pa.array(starts - first[rows]),
                "length": pa.array(ends - starts),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
            }
            if with_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)).astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(out)

    return source.mapInArrow(cut, schema)


def plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Runs (pieces, sequence, offset) for pieces in order of length, longest first: so many
    go to consecutive sequences from `sequence` on, each at `offset`. `counts` has the pieces of each length.
    """
    runs: list[tuple[int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, sequences
    opened = 0
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(gaps, (size,))
            if at < len(gaps):
                gap, sequence, n = gaps.pop(at)
            else:
                # As many new sequences as the rest of this length fills.
                gap, sequence, n = length, opened, -(-left // (length // size))
                opened += n
            used = min(n, left)
            runs.append((used, sequence, length - gap))
            left -= used
            if used < n:
                insort(gaps, (gap, sequence + used, n - used))
            if gap > size:
                insort(gaps, (gap - size, sequence, used))
    return runs


def pack(cut: DataFrame, length: int = LENGTH) -> DataFrame:
    """`pieces` with sequence_id and offset: each sequence is filled without gaps from offset 0."""
    spark = cut.sparkSession
    shared_dir(spark)
    # Written, as sorting reads its input three times and must not encode the texts again.
    cut = cut.checkpoint()
    ordered = with_sequence(cut.withColumn("rank", -F.col("length")), ["rank"], start=0, id_col="rank_id")
    # At most `length` rows, however many documents there are.
    counts = {r.length: r.n for r in ordered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(plan(counts, length), np.int64).reshape(-1, 3)
    shared = spark.sparkContext.broadcast((np.cumsum(runs[:, 0]) - runs[:, 0], runs[:, 1], runs[:, 2]))
    ordered = ordered.drop("rank")
    schema = ordered.drop("rank_id").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, sequence, offset = shared.value
        for batch in batches:
            rank = batch.column("rank_id").to_numpy()
            run = np.searchsorted(begin, rank, "right") - 1
            columns = [batch.column(n) for n in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[run] + rank - begin[run]), pa.array(offset[run])], names=schema.names)

    return ordered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from packed pieces that carry theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return pack(pieces(docs, "doc_id", "text", tokenizer or tokens.tokenizer_path())).withColumnRenamed("id", "doc_id")
