"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of inserted, deleted and revised documents is reduced to one signed row for each
group, and only that is added to the rollup; earlier documents are never read
again. A batch counts from the moment its commit row is written. If it is sent again, or
was interrupted before, nothing is counted twice: readers take the first committed
attempt of each batch and ignore the rest.

Null sources and languages are groups of their own, and null counts are 0. An unknown kind of
change fails the batch. Columns other than those named are ignored.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import text_arrays as T
from cratedig.llm import tokens
from cratedig.workspace import new_run_dir

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "attempt string, source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch_id string, attempt string"


class TokenRollup:
    """A rollup stored under `root`, a folder that the whole cluster shares. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        for name, schema in (("deltas", _DELTAS), ("commits", _COMMITS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/{name}")

    def _commits(self) -> DataFrame:
        rows = self.spark.read.schema(_COMMITS).parquet(f"{self.root}/commits")
        return rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it was committed before.

        `changes` has change (insert, delete or revise), source, lang, tokenizer, n_tokens
        and, for revisions, old_tokens.
        """
        if not self._commits().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        change, n = F.col("change"), F.coalesce("n_tokens", F.lit(0))
        unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(change, F.lit("null")))).cast("long")
        tokens_ = F.when(change == "insert", n).when(change == "delete", -n).when(change == "revise", n - F.coalesce("old_tokens", F.lit(0))).otherwise(unknown)
        documents = F.when(change == "insert", 1).when(change == "delete", -1).otherwise(0)
        # Attempts sort by time, so the first one committed stays the first.
        attempt = uuid.uuid1()
        name = f"{attempt.time:020d}-{attempt.hex}"
        delta = changes.groupBy(*KEYS).agg(F.sum(documents).cast("long").alias("documents"), F.sum(tokens_).cast("long").alias("tokens"))
        delta.select(F.lit(name).alias("attempt"), *KEYS, "documents", "tokens").write.mode("append").parquet(f"{self.root}/deltas")
        self.spark.createDataFrame([(batch_id, name)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return True

    def totals(self) -> DataFrame:
        """documents and tokens of each source, language and tokenizer that has any."""
        deltas = self.spark.read.schema(_DELTAS).parquet(f"{self.root}/deltas")
        counted = deltas.join(self._commits().select("attempt"), "attempt", "left_semi")
        totals = counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 or tokens <> 0")


def token_lengths(docs: DataFrame, text: str, tokenizer: str) -> DataFrame:
    """(source, lang, tokenizer, n_tokens) of every document; the tokenizer's version is its file name and content."""
    content = tokens.definition(tokenizer)
    version = f"{os.path.basename(tokenizer)}@{hashlib.sha256(content.encode()).hexdigest()[:12]}"
    definition = docs.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(definition.value)
        for batch in T.slices(batches, 2):
            first = encoder.encode(batch.column(2))[1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(first[1:] - first[:-1])], names=["source", "lang", "n_tokens"])

    rows = docs.select("source", "lang", f"`{text}`").mapInArrow(count, "source string, lang string, n_tokens long")
    return rows.withColumn("tokenizer", F.lit(version))


def document_token_counts(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals after all documents were inserted as one batch into a new rollup."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    lengths = token_lengths(docs, "text", tokenizer or tokens.tokenizer_path())
    rollup = TokenRollup(spark, new_run_dir(spark, "token_counts"))
    rollup.commit("documents", lengths.withColumns({"change": F.lit("insert"), "old_tokens": F.lit(None).cast("long")}))
    return rollup.totals()
