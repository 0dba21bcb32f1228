"""From raw documents to packed training sequences, in five steps.

Each step takes the session, the documents that the step before kept, and the folder of the
other tables, and returns the documents it keeps. Results are written and read again
between steps, so a later step never repeats an earlier one.

Null and empty texts count as texts without words: they are near-duplicates of each other, so one of them
at most goes on, and takes one token. Of repeated rows, and of documents that share an id and their text, one stays; ties
go to the smallest id, null last. Further columns, whatever their names, stay until packing,
which returns places of tokens instead of documents. An empty table gives an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cratedig.llm import decontaminate, packing, quality, simhash, surrogates, tokens
from cratedig.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(quality.labelled_sample(docs, spark.read.parquet(f"{base}/labels.parquet"), "quality"))
    return quality.keep_good(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put surrogates in the place of personal data, under a key that is forgotten after the run."""
    return surrogates.replace_personal_data(docs, uuid.uuid4().hex)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2,048; one row for each piece."""
    return packing.pack(packing.pieces(docs, "doc_id", "text", tokens.tokenizer_path())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all steps to the documents in `base`."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), spark.read.parquet(f"{base}/documents.parquet")
    for name, step in STAGES:
        step(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
