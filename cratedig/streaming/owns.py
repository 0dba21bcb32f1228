"""Owns built from a stream of owned-copy rows, one state row per (member, edition).

The stateful part only groups: each owned-edition key keeps its row count,
graded-row count, smallest grade and whether any of its rows had a year that
is not an integer. Membership and the catalog editions are checked per batch
inside foreachBatch, on the keys the batch changed: those are batch queries,
so a hot account is spread over many tasks there (a stateful query itself
runs without adaptive execution). A kept key with a bad year, or one naming no catalog edition,
stops the stream with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cratedig.operators.integrity import IntegrityError
from cratedig.operators.relational import salted_join
from cratedig.schema import CATALOG_TABLES, EDITION_KEY
from cratedig.streaming.batch_log import TableLog

OWNS_KEY = ["username", *EDITION_KEY]
STATE_SCHEMA = StructType(
    CATALOG_TABLES["owns"].schema.fields
    + [StructField("n_rows", LongType(), True), StructField("n_graded", LongType(), True)]
)


def _year(c: str):
    return F.col(c).try_cast("int")


def _any_key(rows: DataFrame) -> dict | None:
    """The smallest owned-edition key, or None without rows.

    A limit would look through a few partitions at a time, which takes longest when there is nothing to find.
    """
    found = rows.agg(F.min(F.struct(*OWNS_KEY))).first()[0]
    return found and found.asDict()


def start_owned_stream(
    owned: DataFrame, members: DataFrame, editions: DataFrame, sink_root: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the owns stream; `members` is any frame with a username column (the member feed or its names)."""
    log = TableLog(sink_root, OWNS_KEY, STATE_SCHEMA)
    names = members.select("username").where(F.col("username").isNotNull())
    bad_year = (F.col("release_year").isNotNull() & _year("release_year").isNull()) | (
        F.col("edition_year").isNotNull() & _year("edition_year").isNull()
    )
    typed = owned.select(
        "username", "title", _year("release_year").alias("release_year"), "format",
        _year("edition_year").alias("edition_year"), "country", "grade", bad_year.alias("_bad"),
    )
    state = typed.groupBy(*OWNS_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("grade").alias("n_graded"), F.min("grade").alias("grade"),
        F.max("_bad").alias("_bad"),
    )
    known = editions.select(*EDITION_KEY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.committed(spark, batch_id):
            return
        kept = salted_join(batch, names, ["username"], EDITION_KEY, "left_semi").persist()
        try:
            if bad := _any_key(kept.where(F.col("_bad"))):
                raise IntegrityError(f"owned row has a year that is not an integer: {bad}")
            if missing := _any_key(kept.join(known, on=list(EDITION_KEY), how="left_anti")):
                raise IntegrityError(f"owned row names no catalog edition: {missing}")
            log.upsert(spark, batch_id, kept)
        finally:
            kept.unpersist()

    return (
        state.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def owns_table(spark: SparkSession, sink_root: str) -> DataFrame:
    """Current owns: the latest committed state of each key."""
    latest = TableLog(sink_root, OWNS_KEY, STATE_SCHEMA).table(spark)
    grade = F.when(F.col("n_graded") < F.col("n_rows"), F.lit(None)).otherwise(F.col("grade"))
    return latest.select(*OWNS_KEY, grade.alias("grade"))
