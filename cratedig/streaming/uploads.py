"""Upload files merged into owns as they arrive.

Each micro-batch holds whole uploads. The batch is parsed once and validated per
upload against the fixed catalog users and editions, and its accepted rows
(with their upload_id and line_no) and its rejections are committed together,
so an upload is applied atomically and never twice. The merged owns table is
the catalog owns with, per key, the last accepted line by (upload_id, line_no)
over all committed batches; that makes the result independent of the order
in which uploads arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cratedig.operators import uploads as UP
from cratedig.streaming.batch_log import BatchLog

ACCEPTED_SCHEMA = StructType(
    [StructField("upload_id", LongType(), True), StructField("line_no", IntegerType(), True)]
    + [StructField(c, IntegerType() if c.endswith("_year") else StringType(), True) for c in UP.OWNS_COLUMNS]
)
REJECTED_SCHEMA = StructType([StructField("upload_id", LongType(), True), StructField("reason", StringType(), True)])


def start_upload_stream(
    upload_lines: DataFrame, users: DataFrame, editions: DataFrame, sink_root: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    log = BatchLog(sink_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.committed(spark, batch_id):
            return
        judged = spark.read.parquet(log.write("judged", batch_id, UP.judged_lines(batch, users, editions)))
        rejected = UP.rejected_uploads(judged)
        accepted = UP.accepted_rows(judged, rejected)
        log.commit(spark, batch_id, {"accepted": accepted.select(*ACCEPTED_SCHEMA.names), "rejected": rejected})

    return (
        upload_lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def merged_owns(spark: SparkSession, owns: DataFrame, sink_root: str) -> DataFrame:
    accepted = BatchLog(sink_root).read(spark, "accepted", ACCEPTED_SCHEMA)
    return UP.merge_into_owns(owns, UP.latest_per_key(accepted))


def rejected_uploads(spark: SparkSession, sink_root: str) -> DataFrame:
    return BatchLog(sink_root).read(spark, "rejected", REJECTED_SCHEMA)
