"""The audit log and daily audit counts as streams of change records.

audit_stream numbers valid records in arrival order: each micro-batch is
sorted by (received_at, ts, table_name, operation, actor) and numbered after
all earlier batches; each commit marker records the last id given. Invalid records
are quarantined per batch with the rule they break.

daily_activity keeps one state row per (date, table, operation) with no
watermark, so a record counts under the date of its ts however late it
arrives. Each batch commits the groups it changed; the current table is the
latest committed row of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from cratedig.operators.audit import AUDIT_VALID_CONDITION, number_changes, split_changes
from cratedig.schema import AUDIT_CHANGES_SCHEMA, AUDIT_LOG_SCHEMA
from cratedig.streaming.batch_log import BatchLog, TableLog

ARRIVAL_ORDER = ("received_at", "ts", "table_name", "operation", "actor")
QUARANTINE_SCHEMA = StructType(AUDIT_CHANGES_SCHEMA.fields + [StructField("failed_rule", StringType(), True)])
DAILY_KEY = ("change_date", "table_name", "operation")
DAILY_SCHEMA = StructType(
    [
        StructField("change_date", DateType(), True),
        StructField("table_name", StringType(), True),
        StructField("operation", StringType(), True),
        StructField("n_changes", LongType(), True),
    ]
)


def start_audit_stream(changes: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending the stream of change records to the audit log under `sink_root`."""
    log = BatchLog(sink_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.committed(spark, batch_id):
            return
        last_id = log.meta_before(spark, batch_id).get("last_id", 0)
        valid, quarantined = split_changes(batch)
        n_valid = valid.count()
        rows = number_changes(valid, last_id + 1, ARRIVAL_ORDER)
        log.commit(spark, batch_id, {"audit_log": rows, "quarantine": quarantined}, {"last_id": last_id + n_valid})

    return (
        changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def audit_log(spark: SparkSession, sink_root: str) -> DataFrame:
    return BatchLog(sink_root).read(spark, "audit_log", AUDIT_LOG_SCHEMA)


def start_daily_activity(changes: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the running count of valid change records per (date, table, operation)."""
    log = TableLog(sink_root, DAILY_KEY, DAILY_SCHEMA)
    valid, _ = split_changes(changes)
    counts = valid.groupBy(F.to_date("ts").alias("change_date"), "table_name", "operation").agg(
        F.count(F.lit(1)).alias("n_changes")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not log.committed(spark, batch_id):
            log.upsert(spark, batch_id, batch)

    return (
        counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def daily_activity(spark: SparkSession, sink_root: str) -> DataFrame:
    """The current counts: the latest committed row of each group."""
    return TableLog(sink_root, DAILY_KEY, DAILY_SCHEMA).table(spark)


# Oracle SQL (DuckDB dialect, over audit_changes) for the final stream results.
AUDIT_STREAM_SQL = f"""
SELECT row_number() OVER (ORDER BY received_at, ts, table_name, operation, actor) AS id,
       table_name, operation, actor, ts
FROM audit_changes WHERE {AUDIT_VALID_CONDITION}
"""

AUDIT_DAILY_ACTIVITY_SQL = f"""
SELECT CAST(ts AS DATE) AS change_date, table_name, operation, count(*) AS n_changes
FROM audit_changes WHERE {AUDIT_VALID_CONDITION}
GROUP BY CAST(ts AS DATE), table_name, operation
"""
