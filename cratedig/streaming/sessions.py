"""Who worked when: bursts of audit records by one actor, kept up as records arrive.

Records of one actor and clock hour always belong together, as less than an hour lies between them. So the
stream keeps the first and last time and the number of records for each actor, hour and table, and
sessions join hours that follow closely. That an actor has a million records in an hour makes no
difference, and a record that comes late, however late, only widens its hour, which can join two sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cratedig.operators.audit import AUDIT_VALID_CONDITION, split_changes
from cratedig.streaming.batch_log import TableLog

_TIMES = [StructField(c, TimestampNTZType(), True) for c in ("started_at", "ended_at")]
HOUR_KEY = ("actor", "hour", "table_name")
HOURS_SCHEMA = StructType([StructField("actor", StringType()), StructField("hour", LongType()), StructField("table_name", StringType()), *_TIMES, StructField("n_changes", LongType())])
SESSION_KEY = ("actor", "started_at")
SESSIONS_SCHEMA = StructType([StructField("actor", StringType()), *_TIMES, StructField("n_changes", LongType()), StructField("n_tables", LongType())])


def hourly(changes: DataFrame) -> DataFrame:
    """(actor, hour, table_name, started_at, ended_at, n_changes) of valid change records."""
    hour = F.datediff(F.to_date("ts"), F.lit("1970-01-01")).cast("long") * 24 + F.hour("ts")
    return split_changes(changes)[0].groupBy("actor", hour.alias("hour"), "table_name").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n_changes")
    )


def sessions(hours: DataFrame) -> DataFrame:
    """Sessions of the given hours: an hour's first record less than 60 minutes after the one before goes on with its session."""
    by_hour = hours.groupBy("actor", "hour").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    order = Window.partitionBy("actor").orderBy("hour")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= F.expr("INTERVAL '60' MINUTE"), F.lit(True))
    numbered = by_hour.withColumn("begins", begins).withColumn("session", F.sum(F.col("begins").cast("int")).over(order))
    tables = hours.join(numbered.select("actor", "hour", "session"), ["actor", "hour"]).groupBy("actor", "session", "table_name").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_changes").alias("n_changes")
    )
    whole = tables.groupBy("actor", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_changes").alias("n_changes"), F.count(F.lit(1)).alias("n_tables")
    )
    return whole.select(*SESSIONS_SCHEMA.names)


def start_sessions(changes: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep hours and sessions up to date under `sink_root`. A session that later records joined to an earlier one stays with no changes."""
    hours, found = TableLog(f"{sink_root}/hours", HOUR_KEY, HOURS_SCHEMA), TableLog(f"{sink_root}/sessions", SESSION_KEY, SESSIONS_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if found.committed(spark, batch_id):
            return
        # After a stop between the two commits, the hours are there already.
        if not hours.committed(spark, batch_id):
            hours.upsert(spark, batch_id, batch)
        actors = batch.select("actor").distinct()
        new = sessions(hours.table(spark).join(actors, "actor", "left_semi"))
        old = found.table(spark).join(actors, "actor", "left_semi").join(new, list(SESSION_KEY), "left_anti")
        found.upsert(spark, batch_id, new.unionByName(old.withColumns({"n_changes": F.lit(0).cast("long"), "n_tables": F.lit(0).cast("long")})))

    return (
        hourly(changes).writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def all_sessions(spark: SparkSession, sink_root: str) -> DataFrame:
    """The sessions as they stand now."""
    return TableLog(f"{sink_root}/sessions", SESSION_KEY, SESSIONS_SCHEMA).table(spark).where("n_changes > 0")


# Reference SQL (DuckDB dialect, over audit_changes) for the final result.
AUDIT_SESSIONS_SQL = f"""
WITH valid AS (SELECT * FROM audit_changes WHERE {AUDIT_VALID_CONDITION}),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 60 MINUTE, true) AS begins FROM valid WINDOW w AS (PARTITION BY actor ORDER BY ts)),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY actor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT actor, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_changes, count(DISTINCT table_name) AS n_tables
FROM numbered GROUP BY actor, session
"""
