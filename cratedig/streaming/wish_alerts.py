"""Alerts for members whose wished albums turn up in uploaded collections.

Each micro-batch holds whole uploads. Its offers are counted once per album and once
per album and offering member; a wisher's alert is the album's total without the
wisher's own lines, so an album that many offer and many want never pairs them up.
A batch's alerts are committed once, whatever is replayed after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratedig.operators import uploads as UP
from cratedig.operators.relational import salted_join
from cratedig.schema import ALBUM_KEY
from cratedig.streaming.batch_log import BatchLog

_ALERTS = "username string, title string, release_year int, n_offers long, first_upload_id long"


def offers(upload_lines: DataFrame, members: DataFrame) -> DataFrame:
    """(owner, title, release_year, n, first): what each member offers in well-formed uploads, with lines and smallest upload id."""
    parsed = UP.parse_uploads(upload_lines)[0].where(F.col("release_year").rlike(r"^[0-9]+\z"))
    known = salted_join(parsed, members.select("username"), ["username"], ["upload_id", "line_no"], "left_semi")
    year = F.col("release_year").try_cast("int").alias("release_year")
    return known.groupBy(F.col("username").alias("owner"), "title", year).agg(F.count(F.lit(1)).alias("n"), F.min("upload_id").alias("first"))


def alerts(offered: DataFrame, wants: DataFrame) -> DataFrame:
    """One row per wish that some other member's offers meet."""
    key = list(ALBUM_KEY)
    best = offered.groupBy(*key).agg(F.sum("n").alias("all"), F.min(F.struct("first", "owner")).alias("best"))
    # For the member with the earliest offer, the earliest of the others counts.
    others = offered.join(best.select(*key, "best"), key).where("owner <> best.owner").groupBy(*key).agg(F.min("first").alias("next"))
    albums = best.join(others, key, "left")
    own = offered.select(F.col("owner").alias("username"), *key, F.col("n").alias("own"))
    met = salted_join(wants, albums, key, ["username"]).join(own, ["username", *key], "left")
    n = F.col("all") - F.coalesce("own", F.lit(0))
    first = F.when(F.col("username") == F.col("best.owner"), F.col("next")).otherwise(F.col("best.first"))
    return met.where(n > 0).select("username", *key, n.alias("n_offers"), first.alias("first_upload_id"))


def start_wish_alerts(
    upload_lines: DataFrame, members: DataFrame, wants: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    log = BatchLog(sink_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.committed(spark, batch_id):
            return
        offered = spark.read.parquet(log.write("offers", batch_id, offers(batch, members)))
        log.commit(spark, batch_id, {"alerts": alerts(offered, wants)})

    return (
        upload_lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def all_alerts(spark: SparkSession, sink_root: str) -> DataFrame:
    """Every wish with an alert, over all committed batches."""
    rows = BatchLog(sink_root).read(spark, "alerts", _ALERTS)
    return rows.groupBy("username", *ALBUM_KEY).agg(F.sum("n_offers").alias("n_offers"), F.min("first_upload_id").alias("first_upload_id"))
