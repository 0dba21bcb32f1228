"""Dense sequential ids in a global sort order, computed without a single-partition window.

The rows are range-partitioned and sorted on the order columns (plus a random
tie-breaker, so that a run of equal keys can span partitions), and the sorted
result is checkpointed so both passes below see the same partitions. One small
job counts rows per partition; the running totals of those counts (one value
per partition, never per row) are joined back by partition id, and each row's
id is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.workspace import shared_dir

_PID, _POS = "_pid", "_pos"


def with_sequence(
    df: DataFrame, order: Sequence[str], start: int = 1, id_col: str = "id", rows_per_partition: int = 2_000_000
) -> DataFrame:
    """`df` with `id_col` = start, start+1, ... in ascending order of `order` (binary text order).

    Rows equal in every order column get consecutive ids in some order. The
    sort uses at least the session's shuffle partitions and enough partitions
    that each holds about `rows_per_partition` rows (one count decides).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_rows = df.count()
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // rows_per_partition), 1)
    keys = [F.col(c).asc_nulls_first() for c in order] + [F.col("_tie")]
    placed = (
        df.withColumn("_tie", F.rand(17))
        .repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Position inside a partition: monotonically_increasing_id puts the
    # partition index in the upper 31 bits and the row index in the lower 33.
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    sizes = placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PID,
        (F.coalesce(F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"),
    )
    # One row per partition, so the broadcast side is bounded by the partition count.
    return (
        placed.join(F.broadcast(offsets), on=_PID, how="inner")
        .withColumn(id_col, (F.col("_offset") + local + F.lit(start)).cast("bigint"))
        .drop(_PID, _POS, "_offset", "_tie")
    )
