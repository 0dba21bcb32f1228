"""Relational building blocks that Spark SQL has no single construct for.

Each is written so that a hot group (one key holding a large share of rows)
never lands whole in one task: aggregates combine map-side before the shuffle,
and top-1 per group joins back on (group, value) instead of windowing over the
whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.workspace import shared_dir


SALTS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """True when Spark's size estimate of the frame is within the session's broadcast limit."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread: Sequence[str], how: str = "inner", salts: int = SALTS, keep_salt: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """left.join(right, on, how) for keys that may hold a large share of the rows of `left`.

    A right side within the broadcast limit is joined where the left rows lie. A
    larger one is repeated once per salt, and the left rows of a key are dealt over
    the salts by a hash of their `spread` columns, so no key meets in one task.
    Every left row has one salt, so inner, left, left_semi and left_anti joins give
    the same rows either way. Left rows that agree in `on` and `spread` stay together:
    with `keep_salt`, a column `_salt` is left where rows were dealt, and grouping by
    it besides these columns needs no further shuffle. If `hot` lists the few keys that
    hold many rows, each once, only these are dealt and repeated.
    """
    on = list(on)
    if fits_broadcast(right):
        return left.join(right, on=on, how=how)
    n = F.lit(salts)
    if hot is not None:
        hot, n = F.broadcast(hot.select(*on, n.alias("_salts"))), F.coalesce("_salts", F.lit(1))
        left, right = left.join(hot, on, "left"), right.join(hot, on, "left")
    dealt = left.withColumn("_salt", F.pmod(F.xxhash64(*spread), n).cast("int")).drop("_salts")
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("_salts")
    # Where only the keys of the right side matter, those of a task fit in a hash table, and the left rows need no sorting.
    method = "shuffle_hash" if how in ("left_semi", "left_anti") else "merge"
    joined = dealt.join(copies.hint(method), on=[*on, "_salt"], how=how)
    return joined if keep_salt else joined.drop("_salt")


def distinct_on(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the row whose `order` tuple is smallest.

    Tuples compare column by column in binary order with null smallest, so the
    survivor is repeatable whatever the partitioning. Columns not in `keys` or
    `order` are dropped.
    """
    keys, order = list(keys), list(order)
    packed = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_survivor"))
    return packed.select(*keys, *[F.col(f"_survivor.{c}").alias(c) for c in order])


def max_with_ties(df: DataFrame, value: str, materialize: bool = True) -> DataFrame:
    """Rows whose `value` equals the greatest `value` (global top-1, ties kept).

    The maximum is an uncorrelated scalar subquery: a partial and a final
    aggregate, with no single-partition window. An empty input gives no rows.
    Spark plans the subquery apart from the outer query, so with
    materialize=True the input (typically one row per key, far smaller than
    what it was aggregated from) is first written as a reliable checkpoint and
    both sides read it, instead of computing the aggregation twice.
    """
    if materialize:
        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    return df.where(F.col(value) == df.agg(F.max(value)).scalar())


def group_max_with_ties(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose `value` equals the greatest `value` of their group, ties kept.

    The per-group maximum is a combining aggregate; rows join back on
    (group, value), so a large group spreads over many join partitions.
    """
    group = list(group)
    best = df.groupBy(*group).agg(F.max(value).alias(value))
    return df.join(best, on=[*group, value], how="inner").select(*df.columns)


def rank_by_count(df: DataFrame, value: str, k: int, rank_col: str) -> DataFrame:
    """Rows with competition rank at most k by `value` descending, ties kept.

    rank = 1 + number of rows with a greater value. Ranks come from a histogram
    of distinct values: at most sqrt(2 * sum) distinct counts can exist, and only
    the at most k histogram rows with rank <= k are joined back, so the
    broadcast side is bounded by k whatever the data size.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = hist.select(
        value,
        (F.sum("_n").over(Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_above"),
    ).select(value, (F.coalesce(F.col("_above"), F.lit(0)) + 1).cast("bigint").alias(rank_col))
    top = ranked.where(F.col(rank_col) <= k)
    return df.join(F.broadcast(top), on=value, how="inner")

