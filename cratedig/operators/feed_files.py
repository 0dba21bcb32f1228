"""Feeds delivered as files of lines: loaded as text tables and reconciled with another copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.schema import FEED_SCHEMAS
from cratedig.sources.csv_lines import split_lines


def feed_from_lines(lines: DataFrame, feed: str) -> DataFrame:
    """One feed's rows from its files' lines (file_id, feed, line_no, line); line 1 is a header.

    A line with another number of fields, or one that ends inside quotes, fails the
    job with its file and line number.
    """
    message = F.format_string(f"malformed line in a file of {feed}: file %s, line %s", "file_id", "line_no")
    return split_lines(lines.where((F.col("feed") == feed) & (F.col("line_no") != 1)), FEED_SCHEMAS[feed].names, message=message)


def changed_records(changes: DataFrame, feed: str) -> DataFrame:
    """The records of a feed that its next delivery (change_id, feed, action, line) drops or adds."""
    message = F.format_string(f"malformed change of {feed}: change %s", "change_id")
    return split_lines(changes.where(F.col("feed") == feed), FEED_SCHEMAS[feed].names, message=message)


def apply_changes(rows: DataFrame, changes: DataFrame, feed: str) -> DataFrame:
    """A feed after its next delivery (change_id, feed, action, line).

    Every 'drop' removes all rows equal to it in all fields, null equal to null; then
    every 'add' adds one row.
    """
    dropped = changed_records(changes.where("action = 'drop'"), feed).distinct().alias("dropped")
    same = reduce(Column.__and__, [F.col(f"rows.{c}").eqNullSafe(F.col(f"dropped.{c}")) for c in rows.columns])
    return rows.alias("rows").join(dropped, same, "left_anti").unionByName(changed_records(changes.where("action = 'add'"), feed))


def compare_copies(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every distinct row with n_first and n_second, its number of occurrences in either copy; null equals null.

    Most rows occur once in a copy, so counting them before the shuffle would only fill the memory of the tasks that
    read: files are small for the number of rows they hold. Rows are dealt out first and counted there.
    """
    columns = first.columns
    both = first.withColumns({"n_first": F.lit(1), "n_second": F.lit(0)}).unionByName(
        second.select(*columns).withColumns({"n_first": F.lit(0), "n_second": F.lit(1)})
    )
    return both.repartition(*columns).groupBy(*columns).agg(F.sum("n_first").alias("n_first"), F.sum("n_second").alias("n_second"))


def reconciliation(feed: str, compared: DataFrame) -> DataFrame:
    """(feed, n_csv, n_parquet, n_null, n_empty, n_common) from the compared rows; fields are counted in the CSV copy."""
    columns = FEED_SCHEMAS[feed].names

    def fields(test):
        return reduce(lambda a, b: a + b, [F.when(test(F.col(c)), 1).otherwise(0) for c in columns])

    totals = {
        "n_csv": F.col("n_first"), "n_parquet": F.col("n_second"),
        "n_null": F.col("n_first") * fields(lambda c: c.isNull()), "n_empty": F.col("n_first") * fields(lambda c: c == ""),
        "n_common": F.least("n_first", "n_second"),
    }
    sums = compared.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(n) for n, v in totals.items()])
    return sums.select(F.lit(feed).alias("feed"), *totals)
