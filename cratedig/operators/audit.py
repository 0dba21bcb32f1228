"""The audit log: change records validated, numbered in time order and appended.

A change record names the catalog table changed, the operation, the actor and
the time. Valid records have all four fields and texts of at most 100
characters; the others are quarantined with the first rule they break. Texts
are kept exactly as received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions import text_within
from cratedig.operators.sequence import with_sequence
from cratedig.schema import AUDIT_TEXT_LIMIT

AUDIT_FIELDS = ("table_name", "operation", "actor", "ts")
AUDIT_TEXTS = ("table_name", "operation", "actor")
LOG_ORDER = ("ts", "table_name", "operation", "actor")


def failed_rule():
    """The first rule a change record breaks, or null if it is valid."""
    rule = None
    checks = [(F.col(c).isNull(), f"{c}_null") for c in AUDIT_FIELDS] + [
        (~text_within(c, AUDIT_TEXT_LIMIT), f"{c}_too_long") for c in AUDIT_TEXTS
    ]
    for cond, name in checks:
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return rule


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined records with a `failed_rule` column)."""
    tagged = changes.withColumn("failed_rule", failed_rule())
    valid = tagged.where(F.col("failed_rule").isNull()).drop("failed_rule")
    return valid, tagged.where(F.col("failed_rule").isNotNull())


def next_id(log: DataFrame | None) -> int:
    if log is None:
        return 1
    top = log.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def number_changes(valid: DataFrame, start: int, order=LOG_ORDER) -> DataFrame:
    """Audit log rows for valid records, ids from `start` in `order`."""
    numbered = with_sequence(valid.select(*AUDIT_FIELDS, *[c for c in order if c not in AUDIT_FIELDS]), order, start)
    return numbered.select("id", "table_name", "operation", "actor", "ts")


def append_audit(log: DataFrame | None, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new log rows, quarantined records): valid records numbered after the log's greatest id."""
    valid, quarantined = split_changes(changes)
    return number_changes(valid, next_id(log)), quarantined


def audit_report(log: DataFrame) -> DataFrame:
    """The log with the calendar date and the time of day (HH:mm:ss) in separate columns."""
    return log.select(
        "id", "table_name", "operation", "actor",
        F.to_date("ts").alias("change_date"),
        F.date_format("ts", "HH:mm:ss").alias("change_time"),
    )


# Oracle SQL (DuckDB dialect, over audit_changes) for the log and its report.
AUDIT_VALID_CONDITION = """
table_name IS NOT NULL AND operation IS NOT NULL AND actor IS NOT NULL AND ts IS NOT NULL
AND length(table_name) <= 100 AND length(operation) <= 100 AND length(actor) <= 100
"""

AUDIT_VALID_SQL = f"SELECT table_name, operation, actor, ts FROM audit_changes WHERE {AUDIT_VALID_CONDITION}"

APPEND_AUDIT_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, table_name, operation, actor) AS id,
       table_name, operation, actor, ts
FROM ({AUDIT_VALID_SQL})
"""

AUDIT_REPORT_SQL = f"""
SELECT id, table_name, operation, actor, CAST(ts AS DATE) AS change_date,
       strftime(ts, '%H:%M:%S') AS change_time
FROM ({APPEND_AUDIT_SQL})
"""
