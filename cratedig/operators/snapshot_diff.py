"""What changed between two snapshots of the catalog, table by table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.schema import CATALOG_TABLES

#: Columns that are compared but never written out.
SECRET = ("password",)


def changed_rows(table: str, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of a catalog table that were added, removed or changed.

    `change` tells which; every column outside the key comes twice, as it was before and
    after. Keys are unique in each snapshot, so grouping both by key brings two rows together at most.
    """
    key = CATALOG_TABLES[table].key
    values = [c for c in earlier.columns if c not in key]

    def side(df: DataFrame, name: str) -> DataFrame:
        other = "after" if name == "before" else "before"
        row = F.struct(F.lit(True).alias("present"), *values)
        return df.select(*key, row.alias(name)).withColumn(other, F.lit(None).cast(df.select(row).schema[0].dataType))

    both = side(earlier, "before").unionByName(side(later, "after"))
    met = both.groupBy(*key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    shown = [F.col(f"{when}.{c}").alias(f"{c}_{when}") for c in values if c not in SECRET for when in ("before", "after")]
    return met.where(~F.col("before").eqNullSafe(F.col("after"))).select(*key, change.alias("change"), *shown)


def change_counts(table: str, earlier: DataFrame, changed: DataFrame) -> DataFrame:
    """(table_name, n_added, n_removed, n_changed, n_same) from the earlier snapshot's rows and the changed ones."""
    rows = earlier.select(F.lit("earlier").alias("change")).unionByName(changed.select("change"))
    n = {c: F.count(F.when(F.col("change") == c, 1)) for c in ("added", "removed", "changed", "earlier")}
    return rows.agg(
        F.lit(table).alias("table_name"), n["added"].alias("n_added"), n["removed"].alias("n_removed"),
        n["changed"].alias("n_changed"), (n["earlier"] - n["removed"] - n["changed"]).alias("n_same"),
    )
