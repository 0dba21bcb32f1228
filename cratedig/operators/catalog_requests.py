"""Requested changes to bands, albums and editions: rows appended, deleted or given a new key.

Each function judges all requests of its kind against the catalog at once and returns one
row per request; a second one makes the changed tables from that verdict. Keys compare
exactly, and a key with a null in it names nothing. Exact repeats of a request count once.
What refers to what is read from the catalog's references.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.operators.relational import salted_join
from cratedig.schema import CATALOG_TABLES, REFERENCES

# The tables that requests can change, with the columns that an insert fills.
INSERT_COLUMNS = {
    "bands": ("band_name",),
    "albums": ("title", "release_year", "band_name"),
    "editions": CATALOG_TABLES["editions"].key,
}
# The columns of a request that hold the new key of a renamed row.
NEW_KEY = {"bands": ("new_name",), "albums": ("new_name", "new_year")}


def of_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == kind).distinct()


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _mark(rows: DataFrame, keys: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """`rows` with a flag that tells whether their key is among `keys`.

    `keys` can be a whole catalog table: it is first cut to the keys asked for.
    """
    asked = keys.select(*key).join(rows.select(*key).distinct(), on=list(key), how="left_semi").distinct()
    marked = rows.join(asked.withColumn(name, F.lit(True)), on=list(key), how="left")
    return marked.withColumn(name, F.coalesce(name, F.lit(False)))


def _count_children(cat, parent: str, rows: DataFrame) -> DataFrame:
    """`rows` with n_children, the catalog rows that refer to their key."""
    key = list(CATALOG_TABLES[parent].key)
    keys = rows.select(*key).distinct()
    counts = [
        salted_join(cat.table(r.child), keys, key, CATALOG_TABLES[r.child].key, "left_semi")
        .groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        for r in REFERENCES if r.parent == parent
    ]
    total = _union(counts).groupBy(*key).agg(F.sum("_n").alias("n_children"))
    return rows.join(total, on=key, how="left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint"))


def _whole_batches(rows: DataFrame, fault: F.Column, name: str) -> DataFrame:
    """`rows` with a flag that is true where no request of the batch is at fault."""
    refused = rows.where(fault).select("batch_id", F.lit(True).alias("_refused")).distinct()
    return rows.join(refused, on="batch_id", how="left").withColumn(name, F.col("_refused").isNull())


def judge_deletes(cat, requests: DataFrame) -> DataFrame:
    """(request_id, batch_id, table_name, found, n_children, deleted).

    A batch is refused whole if any row it names is still referred to, even by rows
    that are to be deleted too.
    """
    asked, parts = of_kind(requests, "delete"), []
    for table in INSERT_COLUMNS:
        rows = _mark(asked.where(F.col("table_name") == table), cat.table(table), CATALOG_TABLES[table].key, "found")
        n = F.when(F.col("found"), F.col("n_children")).otherwise(0)
        parts.append(_count_children(cat, table, rows).select("request_id", "batch_id", "table_name", "found", n.alias("n_children")))
    judged = _whole_batches(_union(parts), F.col("n_children") > 0, "_whole")
    return judged.select(
        "request_id", "batch_id", "table_name", "found", "n_children", (F.col("found") & F.col("_whole")).alias("deleted")
    )


def delete_rows(cat, requests: DataFrame, verdict: DataFrame) -> dict[str, DataFrame]:
    """Bands, albums and editions without the deleted rows."""
    gone = of_kind(requests, "delete").join(verdict.where("deleted").select("request_id"), "request_id", "left_semi")
    return {
        t: cat.table(t).join(gone.where(F.col("table_name") == t).select(*CATALOG_TABLES[t].key), list(CATALOG_TABLES[t].key), "left_anti")
        for t in INSERT_COLUMNS
    }


def judge_inserts(cat, requests: DataFrame) -> DataFrame:
    """(request_id, batch_id, table_name, fault, appended).

    fault is the first that holds: 'null' (a column is missing), 'duplicate' (the key is in
    the catalog or on another insert) or 'orphan' (the album's band or the edition's album is
    neither in the catalog nor in the same batch). A batch with a fault is refused whole.
    """
    asked, parts = of_kind(requests, "insert"), []
    parents = {r.child: r for r in REFERENCES if r.child in INSERT_COLUMNS and r.parent in INSERT_COLUMNS}
    for table, columns in INSERT_COLUMNS.items():
        key, into = list(CATALOG_TABLES[table].key), asked.where(F.col("table_name") == table)
        repeated = into.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        rows = _mark(_mark(into, cat.table(table), key, "_present"), repeated, key, "_repeated")
        orphan = F.lit(False)
        if table in parents:
            ref = parents[table]
            rows = _mark(rows, cat.table(ref.parent), ref.columns, "_parent")
            rows = _mark(rows, asked.where(F.col("table_name") == ref.parent), ["batch_id", *ref.columns], "_new_parent")
            orphan = ~(F.col("_parent") | F.col("_new_parent"))
        missing = F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False))
        fault = F.when(missing, "null").when(F.col("_present") | F.col("_repeated"), "duplicate").when(orphan, "orphan")
        parts.append(rows.select("request_id", "batch_id", "table_name", fault.alias("fault")))
    judged = _whole_batches(_union(parts), F.col("fault").isNotNull(), "appended")
    return judged.select("request_id", "batch_id", "table_name", "fault", "appended")


def insert_rows(cat, requests: DataFrame, verdict: DataFrame) -> dict[str, DataFrame]:
    """Bands, albums and editions with the appended rows; links to pages and covers are null in those."""
    new = of_kind(requests, "insert").join(verdict.where("appended").select("request_id"), "request_id", "left_semi")
    return {
        t: cat.table(t).unionByName(new.where(F.col("table_name") == t).select(*columns), allowMissingColumns=True)
        for t, columns in INSERT_COLUMNS.items()
    }


def judge_rekeys(cat, requests: DataFrame) -> DataFrame:
    """(request_id, table_name, status, n_children).

    status is the first that holds: 'null' (an old or new key is incomplete), 'unknown' (no such
    row), 'superseded' (a later request names the same row), 'editions' (the album has
    editions), 'taken' (the new key exists or another request asks for it) or 'applied'.
    n_children counts the rows that take on the new key.
    """
    asked, parts = of_kind(requests, "rekey"), []
    for table, new_key in NEW_KEY.items():
        key = list(CATALOG_TABLES[table].key)
        new_as_key = [F.col(n).alias(k) for n, k in zip(new_key, key)]
        missing = F.greatest(*[F.col(c).isNull() for c in (*key, *new_key)], F.lit(False))
        rows = _mark(asked.where(F.col("table_name") == table), cat.table(table), key, "_found")
        rows = rows.withColumn("status", F.when(missing, "null").when(~F.col("_found"), "unknown"))
        last = rows.where(F.col("status").isNull()).groupBy(*key).agg(F.max("request_id").alias("_last"))
        rows = rows.join(last, on=key, how="left").withColumn(
            "status", F.coalesce("status", F.when(F.col("request_id") < F.col("_last"), "superseded"))
        )
        if table == "albums":
            rows = _mark(rows, cat.table("editions"), key, "_editions")
            rows = rows.withColumn("status", F.coalesce("status", F.when(F.col("_editions"), "editions")))
        wanted = rows.where(F.col("status").isNull()).select("request_id", *new_as_key)
        clash = _mark(wanted, cat.table(table), key, "_exists")
        twice = wanted.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        taken = _mark(clash, twice, key, "_twice").where(F.col("_exists") | F.col("_twice"))
        rows = rows.join(taken.select("request_id", F.lit("taken").alias("_taken")), on="request_id", how="left")
        rows = rows.withColumn("status", F.coalesce("status", "_taken", F.lit("applied")))
        n = F.when(F.col("status") == "applied", F.col("n_children")).otherwise(0)
        parts.append(_count_children(cat, table, rows).select("request_id", "table_name", "status", n.alias("n_children")))
    return _union(parts)


def _with_new_key(df: DataFrame, mapping: DataFrame, key: Sequence[str], new_key: Sequence[str], spread: Sequence[str]) -> DataFrame:
    moved = salted_join(df, mapping, key, spread, "left")
    renamed = dict(zip(key, new_key))
    changed = F.col(new_key[0]).isNotNull()
    return moved.select(*[F.when(changed, F.col(renamed[c])).otherwise(F.col(c)).alias(c) if c in renamed else F.col(c) for c in df.columns])


def rekey_rows(cat, requests: DataFrame, verdict: DataFrame) -> dict[str, DataFrame]:
    """Bands, albums, tracks and wants under the new keys, all applied at once; genres keep the old ones."""
    applied = of_kind(requests, "rekey").join(verdict.where("status = 'applied'").select("request_id"), "request_id", "left_semi")
    out = {t: cat.table(t) for t in ("bands", "albums", "tracks", "wants")}
    for parent, new_key in NEW_KEY.items():
        key = CATALOG_TABLES[parent].key
        mapping = applied.where(F.col("table_name") == parent).select(*key, *new_key)
        for t in [parent, *[r.child for r in REFERENCES if r.parent == parent and r.child in out]]:
            out[t] = _with_new_key(out[t], mapping, key, new_key, CATALOG_TABLES[t].key)
    return out
