"""Loading the catalog: build, validate as a whole, publish one snapshot.

The eight tables are written once to a new snapshot folder; every column is
computed by that write, so a bad year or duration fails the job there. The
checks then read the written tables (cheap, and the lineage is cut): nulls in
required columns and duplicate keys in one job, the seven references in
another. Only if all pass is the completion marker written. A failure leaves
an unpublished folder that readers refuse.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import integrity as C
from cratedig.operators.normalize import CATALOG_SQL
from cratedig.plans.catalog import Catalog, Feeds
from cratedig.schema import CATALOG_ORDER, CATALOG_TABLES, REFERENCES
from cratedig.sources import snapshot as S
from cratedig.sources.feeds import conform


@dataclass
class LoadResult:
    path: str
    counts: dict[str, int]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(n, self.counts[n]) for n in CATALOG_ORDER], "table_name string, n_rows bigint"
        )


def reference_counts(cat) -> DataFrame:
    counts, _ = C.check_foreign_key(cat)
    return counts


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """(table_name, rule, n) for 'rows', 'not_null' (rows with a null in a required column) and
    'primary_key' (keys held by more than one row): one scan for the first two, one aggregate for keys."""
    spec = CATALOG_TABLES[name]
    any_null = None
    for c in spec.required:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(any_null, F.lit(1))).alias("not_null"))
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n")) for r in ("rows", "not_null")])).alias("_r")
    ).select("_r.rule", "_r.n")
    dups = C.duplicate_keys(df, spec.key).agg(F.count(F.lit(1)).alias("n")).select(F.lit("primary_key").alias("rule"), "n")
    return stacked.unionByName(dups).select(F.lit(name).alias("table_name"), "rule", "n")


def validate(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Check not-null, keys and references; raise IntegrityError on any break.

    Two independent jobs run side by side: the per-table profile (row count,
    rows with a null in a required column, duplicate keys) and the orphan
    counts of the seven references. Returns the row count of every table.
    """
    profile = None
    for name in CATALOG_ORDER:
        part = table_profile(name, tables[name])
        profile = part if profile is None else profile.unionByName(part)
    refs_frame = reference_counts(Catalog(Feeds({}), tables))
    with ThreadPoolExecutor(max_workers=2) as pool:
        profile_rows, ref_rows = pool.submit(profile.collect), pool.submit(refs_frame.collect)
        found = {(r.table_name, r.rule): r.n for r in profile_rows.result()}
        refs = {(r.child_table, r.parent_table): r.n_orphans for r in ref_rows.result()}
    broken = {k: v for k, v in found.items() if k[1] != "rows" and v}
    if broken:
        raise C.IntegrityError(f"catalog rules broken (table, rule): {broken}")
    orphaned = {k: v for k, v in refs.items() if v}
    if orphaned:
        raise C.IntegrityError(f"rows reference no parent (child, parent): {orphaned}")
    return {name: found[(name, "rows")] for name in CATALOG_ORDER}


def load_catalog(spark: SparkSession, feeds: Feeds, root: str) -> LoadResult:
    """Build, write, validate and publish the catalog as a new snapshot under `root`."""
    cat = Catalog(feeds)
    path = S.new_snapshot_path(root)
    staged = {n: conform(cat.table(n), CATALOG_TABLES[n].schema) for n in CATALOG_ORDER}
    S.write_tables(staged, path)
    written = {n: spark.read.parquet(f"{path}/{n}") for n in CATALOG_ORDER}
    counts = validate(spark, written)
    S.publish(spark, path, {"tables": list(CATALOG_ORDER), "rows": counts, "references": len(REFERENCES)})
    return LoadResult(path, counts)


def append_rows(cat: Catalog, table: str, rows: DataFrame) -> Catalog:
    """The catalog with `rows` added to one table; raises IntegrityError if a rule would break.

    Checks cost in proportion to the new rows: nulls in required columns among
    them, keys repeated among them or already in the table (a semi-join), and
    the references the table makes. The returned catalog is lazy; write or
    publish it to keep it.
    """
    spec = CATALOG_TABLES[table]
    new = conform(rows, spec.schema)
    current = cat.table(table)
    # Violation messages name key columns only, so no password is ever printed.
    C.require_no_rows(C.null_violations(new, spec.required).select(*spec.key), f"{table}: a required column is null")
    C.require_no_rows(C.duplicate_keys(new, spec.key), f"{table}: new rows repeat a key")
    C.require_no_rows(
        new.join(current.select(*spec.key), on=list(spec.key), how="left_semi").select(*spec.key),
        f"{table}: key already present",
    )
    out = cat.with_tables(**{table: current.unionByName(new)})
    C.require_references(out.with_tables(**{table: new}), [r for r in REFERENCES if r.child == table])
    return out


def published_catalog(spark: SparkSession, path: str) -> Catalog:
    """A catalog whose eight tables are read from a published snapshot."""
    tables = S.read_snapshot(spark, path)
    return Catalog(Feeds({}), tables)


# Oracle SQL (DuckDB dialect): the row count of each catalog table.
LOAD_CATALOG_SQL = CATALOG_SQL + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS n_rows" for n in CATALOG_ORDER
)
