"""Bulk integrity checks of the catalog: not-null, primary keys and references,
plus restricted deletes and cascaded key updates.

A check returns the offending rows or their counts as a DataFrame; `require_*`
helpers run one small job and raise when a rule breaks, so a load can refuse
to publish. Reference checks are left-anti joins, which Spark plans as
broadcast or shuffled hash/sort-merge joins by size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.operators.normalize import CATALOG_SQL
from cratedig.operators.relational import salted_join
from cratedig.schema import ALBUM_KEY, CATALOG_TABLES, REFERENCES, Reference


class IntegrityError(RuntimeError):
    """A catalog rule is broken; nothing may be published."""


def null_profile(df: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """(feed, column_name, n_rows, n_null) for each column, in one pass over the frame."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(columns)])
    )
    return counts.select(F.col("_rows").alias("n_rows"), stacked.alias("_c")).select(
        F.lit(feed).alias("feed"), "_c.column_name", "n_rows", "_c.n_null"
    )


# Feed columns that fill a required catalog column, per feed.
REQUIRED_FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "disc_feed": ("album_id", "title", "release_year", "band_name"),
    "track_feed": ("album_id", "track_title", "duration"),
    "edition_feed": ("album_id", "edition_year", "country", "format"),
    "member_feed": ("full_name", "username", "email", "password"),
    "owned_feed": ("username", "title", "release_year", "edition_year", "country", "format"),
    "wish_feed": ("username", "title", "release_year"),
}


def check_not_null(feeds) -> DataFrame:
    """Null profile of every feed column that feeds a required catalog column."""
    out = None
    for feed, cols in REQUIRED_FEED_COLUMNS.items():
        part = null_profile(feeds[feed], feed, cols)
        out = part if out is None else out.unionByName(part)
    return out


def null_violations(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Rows with a null in any required column."""
    cond = None
    for c in required:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond) if cond is not None else df.limit(0)


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def key_conflicts(rows: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys whose rows carry two or more distinct value tuples (null counts as a value)."""
    variants = rows.select(*key, *values).distinct()
    return variants.groupBy(*key).agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") > 1)


def conflict_summary(table: str, conflicts: DataFrame) -> DataFrame:
    return conflicts.agg(
        F.count(F.lit(1)).alias("n_conflicting_keys"),
        F.coalesce(F.sum("n_variants"), F.lit(0)).cast("bigint").alias("n_variants"),
    ).select(F.lit(table).alias("table_name"), "n_conflicting_keys", "n_variants")


def orphans(child: DataFrame, parent: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Child rows whose referenced columns match no parent row."""
    keys = parent.select(*columns)
    if list(columns) == ["username"]:  # one account can hold a large share of the child's rows
        return salted_join(child, keys, columns, ALBUM_KEY, "left_anti")
    return child.join(keys, on=list(columns), how="left_anti")


def reference_orphans(cat, refs: Iterable[Reference] = REFERENCES) -> dict[Reference, DataFrame]:
    return {r: orphans(cat.table(r.child), cat.table(r.parent), r.columns) for r in refs}


def check_foreign_key(cat) -> tuple[DataFrame, dict[Reference, DataFrame]]:
    """(child_table, parent_table, n_orphans) for the seven references, and the orphan rows."""
    found = reference_orphans(cat)
    out = None
    for ref, rows in found.items():
        part = rows.agg(F.count(F.lit(1)).alias("n_orphans")).select(
            F.lit(ref.child).alias("child_table"), F.lit(ref.parent).alias("parent_table"), "n_orphans"
        )
        out = part if out is None else out.unionByName(part)
    return out, found


def orphan_table(found: dict[Reference, DataFrame]) -> DataFrame:
    """All orphan rows in one frame: (child_table, parent_table, row), the child row as JSON.

    One plan for the seven references, so builds they share are computed once.
    """
    out = None
    for ref, rows in found.items():
        part = rows.select(
            F.lit(ref.child).alias("child_table"), F.lit(ref.parent).alias("parent_table"),
            F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_counts(orphans: DataFrame, refs: Iterable[Reference] = REFERENCES) -> DataFrame:
    """(child_table, parent_table, n_orphans) for each reference, zeros included, from an orphan table."""
    out = None
    for ref in refs:
        part = (
            orphans.where((F.col("child_table") == ref.child) & (F.col("parent_table") == ref.parent))
            .agg(F.count(F.lit(1)).alias("n_orphans"))
            .select(F.lit(ref.child).alias("child_table"), F.lit(ref.parent).alias("parent_table"), "n_orphans")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _first_or_none(df: DataFrame):
    rows = df.limit(1).collect()
    return rows[0] if rows else None


def require_no_rows(df: DataFrame, message: str) -> None:
    """Raise IntegrityError if the frame has any row (reads at most one row)."""
    row = _first_or_none(df)
    if row is not None:
        raise IntegrityError(f"{message}: {row.asDict()}")


def require_references(cat, refs: Iterable[Reference]) -> None:
    for ref, rows in reference_orphans(cat, refs).items():
        require_no_rows(rows.select(*ref.columns), f"{ref.child} rows reference no {ref.parent} row")


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule) with the number of violating rows or keys, in one job.

    Rules: `not_null` (rows with a null in a required column) and
    `primary_key` (keys held by more than one row).
    """
    out = None
    for name, df in tables.items():
        spec = CATALOG_TABLES[name]
        nulls = null_violations(df, spec.required).agg(F.count(F.lit(1)).alias("n"))
        dups = duplicate_keys(df, spec.key).agg(F.count(F.lit(1)).alias("n"))
        for rule, part in (("not_null", nulls), ("primary_key", dups)):
            part = part.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "n")
            out = part if out is None else out.unionByName(part)
    return out


# Oracle SQL (DuckDB dialect) stating the check results over the feeds.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{col}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({col}) AS n_null FROM {feed}"
    for feed, cols in REQUIRED_FEED_COLUMNS.items()
    for col in cols
)

CHECK_PRIMARY_KEY_SQL = CATALOG_SQL + """
, variants AS (
    SELECT 'bands' AS table_name, n FROM (
        SELECT band_name, count(*) AS n FROM (SELECT DISTINCT band_name, band_url FROM disc_feed)
        GROUP BY band_name)
    UNION ALL
    SELECT 'albums', n FROM (
        SELECT title, release_year, count(*) AS n FROM (
            SELECT DISTINCT title, release_year, cover_url, band_name FROM disc)
        GROUP BY title, release_year)
    UNION ALL
    SELECT 'tracks', n FROM (
        SELECT track_title, title, release_year, count(*) AS n FROM (
            SELECT DISTINCT track_title, title, release_year, duration_s FROM track_pairs)
        GROUP BY track_title, title, release_year)
    UNION ALL
    SELECT 'users', n FROM (
        SELECT username, count(*) AS n FROM (
            SELECT DISTINCT username, full_name, email, password FROM member_feed)
        GROUP BY username)
    UNION ALL
    SELECT 'owns', n FROM (
        SELECT username, title, release_year, format, edition_year, country, count(*) AS n FROM (
            SELECT DISTINCT * FROM owned_rows)
        GROUP BY username, title, release_year, format, edition_year, country)
), names(table_name) AS (VALUES ('bands'), ('albums'), ('tracks'), ('users'), ('owns'))
SELECT t.table_name, count(v.n) AS n_conflicting_keys, CAST(coalesce(sum(v.n), 0) AS BIGINT) AS n_variants
FROM names t LEFT JOIN variants v ON t.table_name = v.table_name AND v.n > 1
GROUP BY t.table_name
"""

CHECK_FOREIGN_KEY_SQL = CATALOG_SQL + """
SELECT 'albums' AS child_table, 'bands' AS parent_table, count(*) AS n_orphans FROM albums c
WHERE NOT EXISTS (SELECT 1 FROM bands p WHERE p.band_name = c.band_name)
UNION ALL
SELECT 'tracks', 'albums', count(*) FROM tracks c
WHERE NOT EXISTS (SELECT 1 FROM albums p WHERE p.title = c.title AND p.release_year = c.release_year)
UNION ALL
SELECT 'editions', 'albums', count(*) FROM editions c
WHERE NOT EXISTS (SELECT 1 FROM albums p WHERE p.title = c.title AND p.release_year = c.release_year)
UNION ALL
SELECT 'owns', 'users', count(*) FROM owns c
WHERE NOT EXISTS (SELECT 1 FROM users p WHERE p.username = c.username)
UNION ALL
SELECT 'owns', 'editions', count(*) FROM owns c
WHERE NOT EXISTS (SELECT 1 FROM editions p WHERE p.title = c.title AND p.release_year = c.release_year
                  AND p.format = c.format AND p.edition_year = c.edition_year AND p.country = c.country)
UNION ALL
SELECT 'wants', 'users', count(*) FROM wants c
WHERE NOT EXISTS (SELECT 1 FROM users p WHERE p.username = c.username)
UNION ALL
SELECT 'wants', 'albums', count(*) FROM wants c
WHERE NOT EXISTS (SELECT 1 FROM albums p WHERE p.title = c.title AND p.release_year = c.release_year)
"""
