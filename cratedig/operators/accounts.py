"""Account requests applied in bulk: closing accounts (restricted delete) and renaming them (cascaded update).

Both act on a whole batch of requests at once and either apply all of it or
none. Owned and wanted rows are counted per user before they meet the batch, so
an account with very many rows joins as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.operators.normalize import CATALOG_SQL
from cratedig.operators.relational import salted_join
from cratedig.schema import ALBUM_KEY


class BatchRefused(RuntimeError):
    """The batch would break a catalog rule; nothing was changed."""


def _counts(df: DataFrame, users: DataFrame, name: str) -> DataFrame:
    return df.groupBy("username").agg(F.count(F.lit(1)).alias(name)).join(users, on="username", how="left_semi")


def close_batch(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct catalog usernames with a 'close' request."""
    asked = requests.where(F.col("kind") == "close").select("username").distinct()
    return asked.join(users.select("username"), on="username", how="left_semi")


def delete_restrict(users: DataFrame, owns: DataFrame, wants: DataFrame, requests: DataFrame):
    """(batch report, users after the batch, blocked flag as a one-row frame).

    The report has one row per account to close with its owned and wanted rows;
    an account that still owns or wants something blocks the whole batch.
    """
    batch = close_batch(requests, users)
    report = (
        batch.join(_counts(owns, batch, "n_owns"), on="username", how="left")
        .join(_counts(wants, batch, "n_wants"), on="username", how="left")
        .select(
            "username",
            F.coalesce("n_owns", F.lit(0)).cast("bigint").alias("n_owns"),
            F.coalesce("n_wants", F.lit(0)).cast("bigint").alias("n_wants"),
        )
        .withColumn("blocked", (F.col("n_owns") + F.col("n_wants")) > 0)
    )
    remaining = users.join(batch, on="username", how="left_anti")
    return report, remaining


def rename_mapping(requests: DataFrame, users: DataFrame) -> DataFrame:
    """(username, new_username): per catalog user, its latest applicable rename request.

    Applicable: kind 'rename' with a new name. The latest requested_at wins and
    ties go to the larger request_id; exact repeats are copies of one request,
    so they cannot disagree. A combining max_by aggregate picks the winner, so
    an account with very many requests is reduced map-side.
    """
    applicable = (
        requests.where((F.col("kind") == "rename") & F.col("new_username").isNotNull())
        .join(users.select("username"), on="username", how="left_semi")
    )
    return applicable.groupBy("username").agg(
        F.max_by("new_username", F.struct("requested_at", "request_id")).alias("new_username")
    )


def _rename(df: DataFrame, mapping: DataFrame) -> DataFrame:
    cols = df.columns
    return salted_join(df, mapping, ["username"], ALBUM_KEY, "left").select(
        *[F.coalesce("new_username", "username").alias("username") if c == "username" else F.col(c) for c in cols]
    )


def rename_report(renamed_users: DataFrame, owns: DataFrame, wants: DataFrame) -> DataFrame:
    """(username, old_username, full_name, email, n_owns, n_wants) per user, counting owns and wants by `username`.

    `renamed_users` carries both names; `owns` and `wants` are keyed by the
    names in its username column (before or after renaming, consistently).
    """
    n_owns = owns.groupBy("username").agg(F.count(F.lit(1)).alias("n_owns"))
    n_wants = wants.groupBy("username").agg(F.count(F.lit(1)).alias("n_wants"))
    return (
        renamed_users.join(n_owns, on="username", how="left")
        .join(n_wants, on="username", how="left")
        .select(
            "username", "old_username", "full_name", "email",
            F.coalesce("n_owns", F.lit(0)).cast("bigint").alias("n_owns"),
            F.coalesce("n_wants", F.lit(0)).cast("bigint").alias("n_wants"),
        )
    )


def renamed(users: DataFrame, mapping: DataFrame) -> DataFrame:
    """Users with the new username of `mapping` applied and the former one kept as old_username."""
    return users.join(mapping, on="username", how="left").select(
        F.coalesce("new_username", "username").alias("username"),
        F.col("username").alias("old_username"), "full_name", "email", "password",
    )


def update_cascade(users: DataFrame, owns: DataFrame, wants: DataFrame, requests: DataFrame):
    """(report, renamed users, renamed owns, renamed wants, collisions).

    All renames apply at once from the old names, so a chain a->b, b->c does
    not compose. `collisions` lists usernames two users would end up sharing;
    the caller must refuse the batch if it is not empty.
    """
    mapping = rename_mapping(requests, users)
    renamed_users = renamed(users, mapping)
    collisions = renamed_users.groupBy("username").agg(F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") > 1)
    old_keyed = renamed_users.select(
        F.col("old_username").alias("username"), F.col("username").alias("old_username"), "full_name", "email"
    )
    report = rename_report(old_keyed, owns, wants).select(
        F.col("old_username").alias("username"), F.col("username").alias("old_username"),
        "full_name", "email", "n_owns", "n_wants",
    )
    users_out = renamed_users.select("username", "full_name", "email", "password")
    return report, users_out, _rename(owns, mapping), _rename(wants, mapping), collisions


# Oracle SQL (DuckDB dialect) for the two batch reports.
DELETE_RESTRICT_SQL = CATALOG_SQL + """
, batch AS (
    SELECT DISTINCT r.username FROM account_requests r
    WHERE r.kind = 'close' AND EXISTS (SELECT 1 FROM users u WHERE u.username = r.username)
)
SELECT b.username,
       (SELECT count(*) FROM owns o WHERE o.username = b.username) AS n_owns,
       (SELECT count(*) FROM wants w WHERE w.username = b.username) AS n_wants,
       (SELECT count(*) FROM owns o WHERE o.username = b.username)
         + (SELECT count(*) FROM wants w WHERE w.username = b.username) > 0 AS blocked
FROM batch b
"""

UPDATE_CASCADE_SQL = CATALOG_SQL + """
, applicable AS (
    SELECT DISTINCT request_id, username, new_username, requested_at FROM account_requests r
    WHERE kind = 'rename' AND new_username IS NOT NULL
      AND EXISTS (SELECT 1 FROM users u WHERE u.username = r.username)
), mapping AS (
    SELECT username, new_username FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY requested_at DESC, request_id DESC) AS rk
        FROM applicable) WHERE rk = 1
)
SELECT coalesce(m.new_username, u.username) AS username, u.username AS old_username, u.full_name, u.email,
       (SELECT count(*) FROM owns o WHERE o.username = u.username) AS n_owns,
       (SELECT count(*) FROM wants w WHERE w.username = u.username) AS n_wants
FROM users u LEFT JOIN mapping m ON u.username = m.username
"""
