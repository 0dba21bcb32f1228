"""Collection statistics kept up to date by deliveries that change the feeds.

Each member's editions are stored as counts by release year. Counts can be taken back, which a minimum or a maximum
alone could not, and the statistics follow from them. A delivery touches the editions it names, and
everything of members who come or go; only these are looked at in the feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.operators.normalize import build_owns, member_names
from cratedig.operators.relational import salted_join
from cratedig.schema import EDITION_KEY

_OWNED = ["username", *EDITION_KEY]
FIGURES = ["n_editions", "oldest_year", "newest_year", "mean_year"]


def editions_by_year(owns: DataFrame) -> DataFrame:
    """(username, release_year, n): owned editions of each member by release year."""
    return owns.groupBy("username", "release_year").agg(F.count(F.lit(1)).alias("n"))


def statistics(by_year: DataFrame) -> DataFrame:
    """The statistics of every member with an edition of a known year, from the counts by year."""
    year = F.when(F.col("release_year") > 0, F.col("release_year"))
    known = F.when(F.col("release_year") > 0, F.col("n"))
    stats = by_year.groupBy("username").agg(
        F.sum("n").alias("n_editions"), F.min(year).alias("oldest_year"), F.max(year).alias("newest_year"),
        F.sum(year.cast("bigint") * F.col("n")).alias("total"), F.sum(known).alias("known"),
    )
    # Rounded in whole numbers, halves up.
    return stats.where("known > 0").select("username", *FIGURES[:3], F.expr("(2 * total + known) div (2 * known)").cast("int").alias("mean_year"))


def _years(df: DataFrame) -> DataFrame:
    return df.withColumns({y: F.col(y).try_cast("int") for y in ("release_year", "edition_year")})


def moved_members(members: tuple[DataFrame, DataFrame], changed: DataFrame) -> DataFrame:
    """Usernames that come or go with a delivery: from the member feed before and after it, and the rows that it drops or adds."""
    touched = changed.select("username").where("username is not null").distinct()
    there = [member_names(m).join(touched, "username", "left_semi").distinct() for m in members]
    return there[0].exceptAll(there[1]).unionByName(there[1].exceptAll(there[0]))


def touched_rows(owned: DataFrame, moved: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows of the owned feed that belong to `moved` members or hold an edition that the delivery drops or adds for its owner.

    A row that does both comes twice, which owned editions do not show.
    """
    keys = _years(changed.select(*_OWNED)).distinct().alias("key")
    own = {c: F.col(f"own.{c}").try_cast("int") if c.endswith("_year") else F.col(f"own.{c}") for c in _OWNED}
    named = owned.alias("own").join(keys, reduce(Column.__and__, [own[c].eqNullSafe(F.col(f"key.{c}")) for c in _OWNED]), "left_semi")
    return salted_join(owned, moved, ["username"], ["title", "edition_year"], "left_semi").unionByName(named)


def changes_by_year(owned: tuple[DataFrame, DataFrame], members: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(username, release_year, n): what a delivery adds to the counts by year, or takes off.

    `owned` has the touched rows of the owned feed before and after it, `members` the member feed.
    """
    parts = [editions_by_year(build_owns(o, m)).withColumn("n", sign * F.col("n")) for o, m, sign in zip(owned, members, (-1, 1))]
    return parts[0].unionByName(parts[1]).groupBy("username", "release_year").agg(F.sum("n").alias("n")).where("n <> 0")


def updated(by_year: DataFrame, changes: DataFrame) -> DataFrame:
    """The counts by year after a delivery."""
    return by_year.unionByName(changes).groupBy("username", "release_year").agg(F.sum("n").alias("n")).where("n > 0")


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Everyone with statistics before or after, the later figures, and whether they are new, gone, changed or the same."""
    figures = F.struct(*FIGURES)
    both = before.select("username", figures.alias("before")).join(after.select("username", figures.alias("after")), "username", "full_outer")
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone").when(F.col("before") != F.col("after"), "changed").otherwise("same")
    return both.select("username", *[F.col(f"after.{c}").alias(c) for c in FIGURES], change.alias("change"))
