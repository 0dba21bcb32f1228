"""Statistics carried on by a delivery against building them anew from the later feeds."""

import pytest
from cratedig.operators import stats_upkeep as ST
from cratedig.plans import jobs
from cratedig.schema import FEED_CHANGES_SCHEMA, FEED_SCHEMAS
from tests.fixtures import write_feeds


def test_each_kind_of_change(spark, scratch):
    """Made-up records: a copy less, a copy that another row still holds, a member gone and one that comes."""
    base = write_feeds(spark, scratch)
    lines = [
        ("owned_feed", "drop", "noa;Low Tide;1971;1984;UK;Vinyl;NM"), ("owned_feed", "drop", "noa;Quiet Rooms;1990;1990;US;Vinyl;M"),
        ("member_feed", "drop", "Lua Gomez Garcia;lua;lua@example.com;w"), ("member_feed", "add", "Noa;NOA;noa@example.com;q"),
        ("member_feed", "drop", "Sol Vidal;sol;sol@example.com;v"), ("owned_feed", "add", "sol;Static;01991;1991;Europe;Cassette;M"),
    ]
    spark.createDataFrame([(i, f, a, line) for i, (f, a, line) in enumerate(lines)], FEED_CHANGES_SCHEMA).write.parquet(f"{base}/feed_changes.parquet")
    assert {tuple(r) for r in jobs.stats_from_changes(spark, base).collect()} == {
        ("noa", 2, 1971, 1991, 1981, "changed"), ("iker", 2, 1990, 1990, 1990, "same"), ("lua", None, None, None, None, "gone"),
        ("NOA", 1, 1971, 1971, 1971, "new"), ("sol", 1, 1991, 1991, 1991, "new"),
    }


def test_only_touched_rows_are_looked_at_again(spark):
    """Made-up rows: one of a member who comes, one of a changed edition with its year written otherwise, and two others."""
    owned = spark.createDataFrame([(u, t, y, "1991", "UK", "CD", "M") for u, t, y in (("new", "A", "1990"), ("old", "B", "01990"), ("old", "C", "1990"), (None, "B", "1990"))], FEED_SCHEMAS["owned_feed"])
    changed = spark.createDataFrame([("old", "B", "1990", "1991", "UK", "CD", "G")], FEED_SCHEMAS["owned_feed"])
    moved = spark.createDataFrame([("new",)], "username string")
    assert sorted(tuple(r)[:3] for r in ST.touched_rows(owned, moved, changed).select("username", "title", "release_year").collect()) == [("new", "A", "1990"), ("old", "B", "01990")]
