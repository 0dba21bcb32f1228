"""Bulk integrity checks: null profiles, conflicting keys, orphans and their side output."""

import json

from cratedig.operators import integrity as C
from cratedig.schema import REFERENCES
from tests.fixtures import catalog, feeds


def test_orphans_are_counted_and_listed(spark):
    wishes = [("sol", "Nowhere", "1999"), ("sol", "Low Tide", "1971")]
    cat = catalog(spark, wish_feed=wishes)
    counts, found = C.check_foreign_key(cat)
    got = {(r.child_table, r.parent_table): r.n_orphans for r in counts.collect()}
    assert len(got) == len(REFERENCES) and got[("wants", "albums")] == 1
    assert sum(got.values()) == 1
    table = C.orphan_table(found)
    rows = [(r.child_table, r.parent_table, json.loads(r.row)) for r in table.collect()]
    assert rows == [("wants", "albums", {"title": "Nowhere", "release_year": 1999, "username": "sol"})]
    recount = {(r.child_table, r.parent_table): r.n_orphans for r in C.orphan_counts(table).collect()}
    assert recount == got


def test_null_profile_counts_nulls_not_empty_strings(spark):
    f = feeds(spark)
    profile = {(r.feed, r.column_name): (r.n_rows, r.n_null) for r in C.check_not_null(f).collect()}
    assert len(profile) == 24
    assert profile[("track_feed", "track_title")] == (10, 1)
    assert profile[("track_feed", "duration")] == (10, 1)
    assert profile[("owned_feed", "username")] == (11, 1)


def test_key_conflicts_count_null_as_a_value(spark):
    rows = spark.createDataFrame([("k", None), ("k", "a"), ("j", "a"), ("j", "a")], "key string, v string")
    conflicts = C.key_conflicts(rows, ["key"], ["v"])
    assert [tuple(r) for r in conflicts.collect()] == [("k", 2)]
    summary = C.conflict_summary("t", conflicts).first()
    assert (summary.n_conflicting_keys, summary.n_variants) == (1, 2)
