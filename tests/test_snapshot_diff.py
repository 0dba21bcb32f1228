"""The next delivery of the feeds, and what it changes in the catalog."""

import duckdb
import pandas as pd

from cratedig.operators import feed_files as FF
from cratedig.operators import normalize as N
from cratedig.operators import snapshot_diff as D
from cratedig.plans import jobs
from cratedig.schema import CATALOG_ORDER, CATALOG_TABLES, FEED_CHANGES_SCHEMA, FEED_SCHEMAS
from cratedig.sources import snapshot as S
from tests.conftest import data_dir
from tests.fixtures import frame
from tests.test_csv_dialect import brute_force_split


def _catalog(feeds):
    """All catalog tables as {key: other values}, built by DuckDB from lists of feed rows."""
    con = duckdb.connect()
    for name, rows in feeds.items():
        columns = FEED_SCHEMAS[name].names
        data = {c: [r[i] for r in rows] for i, c in enumerate(columns)}
        con.register("incoming", pd.DataFrame(data, dtype=object))
        con.execute(f"CREATE TABLE {name} AS SELECT {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in columns)} FROM incoming")
    out = {}
    for table in CATALOG_ORDER:
        cur = con.execute(getattr(N, f"BUILD_{table.upper()}_SQL"))
        names = [d[0] for d in cur.description]
        key = CATALOG_TABLES[table].key
        out[table] = {
            tuple(r[names.index(k)] for k in key): tuple(v for v, n in zip(r, names) if n not in key) for r in cur.fetchall()
        }
    return out


def test_counts_match_catalogs_built_before_and_after(spark):
    base = data_dir("sf0.01")
    before = {f: [tuple(r) for r in spark.read.parquet(f"{base}/{f}.parquet").select(*FEED_SCHEMAS[f].names).collect()] for f in FEED_SCHEMAS}
    after = {}
    changes = spark.read.parquet(f"{base}/feed_changes.parquet").collect()
    for feed, rows in before.items():
        lines = {a: [tuple(brute_force_split(c.line)) for c in changes if (c.feed, c.action) == (feed, a)] for a in ("drop", "add")}
        gone = set(lines["drop"])
        after[feed] = [r for r in rows if r not in gone] + lines["add"]
    old, new = _catalog(before), _catalog(after)
    expected = set()
    for table in CATALOG_ORDER:
        a, b = old[table], new[table]
        same = sum(b[k] == v for k, v in a.items() if k in b)
        common = len(a.keys() & b.keys())
        expected.add((table, len(b.keys() - a.keys()), len(a.keys() - b.keys()), common - same, same))
    assert {tuple(r) for r in jobs.catalog_snapshot_diff(spark, base).collect()} == expected


def test_drops_take_all_equal_rows_and_come_before_adds(spark):
    wishes = frame(spark, "wish_feed", [("sol", "Tide", None), ("sol", "Tide", None), ("noa", "Tide", "1")])
    changes = [(1, "wish_feed", "add", "sol;Tide;NULL"), (2, "wish_feed", "drop", "sol;Tide;NULL"), (3, "wish_feed", "drop", "sol;Tide;NULL"),
               (4, "owned_feed", "drop", "noa;Tide;1"), (5, "wish_feed", "drop", 'noa;Tide;"NULL"')]
    got = FF.apply_changes(wishes, spark.createDataFrame(changes, FEED_CHANGES_SCHEMA), "wish_feed").collect()
    assert sorted(map(tuple, got), key=str) == [("noa", "Tide", "1"), ("sol", "Tide", None)]


def test_changed_passwords_count_but_are_not_written(spark):
    """Members and passwords are made up for the test."""
    schema = CATALOG_TABLES["users"].schema
    before = spark.createDataFrame([("a", "A", "a@example.com", "x"), ("b", "B", "b@example.com", "x"), ("c", "C", "c@example.com", "x")], schema)
    after = spark.createDataFrame([("a", "A", "a@example.com", "y"), ("b", "B", "b@example.com", "x"), ("d", "D", "d@example.com", "x")], schema)
    changed = D.changed_rows("users", before, after)
    assert not [c for c in changed.columns if "password" in c]
    assert {(r.username, r.change, r.full_name_before, r.full_name_after) for r in changed.collect()} == {
        ("a", "changed", "A", "A"), ("c", "removed", "C", None), ("d", "added", None, "D"),
    }
    assert tuple(D.change_counts("users", before, changed).first()) == ("users", 1, 1, 1, 1)
