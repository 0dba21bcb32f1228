"""Loading and publishing the catalog: all or nothing, a fresh snapshot per run."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cratedig.operators.integrity import IntegrityError
from cratedig.plans import load as L
from cratedig.plans import script as P
from cratedig.sources import snapshot as S
from tests.fixtures import catalog, feeds


def _snapshots(root):
    import os

    return sorted(os.listdir(root)) if os.path.isdir(root) else []


def test_load_publishes_all_eight_tables(spark, scratch):
    result = L.load_catalog(spark, feeds(spark), scratch)
    assert result.counts == {
        "bands": 3, "albums": 4, "album_genres": 6, "tracks": 5, "editions": 6,
        "users": 5, "owns": 7, "wants": 3,
    }
    tables = S.read_snapshot(spark, result.path)
    assert {n: df.count() for n, df in tables.items()} == result.counts


def test_rerun_writes_a_fresh_identical_snapshot(spark, scratch):
    first = L.load_catalog(spark, feeds(spark), scratch)
    second = L.load_catalog(spark, feeds(spark), scratch)
    assert first.path != second.path and len(_snapshots(scratch)) == 2
    for name in ("albums", "owns"):
        a = S.read_snapshot(spark, first.path)[name]
        b = S.read_snapshot(spark, second.path)[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unknown_edition_fails_and_publishes_nothing(spark, scratch):
    owned = [("noa", "Low Tide", "1971", "1999", "UK", "Vinyl", "NM")]
    with pytest.raises(IntegrityError):
        L.load_catalog(spark, feeds(spark, owned_feed=owned), scratch)
    (folder,) = _snapshots(scratch)
    with pytest.raises(S.SnapshotNotPublished):
        S.read_snapshot(spark, f"{scratch}/{folder}")


def test_bad_year_fails_the_load(spark, scratch):
    wishes = [("sol", "Low Tide", "nineteen")]
    with pytest.raises((PySparkException, Py4JJavaError)):
        L.load_catalog(spark, feeds(spark, wish_feed=wishes), scratch)


def test_script_stops_before_reports_when_load_fails(spark, scratch):
    wishes = [("sol", "Nowhere", "1999")]
    with pytest.raises(IntegrityError):
        P.run_catalog_script(spark, feeds(spark, wish_feed=wishes), scratch)
    assert "reports" not in _snapshots(scratch)


def test_append_rows_checks_nulls_keys_and_references(spark):
    from cratedig.schema import CATALOG_TABLES
    from tests.fixtures import catalog

    cat = catalog(spark)
    schema = CATALOG_TABLES["owns"].schema
    ok = spark.createDataFrame([("lua", "Low Tide", 1971, "CD", 1971, "UK ", "G")], schema)
    grown = L.append_rows(cat, "owns", ok)
    assert grown.table("owns").count() == cat.owns.count() + 1
    repeat = spark.createDataFrame([("noa", "Low Tide", 1971, "Vinyl", 1984, "UK", "M")], schema)
    orphan = spark.createDataFrame([("lua", "Low Tide", 1971, "CD", 1999, "UK", "G")], schema)
    unknown_user = spark.createDataFrame([("zed", "Low Tide", 1971, "CD", 1971, "UK ", "G")], schema)
    twice = ok.unionByName(ok)
    for bad in (repeat, orphan, unknown_user, twice):
        with pytest.raises(IntegrityError):
            L.append_rows(cat, "owns", bad)


def test_violation_messages_do_not_show_passwords(spark):
    from tests.fixtures import catalog

    # Invented member row with a null full name and a made-up password.
    row = spark.createDataFrame(
        [("zed", None, "zed@example.com", "s3cret-made-up")], "username string, full_name string, email string, password string"
    )
    with pytest.raises(IntegrityError) as err:
        L.append_rows(catalog(spark), "users", row)
    assert "s3cret" not in str(err.value) and "zed" in str(err.value)
