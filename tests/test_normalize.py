"""Catalog builders on small invented feeds with the dirty cases the loader must handle."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cratedig.operators import normalize as N
from tests.fixtures import catalog, feeds

FAILS = (PySparkException, Py4JJavaError)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_leading_zero_years_merge_album_keys(spark):
    albums = catalog(spark).albums
    assert rows(albums.where("title = 'Low Tide'"), "title", "release_year") == [("Low Tide", 1971)]


def test_album_survivor_is_smallest_cover_then_band(spark):
    low = catalog(spark).albums.where("title = 'Low Tide'").first()
    assert (low.cover_url, low.band_name) == (None, "The Piers")


def test_band_url_is_null_if_any_row_lacks_one(spark):
    bands = {r.band_name: r.band_url for r in catalog(spark).bands.collect()}
    assert bands == {"The Piers": None, "Nube": "band/9", "Ωmega": "band/10"}


def test_genres_untrimmed_and_trimmed(spark):
    cat = catalog(spark)
    raw = rows(cat.album_genres, "title", "genre")
    assert ("Low Tide", "Electronic") in raw and ("Low Tide", " Rock") in raw
    assert ("Low Tide", " Funk  Soul") in raw and ("Quiet Rooms", "") in raw
    assert not [g for t, g in raw if t == "Static"]
    trimmed = rows(cat.album_genres_trimmed, "title", "genre")
    assert ("Low Tide", "Funk  Soul") in trimmed and ("Low Tide", "Rock") in trimmed
    assert not [g for t, g in trimmed if t == "Quiet Rooms"]


def test_track_durations_and_drops(spark):
    tracks = {(r.title, r.track_title): r.duration_s for r in catalog(spark).tracks.collect()}
    assert tracks == {
        ("Low Tide", "Undertow"): 180,
        ("Low Tide", "Shore"): 4590,
        ("Quiet Rooms", "Long"): 62,
        ("Quiet Rooms", "Short"): 245,
        ("Static", "A"): 600,
    }


@pytest.mark.parametrize("duration", ["3", "", "a:10", "4:x"])
def test_malformed_kept_duration_fails(spark, duration):
    bad = [("1", "Broken", duration)]
    with pytest.raises(FAILS):
        catalog(spark, track_feed=bad).tracks.collect()


def test_non_integer_year_fails(spark):
    bad = [("1", "Low Tide", "19x1", "7", "The Piers", None, None, None)]
    with pytest.raises(FAILS):
        catalog(spark, disc_feed=bad).albums.collect()


def test_editions_keep_exact_text_and_drop_unknown_albums(spark):
    eds = rows(catalog(spark).editions, "title", "release_year", "format", "edition_year", "country")
    assert ("Low Tide", 1971, "CD", 1971, "UK ") in eds
    assert ("Quiet Rooms", 1990, "Vinyl", 0, "US") in eds
    assert len(eds) == 6


def test_users_survivor_and_case_sensitive_names(spark):
    users = {r.username: r for r in catalog(spark).users.collect()}
    assert sorted(users) == ["iker", "iker2", "lua", "noa", "sol"]
    assert users["sol"].email == "sol2@example.com" and users["sol"].password == "a"


def test_owns_drop_unknown_members_and_keep_smallest_grade(spark):
    owns = {(r.username, r.title, r.edition_year): r.grade for r in catalog(spark).owns.collect()}
    assert owns[("noa", "Low Tide", 1984)] == "NM"
    assert owns[("noa", "Static", 1991)] is None
    assert ("NOA", "Low Tide", 1984) not in owns and not [k for k in owns if k[1] == "Ghost"]
    assert len(owns) == 7


def test_wants_distinct_after_cast_and_known_members(spark):
    wants = rows(catalog(spark).wants, "title", "release_year", "username")
    assert wants == [("Low Tide", 1971, "sol"), ("Static", 1991, "iker"), ("Static", 1991, "sol")]


def test_builders_ignore_row_order_and_partitioning(spark):
    f = feeds(spark)
    for build in (N.build_albums, N.build_bands, N.build_album_genres):
        a = build(f["disc_feed"]).collect()
        b = build(f["disc_feed"].repartition(5).orderBy("album_id", ascending=False)).collect()
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
