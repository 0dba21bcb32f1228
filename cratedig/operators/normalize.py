"""Builders of the eight catalog tables from the raw feeds.

Each builder is lazy: it declares joins, casts and deduplication and lets
Catalyst plan them. Years are cast before deduplication, so '01985' and '1985'
form one key. Survivors of a deduplication are the smallest tuple of the
remaining columns (null smallest), which makes every table independent of row
order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions import duration_seconds, genre_tokens, min_nulls_first, strict_int
from cratedig.operators.relational import distinct_on, salted_join
from cratedig.schema import ALBUM_KEY, EDITION_KEY


def typed_year(col: str, what: str | None = None):
    return strict_int(col, what or col).alias(col)


def album_rows(disc_feed: DataFrame) -> DataFrame:
    """(album_id, title, release_year) of the album feed, years cast.

    Track and edition rows join to this by album id. Exact repeats of the feed
    only repeat pairs that the builders collapse anyway, so they are not
    removed here: that would cost a shuffle of the album feed whose
    partitioning the join on album_id could not reuse.
    """
    return disc_feed.select("album_id", "title", typed_year("release_year"))


def build_bands(disc_feed: DataFrame) -> DataFrame:
    """One row per band name; its URL is null if any row lacks one, else the smallest."""
    return disc_feed.groupBy("band_name").agg(min_nulls_first("band_url").alias("band_url"))


def build_albums(disc_feed: DataFrame) -> DataFrame:
    """One row per album key (title, release_year); the survivor has the smallest (cover_url, band_name)."""
    typed = disc_feed.select("title", typed_year("release_year"), "cover_url", "band_name")
    return distinct_on(typed, ALBUM_KEY, ("cover_url", "band_name"))


def build_album_genres(disc_feed: DataFrame, trim: bool = False) -> DataFrame:
    """Distinct (title, release_year, genre) split from each album row's genre list.

    Albums merged under one key pool their genres. Untrimmed tokens keep their
    blanks, so in "['Jazz', 'Funk / Soul']" only the first item can equal 'Jazz'.
    """
    return (
        disc_feed.where(F.col("genres").isNotNull())
        .select("title", typed_year("release_year"), F.explode(genre_tokens("genres", trim=trim)).alias("genre"))
        .distinct()
    )


def track_rows(track_feed: DataFrame, disc_feed: DataFrame) -> DataFrame:
    """Track rows joined to album rows by album id, with titles and durations present."""
    kept = track_feed.where(
        F.col("track_title").isNotNull() & (F.col("track_title") != "") & F.col("duration").isNotNull()
    )
    return kept.join(album_rows(disc_feed), on="album_id", how="inner").select(
        "track_title", "title", "release_year", duration_seconds("duration")
    )


def build_tracks(track_feed: DataFrame, disc_feed: DataFrame) -> DataFrame:
    """One row per (track_title, title, release_year) with its smallest duration in seconds."""
    return (
        track_rows(track_feed, disc_feed)
        .groupBy("track_title", *ALBUM_KEY)
        .agg(F.min("duration_s").alias("duration_s"))
    )


def build_editions(edition_feed: DataFrame, disc_feed: DataFrame) -> DataFrame:
    """Distinct edition keys from edition rows joined to album rows by album id."""
    return (
        edition_feed.join(album_rows(disc_feed), on="album_id", how="inner")
        .select("title", "release_year", "format", typed_year("edition_year"), "country")
        .distinct()
    )


def build_users(member_feed: DataFrame) -> DataFrame:
    """One row per username; the survivor has the smallest (full_name, email, password)."""
    return distinct_on(member_feed, ("username",), ("full_name", "email", "password"))


def member_names(member_feed: DataFrame) -> DataFrame:
    """Usernames of the member feed, the membership test of owns and wants; repeats do not matter to it."""
    return member_feed.select("username").where(F.col("username").isNotNull())


def _of_members(rows: DataFrame, member_feed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows of known members, and the columns to group by besides username and title so that rows stay where they are."""
    known = salted_join(rows, member_names(member_feed), ["username"], ["title"], "left_semi", keep_salt=True)
    return known, [c for c in known.columns if c not in rows.columns]


def _typed_owned(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select("username", "title", typed_year("release_year"), "format", typed_year("edition_year"), "country", "grade", *more)


def owned_rows(owned_feed: DataFrame, member_feed: DataFrame) -> DataFrame:
    """Owned rows of known members with both years cast, before choosing one per key."""
    return _typed_owned(_of_members(owned_feed, member_feed)[0])


def build_owns(owned_feed: DataFrame, member_feed: DataFrame) -> DataFrame:
    """One row per (username, edition key); grade is the smallest, null smallest.

    Rows of unknown members are dropped. Whether each key names a catalog
    edition is a separate check (see integrity.require_references).
    """
    known, dealt = _of_members(owned_feed, member_feed)
    return (
        _typed_owned(known, *dealt)
        .groupBy("username", *EDITION_KEY, *dealt)
        .agg(min_nulls_first("grade").alias("grade"))
        .drop(*dealt)
    )


def build_wants(wish_feed: DataFrame, member_feed: DataFrame) -> DataFrame:
    """Distinct (title, release_year, username) wished by known members."""
    known, dealt = _of_members(wish_feed, member_feed)
    return known.select("title", typed_year("release_year"), "username", *dealt).distinct().drop(*dealt)


# Oracle SQL (DuckDB dialect, over the feeds registered as views) stating
# each catalog table. Report SQL elsewhere starts with CATALOG_SQL and reads
# these tables by name.
CATALOG_SQL = r"""
WITH
disc AS (
    SELECT album_id, title, CAST(release_year AS INTEGER) AS release_year,
           band_name, band_url, genres, cover_url
    FROM disc_feed
),
bands AS (
    SELECT band_name,
           CASE WHEN count(band_url) < count(*) THEN NULL ELSE min(band_url) END AS band_url
    FROM disc_feed GROUP BY band_name
),
albums AS (
    SELECT title, release_year, cover_url, band_name FROM (
        SELECT title, release_year, cover_url, band_name,
               row_number() OVER (PARTITION BY title, release_year
                                  ORDER BY cover_url ASC NULLS FIRST, band_name ASC) AS rn
        FROM disc) WHERE rn = 1
),
album_genres AS (
    SELECT DISTINCT title, release_year,
           unnest(string_split(regexp_replace(genres, '[\[\]&/'']', '', 'g'), ',')) AS genre
    FROM disc WHERE genres IS NOT NULL
),
album_genres_trimmed AS (
    SELECT DISTINCT title, release_year, genre FROM (
        SELECT title, release_year,
               trim(unnest(string_split(regexp_replace(genres, '[\[\]&/'']', '', 'g'), ',')), ' ') AS genre
        FROM disc WHERE genres IS NOT NULL) WHERE genre <> ''
),
track_pairs AS (
    SELECT t.track_title, d.title, d.release_year,
           60 * CAST(split_part(t.duration, ':', 1) AS BIGINT)
              + CAST(split_part(t.duration, ':', 2) AS BIGINT) AS duration_s
    FROM track_feed t JOIN disc d ON t.album_id = d.album_id
    WHERE t.track_title IS NOT NULL AND t.track_title <> '' AND t.duration IS NOT NULL
),
tracks AS (
    SELECT track_title, title, release_year, min(duration_s) AS duration_s
    FROM track_pairs GROUP BY track_title, title, release_year
),
editions AS (
    SELECT DISTINCT d.title, d.release_year, e.format,
           CAST(e.edition_year AS INTEGER) AS edition_year, e.country
    FROM edition_feed e JOIN disc d ON e.album_id = d.album_id
),
users AS (
    SELECT username, full_name, email, password FROM (
        SELECT username, full_name, email, password,
               row_number() OVER (PARTITION BY username ORDER BY full_name, email, password) AS rn
        FROM member_feed) WHERE rn = 1
),
owned_rows AS (
    SELECT o.username, o.title, CAST(o.release_year AS INTEGER) AS release_year, o.format,
           CAST(o.edition_year AS INTEGER) AS edition_year, o.country, o.grade
    FROM owned_feed o
    WHERE EXISTS (SELECT 1 FROM member_feed m WHERE m.username = o.username)
),
owns AS (
    SELECT username, title, release_year, format, edition_year, country,
           CASE WHEN count(grade) < count(*) THEN NULL ELSE min(grade) END AS grade
    FROM owned_rows
    GROUP BY username, title, release_year, format, edition_year, country
),
wants AS (
    SELECT DISTINCT w.title, CAST(w.release_year AS INTEGER) AS release_year, w.username
    FROM wish_feed w
    WHERE EXISTS (SELECT 1 FROM member_feed m WHERE m.username = w.username)
)
"""

BUILD_BANDS_SQL = CATALOG_SQL + "SELECT band_name, band_url FROM bands"
BUILD_ALBUMS_SQL = CATALOG_SQL + "SELECT title, release_year, cover_url, band_name FROM albums"
BUILD_ALBUM_GENRES_SQL = CATALOG_SQL + "SELECT title, release_year, genre FROM album_genres"
BUILD_ALBUM_GENRES_TRIMMED_SQL = CATALOG_SQL + "SELECT title, release_year, genre FROM album_genres_trimmed"
BUILD_TRACKS_SQL = CATALOG_SQL + "SELECT track_title, title, release_year, duration_s FROM tracks"
BUILD_EDITIONS_SQL = CATALOG_SQL + "SELECT title, release_year, format, edition_year, country FROM editions"
BUILD_USERS_SQL = CATALOG_SQL + "SELECT username, full_name, email, password FROM users"
BUILD_OWNS_SQL = CATALOG_SQL + (
    "SELECT username, title, release_year, format, edition_year, country, grade FROM owns"
)
BUILD_WANTS_SQL = CATALOG_SQL + "SELECT title, release_year, username FROM wants"
