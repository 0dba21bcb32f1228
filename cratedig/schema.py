"""Declared schemas of the raw feeds and of the catalog tables.

Feeds are the loader's staging inputs: every field is nullable text bound by
name. Catalog tables carry typed years and durations in seconds. Keys and
references are data, so integrity checks and loaders iterate over them instead
of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


FEED_SCHEMAS: dict[str, StructType] = {
    "disc_feed": _text(
        "album_id", "title", "release_year", "band_id", "band_name", "band_url", "genres", "cover_url"
    ),
    "track_feed": _text("album_id", "track_title", "duration"),
    "edition_feed": _text("album_id", "edition_year", "country", "format"),
    "member_feed": _text("full_name", "username", "email", "password"),
    "owned_feed": _text(
        "username", "title", "release_year", "edition_year", "country", "format", "grade"
    ),
    "wish_feed": _text("username", "title", "release_year"),
}

CATALOG_FEEDS = tuple(FEED_SCHEMAS)

AUDIT_CHANGES_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("operation", StringType(), True),
        StructField("actor", StringType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

UPLOAD_LINES_SCHEMA = StructType(
    [
        StructField("upload_id", LongType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
    ]
)

ACCOUNT_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("username", StringType(), True),
        StructField("kind", StringType(), True),
        StructField("new_username", StringType(), True),
        StructField("requested_at", TimestampNTZType(), True),
    ]
)

INPUT_SCHEMAS: dict[str, StructType] = {
    **FEED_SCHEMAS,
    "audit_changes": AUDIT_CHANGES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "account_requests": ACCOUNT_REQUESTS_SCHEMA,
}

ALBUM_KEY = ("title", "release_year")
EDITION_KEY = ("title", "release_year", "format", "edition_year", "country")


def _fields(*spec: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in spec])


S, I, L = StringType(), IntegerType(), LongType()


@dataclass(frozen=True)
class TableSpec:
    """A catalog table: its schema and primary key."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that may hold no null (every key column is required)."""
        return tuple(f.name for f in self.schema.fields if not f.nullable)


CATALOG_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec("bands", _fields(("band_name", S, False), ("band_url", S, True)), ("band_name",)),
        TableSpec(
            "albums",
            _fields(("title", S, False), ("release_year", I, False), ("cover_url", S, True), ("band_name", S, False)),
            ALBUM_KEY,
        ),
        TableSpec(
            "album_genres",
            _fields(("title", S, False), ("release_year", I, False), ("genre", S, False)),
            ALBUM_KEY + ("genre",),
        ),
        TableSpec(
            "tracks",
            _fields(("track_title", S, False), ("title", S, False), ("release_year", I, False), ("duration_s", L, False)),
            ("track_title",) + ALBUM_KEY,
        ),
        TableSpec(
            "editions",
            _fields(("title", S, False), ("release_year", I, False), ("format", S, False), ("edition_year", I, False), ("country", S, False)),
            EDITION_KEY,
        ),
        TableSpec(
            "users",
            _fields(("username", S, False), ("full_name", S, False), ("email", S, False), ("password", S, False)),
            ("username",),
        ),
        TableSpec(
            "owns",
            _fields(
                ("username", S, False), ("title", S, False), ("release_year", I, False), ("format", S, False),
                ("edition_year", I, False), ("country", S, False), ("grade", S, True),
            ),
            ("username",) + EDITION_KEY,
        ),
        TableSpec(
            "wants",
            _fields(("title", S, False), ("release_year", I, False), ("username", S, False)),
            ALBUM_KEY + ("username",),
        ),
    )
}

CATALOG_ORDER = tuple(CATALOG_TABLES)


@dataclass(frozen=True)
class Reference:
    """A foreign key: child columns that must match a parent row."""

    child: str
    parent: str
    columns: tuple[str, ...]


# The seven references of the catalog, children before parents in load order.
REFERENCES: tuple[Reference, ...] = (
    Reference("albums", "bands", ("band_name",)),
    Reference("tracks", "albums", ALBUM_KEY),
    Reference("editions", "albums", ALBUM_KEY),
    Reference("owns", "users", ("username",)),
    Reference("owns", "editions", EDITION_KEY),
    Reference("wants", "users", ("username",)),
    Reference("wants", "albums", ALBUM_KEY),
)

# The feeds' CSV files, one row per line.
FEED_LINES_SCHEMA = _fields(("file_id", L, True), ("feed", S, True), ("line_no", L, True), ("line", S, True))

# Records that the next delivery drops from the feeds or adds to them, each written as a line of a CSV file.
FEED_CHANGES_SCHEMA = _fields(("change_id", L, True), ("feed", S, True), ("action", S, True), ("line", S, True))

# Requested changes to bands, albums and editions.
CATALOG_REQUESTS_SCHEMA = _fields(
    ("request_id", L, True), ("batch_id", L, True), ("kind", S, True), ("table_name", S, True), ("band_name", S, True),
    ("title", S, True), ("release_year", I, True), ("format", S, True), ("edition_year", I, True), ("country", S, True),
    ("new_name", S, True), ("new_year", I, True),
)

AUDIT_LOG_SCHEMA = _fields(
    ("id", L, False), ("table_name", S, False), ("operation", S, False), ("actor", S, False),
    ("ts", TimestampNTZType(), False),
)

AUDIT_TEXT_LIMIT = 100

BOOL = BooleanType()
