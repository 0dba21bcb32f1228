"""Small invented feeds for edge-case tests. Every name, title and address is made up."""

from cratedig.plans.catalog import Catalog, Feeds
from cratedig.schema import FEED_SCHEMAS, INPUT_SCHEMAS

DISCS = [
    # album_id, title, release_year, band_id, band_name, band_url, genres, cover_url
    ("1", "Low Tide", "1971", "7", "The Piers", "band/7", "['Electronic', 'Rock']", None),
    ("2", "Low Tide", "01971", "8", "The Piers", None, "['Jazz', 'Funk / Soul']", "cover/2"),
    ("3", "Quiet Rooms", "1990", "9", "Nube", "band/9", "[]", "cover/3"),
    ("4", "Static", "1991", "9", "Nube", "band/9b", None, "cover/4"),
    ("5", "Нива 雨", "0", "10", "Ωmega", "band/10", "['Rock']", "cover/5"),
    ("5", "Нива 雨", "0", "10", "Ωmega", "band/10", "['Rock']", "cover/5"),
]

TRACKS = [
    ("1", "Undertow", "4:05"),
    ("1", "Undertow", "3:00"),
    ("2", "Shore", "75:90"),
    ("2", "", "1:00"),
    ("2", None, "1:00"),
    ("3", "Long", "1:02:03"),
    ("3", "Short", "4:5"),
    ("3", "Nothing", None),
    ("4", "A", "10:00"),
    ("99", "Lost", "1:00"),
]

EDITIONS = [
    ("1", "1984", "UK", "Vinyl"),
    ("2", "1971", "UK ", "CD"),
    ("3", "1990", "US", "Vinyl"),
    ("3", "0", "US", "Vinyl"),
    ("4", "1991", "Europe", "Cassette"),
    ("5", "2001", "Japan", "CD"),
    ("77", "2000", "UK", "CD"),
]

MEMBERS = [
    ("Noa Ríos Peña", "noa", "noa@example.com", "x"),
    ("Iker Gómez García", "iker", "iker@example.com", "y"),
    ("Iker Gómez García", "iker2", "iker@example.com", "z"),
    ("Lua Gomez Garcia", "lua", "lua@example.com", "w"),
    ("Sol Vidal", "sol", "sol@example.com", "v"),
    ("Sol Vidal", "sol", "sol2@example.com", "a"),
]

OWNED = [
    ("noa", "Low Tide", "1971", "1984", "UK", "Vinyl", "NM"),
    ("noa", "Low Tide", "1971", "1984", "UK", "Vinyl", "VG"),
    ("noa", "Quiet Rooms", "1990", "1990", "US", "Vinyl", "M"),
    ("noa", "Static", "1991", "1991", "Europe", "Cassette", None),
    ("iker", "Quiet Rooms", "1990", "0", "US", "Vinyl", "M"),
    ("iker", "Quiet Rooms", "1990", "1990", "US", "Vinyl", "nm"),
    ("iker2", "Нива 雨", "0", "2001", "Japan", "CD", "NM"),
    ("lua", "Static", "1991", "1991", "Europe", "Cassette", "M"),
    ("NOA", "Low Tide", "1971", "1984", "UK", "Vinyl", "NM"),
    ("noa ", "Ghost", "1999", "1999", "UK", "CD", "NM"),
    (None, "Ghost", "1999", "1999", "UK", "CD", "NM"),
]

WISHES = [
    ("sol", "Low Tide", "1971"),
    ("sol", "Low Tide", "01971"),
    ("sol", "Static", "1991"),
    ("iker", "Static", "1991"),
    ("ghost", "Nowhere", "2000"),
]


def feeds(spark, **replace) -> Feeds:
    rows = {
        "disc_feed": DISCS, "track_feed": TRACKS, "edition_feed": EDITIONS,
        "member_feed": MEMBERS, "owned_feed": OWNED, "wish_feed": WISHES,
    }
    rows.update(replace)
    return Feeds({n: spark.createDataFrame(r, FEED_SCHEMAS[n]) for n, r in rows.items()})


def catalog(spark, **replace) -> Catalog:
    return Catalog(feeds(spark, **replace))


def frame(spark, name, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[name])


def write_feeds(spark, base: str, **replace) -> str:
    """Write the invented feeds as Parquet tables under `base`."""
    for name, df in feeds(spark, **replace).frames.items():
        df.coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base
