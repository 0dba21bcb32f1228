"""The catalog as one nested document for each album, as a search index or an album page needs it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.operators.normalize import CATALOG_SQL
from cratedig.operators.relational import salted_join
from cratedig.schema import ALBUM_KEY

AK = list(ALBUM_KEY)


def album_documents(cat) -> DataFrame:
    """Every album with its band, genres, tracks and editions; lists are sorted, and empty where there is nothing.

    Each list is gathered by album before it is joined, so no join repeats an album's rows.
    """
    def gathered(table: DataFrame, name: str, *columns: str) -> DataFrame:
        item = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
        return table.groupBy(*AK).agg(F.array_sort(F.collect_list(item)).alias(name))

    bands = cat.table("bands").select("band_name", "band_url")
    out = salted_join(cat.table("albums"), bands, ["band_name"], AK, "left")
    for part in (
        gathered(cat.album_genres_trimmed, "genres", "genre"), gathered(cat.table("tracks"), "tracks", "track_title", "duration_s"),
        gathered(cat.table("editions"), "editions", "format", "edition_year", "country"),
    ):
        out = out.join(part, AK, "left")
    total = F.aggregate("tracks", F.lit(0).cast("bigint"), lambda sum_, t: sum_ + t["duration_s"])
    lists = [F.coalesce(F.col(c), F.array().cast(out.schema[c].dataType)).alias(c) for c in ("genres", "tracks", "editions")]
    return out.select(*AK, "cover_url", "band_name", "band_url", *lists, F.coalesce(total, F.lit(0)).cast("bigint").alias("total_duration_s"))


# Reference SQL (DuckDB dialect); lists are written out as text, which compares them item by item.
ALBUM_DOCUMENTS_SQL = CATALOG_SQL + """
SELECT a.title, a.release_year, a.cover_url, a.band_name, b.band_url,
    coalesce((SELECT list(g.genre ORDER BY g.genre) FROM album_genres_trimmed g WHERE g.title = a.title AND g.release_year = a.release_year), []) AS genres,
    coalesce((SELECT list([t.track_title, CAST(t.duration_s AS VARCHAR)] ORDER BY t.track_title) FROM tracks t
              WHERE t.title = a.title AND t.release_year = a.release_year), []) AS tracks,
    coalesce((SELECT list([e.format, CAST(e.edition_year AS VARCHAR), e.country] ORDER BY e.format, e.edition_year, e.country) FROM editions e
              WHERE e.title = a.title AND e.release_year = a.release_year), []) AS editions,
    coalesce((SELECT sum(t.duration_s) FROM tracks t WHERE t.title = a.title AND t.release_year = a.release_year), 0) AS total_duration_s
FROM albums a LEFT JOIN bands b ON a.band_name = b.band_name
"""
