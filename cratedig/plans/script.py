"""The catalog script: load the catalog, then run the twelve standard reports in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import reports as R
from cratedig.plans.catalog import Feeds
from cratedig.plans.load import LoadResult, load_catalog, published_catalog

OWNER = "Amparo Villalba Roca"
WISHER = "Ciro Lasheras Mola"

# The standard reports in script order, each with its standard parameters.
STANDARD_REPORTS: tuple[tuple[str, Callable], ...] = (
    ("albums_by_track_count", lambda c: R.albums_by_track_count(c, 5)),
    ("owned_by_format", lambda c: R.owned_by_format(c, OWNER, "Vinyl")),
    ("longest_albums", R.longest_albums),
    ("wishlist_bands", lambda c: R.wishlist_bands(c, WISHER)),
    ("editions_in_year_range", lambda c: R.editions_in_year_range(c, 1970, 1972)),
    ("bands_by_genre", lambda c: R.bands_by_genre(c, "Electronic")),
    ("album_durations", lambda c: R.album_durations(c, 2000)),
    ("owned_and_wanted", lambda c: R.owned_and_wanted(c, OWNER, WISHER)),
    ("owned_by_grade", lambda c: R.owned_by_grade(c, "%G_mez Garc_a%", ("NM", "M"))),
    ("collection_stats", R.collection_stats),
    ("bands_by_edition_count", lambda c: R.bands_by_edition_count(c, 5)),
    ("top_collectors", R.top_collectors),
)


def run_catalog_script(spark: SparkSession, feeds: Feeds, root: str) -> tuple[LoadResult, dict[str, DataFrame]]:
    """Load the catalog (raising if the load fails), then the reports on the published snapshot.

    Each report is written to <root>/reports/<snapshot>/<report>, one after the other
    in script order, and returned as read from there; no report runs unless the load
    has published.
    """
    loaded = load_catalog(spark, feeds, root)
    cat = published_catalog(spark, loaded.path)
    folder = f"{root.rstrip('/')}/reports/{loaded.path.rsplit('/', 1)[-1]}"
    written = {}
    for name, make in STANDARD_REPORTS:
        make(cat).write.parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    return loaded, written


def report_row_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """(report_name, n_rows) of every written report, counted in one job."""
    out = None
    for name, df in reports.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report_name"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out
