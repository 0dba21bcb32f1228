"""The catalog: eight tables built lazily from the six feeds."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions import min_nulls_first

from cratedig.operators import normalize as N
from cratedig.schema import CATALOG_ORDER, FEED_SCHEMAS
from cratedig.sources.csv_lines import read_loader_csv
from cratedig.sources.feeds import read_feeds


@dataclass
class Feeds:
    """The raw inputs, one DataFrame per feed name."""

    frames: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    @classmethod
    def from_dir(cls, spark: SparkSession, path: str, names=None) -> "Feeds":
        return cls(read_feeds(spark, path, names))

    @classmethod
    def from_loader_csv(cls, spark: SparkSession, paths: dict[str, str]) -> "Feeds":
        """Feeds read from files in the loader's CSV dialect, one path (file, folder or glob) per feed."""
        return cls({n: read_loader_csv(spark, p, FEED_SCHEMAS[n]) for n, p in paths.items()})


@dataclass
class Catalog:
    """Catalog tables as lazy DataFrames; each is built once per Catalog object."""

    feeds: Feeds
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in CATALOG_ORDER}

    @cached_property
    def bands(self) -> DataFrame:
        return N.build_bands(self.feeds["disc_feed"])

    @cached_property
    def albums(self) -> DataFrame:
        return N.build_albums(self.feeds["disc_feed"])

    @cached_property
    def album_genres(self) -> DataFrame:
        return N.build_album_genres(self.feeds["disc_feed"])

    @cached_property
    def album_genres_trimmed(self) -> DataFrame:
        """Trimmed genre tokens; from the feed, or from stored untrimmed genres when there is no feed.

        Trimming each stored token and dropping empty ones gives the same rows
        as splitting the feed with trimming.
        """
        if "disc_feed" in self.feeds.frames:
            return N.build_album_genres(self.feeds["disc_feed"], trim=True)
        stored = self.table("album_genres")
        return (
            stored.select("title", "release_year", F.trim("genre").alias("genre"))
            .where(F.col("genre") != "")
            .distinct()
        )

    @cached_property
    def tracks(self) -> DataFrame:
        return N.build_tracks(self.feeds["track_feed"], self.feeds["disc_feed"])

    @cached_property
    def editions(self) -> DataFrame:
        return N.build_editions(self.feeds["edition_feed"], self.feeds["disc_feed"])

    @cached_property
    def users(self) -> DataFrame:
        return N.build_users(self.feeds["member_feed"])

    @cached_property
    def owns(self) -> DataFrame:
        return N.build_owns(self.feeds["owned_feed"], self.feeds["member_feed"])

    @cached_property
    def wants(self) -> DataFrame:
        return N.build_wants(self.feeds["wish_feed"], self.feeds["member_feed"])

    def users_where(self, predicate: Column) -> DataFrame:
        """(username, full_name) of the users whose full name satisfies `predicate`.

        A user's full name is the smallest among its member rows (null
        smallest), as build_users keeps it. Built from the feed, only usernames
        with a matching row are de-duplicated: the predicate is pushed into the
        scan, and the candidate list, not the whole member feed, is aggregated.
        """
        if "users" in self.overrides:
            return self.overrides["users"].where(predicate).select("username", "full_name")
        members = self.feeds["member_feed"]
        candidates = members.where(predicate).select("username").distinct()
        return (
            members.join(candidates, on="username", how="left_semi")
            .groupBy("username")
            .agg(min_nulls_first("full_name").alias("full_name"))
            .where(predicate)
        )

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """A catalog with some tables replaced, for instance by a published snapshot."""
        return Catalog(self.feeds, {**self.overrides, **tables})


def catalog_from_dir(spark: SparkSession, feeds_dir: str) -> Catalog:
    return Catalog(Feeds.from_dir(spark, feeds_dir))
