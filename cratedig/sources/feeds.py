"""Reading the raw inputs with their declared schemas.

Inputs are bound by name to a declared schema, never inferred, so a Parquet
scan reads only the columns a plan uses and pushes its filters down.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.schema import CATALOG_FEEDS, INPUT_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table stored as Parquet at <base>/<name>.parquet, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(base, name))


def read_feeds(spark: SparkSession, base: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in (names or CATALOG_FEEDS)}


def conform(df: DataFrame, schema) -> DataFrame:
    """Project and cast a frame to a declared schema, columns bound by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
