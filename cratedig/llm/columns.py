"""Columns added next to those of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, or the next longer one that no column has; Spark doesn't mind case."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
