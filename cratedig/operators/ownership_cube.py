"""Copies and owners by format, country and decade, with all subtotals from one stored table of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.operators.normalize import CATALOG_SQL

DIMENSIONS = ("format", "country", "decade")
#: Size of an owner sketch, as a power of two: about 0.7 % standard error, exact for few owners.
SKETCH = 14


def ownership_cells(owns: DataFrame) -> DataFrame:
    """The finest cells: copies, and a sketch of the owners that can be merged with those of other cells."""
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")
    return owns.groupBy("format", "country", decade).agg(F.count(F.lit(1)).alias("n_copies"), F.hll_sketch_agg("username", SKETCH).alias("owners"))


def ownership_cube(cells: DataFrame) -> DataFrame:
    """All combinations of the dimensions, down to the grand total; a column that is summed over is null."""
    sums = cells.cube(*DIMENSIONS).agg(F.sum("n_copies").alias("n_copies"), F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("n_owners"))
    return sums.select(*DIMENSIONS, "n_copies", "n_owners")


# Reference SQL (DuckDB dialect) with exact owner counts.
OWNERSHIP_CUBE_SQL = CATALOG_SQL + """
SELECT format, country, CAST(floor(release_year / 10.0) * 10 AS INTEGER) AS decade, count(*) AS n_copies, count(DISTINCT username) AS n_owners
FROM owns GROUP BY CUBE (format, country, CAST(floor(release_year / 10.0) * 10 AS INTEGER))
"""
