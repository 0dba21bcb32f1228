"""The loader's CSV dialect, split with native regular expressions.

Fields are ';'-separated. A '"' anywhere in a field opens or closes quoting
and is removed; inside quotes '""' stands for one '"' and ';' is literal. An
unquoted field that is exactly NULL is null, a quoted "NULL" is the text, an
empty field is '' and blanks are kept. A line whose quotes do not balance is
malformed. All of it runs as JVM expressions, with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One raw field: runs of plain characters, or quoted sections whose inside is
# plain characters and doubled quotes. Possessive quantifiers keep matching linear.
RAW_FIELD = r'(?:[^;"]++|"(?:[^"]++|"")*+")*+'
QUOTED_SECTION = r'"((?:[^"]++|"")*+)"'
NULL_TEXT = "NULL"
BLANK_LINE = r"^[\x00-\x20]*\z"


def raw_fields(line: Column) -> Column:
    """The raw fields of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(r"\G(" + RAW_FIELD + ");"), 1)


def field_value(raw: Column) -> Column:
    """The value of one raw field: quotes removed, doubled quotes undone, bare NULL as null."""
    unquoted = F.replace(F.regexp_replace(raw, QUOTED_SECTION, "$1"), F.lit('""'), F.lit('"'))
    return F.when(raw == F.lit(NULL_TEXT), F.lit(None).cast("string")).when(raw.contains('"'), unquoted).otherwise(raw)


def split_lines(lines: DataFrame, names: Sequence[str], *keep: Column | str, message: Column | None = None) -> DataFrame:
    """`keep` and the named fields of each `line`; a malformed line fails the job with `message`.

    Without a message, the column `well_formed` tells instead. Each line is split once, into a column
    of its own: Spark would repeat an expression for every field that it is part of.
    """
    kept = [F.col(c) if isinstance(c, str) else c for c in keep]
    split = lines.withColumn("_raw", raw_fields(F.col("line")))
    # The fields cover the whole line unless its quotes don't balance.
    whole = F.length(F.array_join("_raw", ";")) == F.length("line")
    split = split.withColumn("_ok", F.coalesce(whole & (F.size("_raw") == len(names)), F.lit(False)))
    values = [field_value(F.get("_raw", F.lit(i))) for i in range(len(names))]
    if message is None:
        return split.select(*kept, F.col("_ok").alias("well_formed"), *[v.alias(n) for v, n in zip(values, names)])
    return split.select(*kept, *[F.when(F.col("_ok"), v).otherwise(F.raise_error(message)).alias(n) for v, n in zip(values, names)])


class MalformedFeed(ValueError):
    """A feed line has the wrong number of fields or an unbalanced quote."""


def read_loader_csv(spark: SparkSession, path: str, schema: StructType, strict: bool = True) -> DataFrame:
    """Read UTF-8 feed files in the loader's dialect; the first line of each file is a header.

    Whole lines are read by the CSV source with quoting off and a separator
    that never occurs (so its per-file header skipping applies), then split
    here. That source leaves out blank lines, so a second look at the plain lines
    finds them. With strict=True a malformed line fails the read; a blank one is
    malformed.
    """
    lines = (
        spark.read.option("header", True).option("sep", "\u0001").option("quote", "")
        .option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
        .schema("line string").csv(path)
    )
    blank = spark.read.text(path).where(F.col("value").rlike(BLANK_LINE))
    if strict:
        blank = blank.where(F.raise_error(F.lit("malformed feed line: a blank line")).isNotNull())
    lines = lines.where(F.col("line").isNotNull()).unionByName(blank.select(F.col("value").alias("line")))
    return split_lines(lines, schema.names, message=F.concat(F.lit("malformed feed line: "), F.col("line")) if strict else None)
