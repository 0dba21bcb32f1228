"""Scalar and aggregate column expressions with the catalog's exact semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: ColumnLike, what: str) -> Column:
    """Decimal text to int; text that is not an integer fails the job.

    Leading zeros are allowed ('01985' is 1985) and null stays null. The error
    is raised row by row when the value is computed, independent of the
    session's ANSI setting.
    """
    c = _col(c)
    v = c.try_cast("int")
    return F.when(c.isNotNull() & v.isNull(), F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c))).otherwise(v)


def _duration_parts(c: Column) -> tuple[Column, Column]:
    return F.split_part(c, F.lit(":"), F.lit(1)), F.split_part(c, F.lit(":"), F.lit(2))


def duration_seconds(c: ColumnLike, strict: bool = True) -> Column:
    """Seconds of an 'm:ss' text: 60 * (part before the first colon) + (second part).

    Later parts are ignored, so '1:02:03' is 62, and values over 59 carry, so
    '75:90' is 4590. With strict=True a missing or non-integer part fails the
    job; otherwise it gives null.
    """
    c = _col(c)
    m, s = _duration_parts(c)
    if strict:
        mi, si = strict_int(m, "duration minutes"), strict_int(s, "duration seconds")
    else:
        mi, si = m.try_cast("int"), s.try_cast("int")
    return (mi.cast("bigint") * 60 + si.cast("bigint")).alias("duration_s")


# Characters the album feed's genre list text uses as punctuation: brackets,
# ampersand, slash and apostrophe. They are deleted before splitting at commas.
GENRE_PUNCTUATION = r"[\[\]&/']"


def genre_tokens(c: ColumnLike, trim: bool = False) -> Column:
    """Array of genre tokens split from list text such as "['Jazz', 'Funk / Soul']".

    Untrimmed tokens keep their blanks and empty tokens ('[]' gives ['']).
    With trim=True, leading and trailing spaces go and empty tokens are dropped.
    A null list gives null, which explodes to no rows.
    """
    tokens = F.split(F.regexp_replace(_col(c), GENRE_PUNCTUATION, ""), ",", -1)
    if trim:
        tokens = F.filter(F.transform(tokens, lambda t: F.trim(t)), lambda t: t != F.lit(""))
    return tokens


def min_nulls_first(c: ColumnLike) -> Column:
    """Aggregate: the smallest value, where null is smaller than every value.

    Two counts and a min, all combining map-side; on numbers it is a hash
    aggregate, on text Spark plans min as a sort aggregate.
    """
    c = _col(c)
    return F.when(F.count(c) < F.count(F.lit(1)), F.lit(None)).otherwise(F.min(c))


def text_within(c: ColumnLike, limit: int) -> Column:
    """True when a text has at most `limit` characters (code points)."""
    return F.char_length(_col(c)) <= F.lit(limit)
