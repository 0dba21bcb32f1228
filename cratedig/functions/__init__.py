"""Column expressions shared by the operators; all run JVM-side in codegen."""

from cratedig.functions.scalars import (
    duration_seconds,
    genre_tokens,
    min_nulls_first,
    strict_int,
    text_within,
)

__all__ = ["duration_seconds", "genre_tokens", "min_nulls_first", "strict_int", "text_within"]
