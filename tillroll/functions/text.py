"""Text column expressions: Unicode-aware stripping, null tokens and length rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import CSV_NULL_TOKENS, UNICODE_WHITESPACE


def strip_ws(col: Column) -> Column:
    """Strip every Unicode white space character from both ends (Spark's trim only drops spaces)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def lower_strip(col: Column) -> Column:
    """Lower-case, then strip: the normal form of status and payment method codes."""
    return strip_ws(F.lower(col))


def upper_strip(col: Column) -> Column:
    """Upper-case, then strip: the normal form of country codes."""
    return strip_ws(F.upper(col))


def null_tokens_to_null(col: Column) -> Column:
    """Turn the CSV missing-value tokens into SQL nulls; other text stays as it is."""
    return F.when(col.isin(CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def too_long(col: Column, limit: int) -> Column:
    """True when the text, ignoring trailing spaces, has more than ``limit`` characters."""
    return F.coalesce(F.char_length(F.rtrim(col)) > F.lit(limit), F.lit(False))


def sanitize(col: Column, max_length: int) -> Column:
    """Strip surrounding white space, then keep the first ``max_length`` characters."""
    return F.substring(strip_ws(col.cast("string")), 1, max_length)
