"""Exact money arithmetic: amount coercion, means and percentages rounded once, half away from zero.

Spark's ``avg`` on decimals rounds an intermediate result, so means here are sum / count with a
single final ``round``. Division uses ``try_divide`` so that a zero divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY, MONEY_LIMIT, RATIO

# Numeric amount text: sign, digits with optional point and fraction (or point and fraction),
# optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Exponents of 1,000 or more in either direction. Writing such a number out could take forever.
HUGE_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{3,}\z"
# Infinite amounts, in any case and with an optional sign; they count as numeric and too large.
INFINITE_TEXT = r"^(?i)[+-]?(inf|infinity)\z"


def coerce_amount_text(text: Column) -> tuple[Column, Column]:
    """Amount text to (decimal(10,2) amount, overflow flag).

    Numeric text is rounded half away from zero to two places from its exact decimal value.
    A rounded magnitude of 10^8 or more (or an infinity) overflows: amount null, overflow true.
    An exponent of -1,000 or less gives 0.00, one of 1,000 or more overflows unless the number is zero.
    Junk and null give a null amount with overflow false.
    """
    numeric = text.rlike(NUMERIC_TEXT)
    infinite = text.rlike(INFINITE_TEXT)
    tiny = text.rlike(r"[eE]-") | text.rlike(r"^[+-]?[0.]+[eE]")
    plain = F.when(text.rlike(HUGE_EXPONENT), F.when(tiny, F.lit("0"))).otherwise(text)
    rounded = F.when(numeric, plain.try_cast("decimal(38,2)"))
    fits = rounded.isNotNull() & (F.abs(rounded) < F.lit(MONEY_LIMIT))
    overflow = F.coalesce(infinite | (numeric & ~fits), F.lit(False))
    amount = F.when(numeric & fits, rounded.cast(MONEY))
    return amount, overflow


def rounded_ratio(num: Column, den: Column, factor: int = 1) -> Column:
    """num x factor / den, rounded once, half away from zero, to two places, as decimal(38,2).

    The quotient is formed exactly: q = (A - A mod B) / B on decimals, with A = 2|num|x100xfactor + |den|
    and B = 2|den|, which is round-half-up of |num| x factor / den in hundredths. Null when either
    side is null or the divisor is 0.
    """
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    a = F.abs(n) * F.lit(200 * factor) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    units = ((a - a % b) / b).cast("decimal(38,0)")
    negative = (n < F.lit(0)) != (d < F.lit(0))
    signed = F.when(negative, -units).otherwise(units)
    value = (signed * F.lit(0.01).cast("decimal(3,2)")).cast(RATIO)
    return F.when(d.isNotNull() & n.isNotNull() & (d != F.lit(0)), value)


def exact_mean(total: Column, count: Column) -> Column:
    """total / count rounded once to two places; null when count is 0 or total is null."""
    return rounded_ratio(total, count, 1)


def percentage(part: Column, whole: Column) -> Column:
    """part x 100 / whole, rounded once to two places; null on a null or zero divisor."""
    return rounded_ratio(part, whole, 100)
