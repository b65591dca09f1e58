"""Column expressions for amounts: exact per-trip repricing and safe ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Amounts are dollars with cents; 18 digits hold any realistic trip total exactly.
CENTS = DecimalType(18, 2)


def surcharged(amount: Column, rate: float) -> Column:
    """``amount`` times (1 + rate), rounded to cents with halves away from zero.

    The product is computed in decimals so that, e.g., 2.50 * 1.02 is exactly 2.55
    before rounding; doubles would round some cent values the wrong way.
    """
    factor = Decimal(1) + Decimal(str(rate))
    exact = amount.cast(CENTS) * F.lit(factor)
    return F.round(exact, 2).cast("double")


# Amounts of this size and more are added up as they are.
_HUGE = 1e9
# Places after the point that exact sums keep.
_PLACES = 8


def exact_sum(values: Column) -> Column:
    """The sum of ``values`` as the decimal numbers they are written as, as a double.

    Whole numbers and eight places after the point are added up as integers, which gives the
    same whatever the order of the rows, so equal totals are equal. Amounts of a billion and
    more are added as doubles. NULL if there is no value.
    """
    small = F.abs(values) < _HUGE
    whole = F.floor(values)
    part = F.rint((values - whole) * 10**_PLACES).cast("long")
    wide = lambda total: total.cast(DecimalType(20, 0))
    exact = (wide(F.sum(F.when(small, whole))) + wide(F.sum(F.when(small, part))) * F.lit(Decimal(1).scaleb(-_PLACES))).cast("double")
    huge = F.sum(F.when(~small, values))
    return F.coalesce(exact + huge, exact, huge)


def by_exact_ratio(numerator: Column, denominator: Column) -> list[Column]:
    """Sort keys that put the largest numerator / denominator first and NULL last.

    The decimal numbers that the two are written as are divided by long division to 22 places,
    so equal ratios are equal, whatever numbers they come from.
    """
    scaled = lambda x: (x.try_cast(DecimalType(27, _PLACES)) * F.lit(Decimal(10**_PLACES))).cast(DecimalType(27, 0))
    divisor, rest, keys = F.nullif(scaled(denominator), F.lit(0)), scaled(numerator), []
    for _ in range(3):
        keys.append(F.floor((rest - rest % divisor) / divisor))
        rest = ((rest % divisor) * F.lit(Decimal(10**11))).cast(DecimalType(38, 0))
    return [k.desc_nulls_last() for k in keys]


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)
