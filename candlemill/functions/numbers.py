"""Numeric column expressions. Missing values are always null, never NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER = r"^ *[+-]?\d++ *\z"


def is_finite(value: Column | str) -> Column:
    """Return true if finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(value, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; anything else is null."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign; anything else is null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_volume(text: Column) -> Column:
    """Parse a volume, rounding half to even. Return 0 for invalid input or 64-bit overflow.

    Integers skip the cast to double, which would lose precision beyond 53 bits.
    """
    rounded = F.rint(text.try_cast("double"))
    volume = F.when(text.rlike(_INTEGER), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL) & (rounded < 2.0**63), rounded.try_cast("bigint")
    )
    return F.coalesce(volume, F.lit(0))


def is_tradable(price: Column) -> Column:
    """Return true if the price is finite and positive."""
    return (price > 0) & is_finite(price)


def price_return(start_price: Column, end_price: Column) -> Column:
    """Compute the simple return between two prices; null unless both are finite and positive."""
    return F.when(
        is_tradable(start_price) & is_tradable(end_price),
        F.try_divide(end_price, start_price) - 1,
    )


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: true if the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns, null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    denominator = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), denominator),
    )


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
