"""Deduplication by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def descending(int_column: str) -> Column:
    """Reverse an integer column's order for :func:`keep_first`. Negation could overflow."""
    return F.bitwise_not(int_column)


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined map-side
    before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )
