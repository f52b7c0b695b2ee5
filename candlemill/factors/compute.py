"""Compute indicators across all series and convert between wide and long formats."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.builtin import BUILTIN_INDICATORS
from candlemill.factors.indicators import Indicator, Lookback, merge_steps
from candlemill.functions.numbers import finite_or_null, is_finite
from candlemill.operators.blocks import Blocks
from candlemill.operators.recurrence import Jointly, with_joint_states
from candlemill.operators.skew import GroupSizes, find_hot_groups
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    FACTOR_KEY,
    PRICE_COLUMNS,
    SERIES_KEY,
)


def clean_bars(bars: DataFrame) -> DataFrame:
    """Replace non-finite prices with null and null volumes with 0."""
    return bars.withColumns(
        {
            **{name: finite_or_null(name) for name in PRICE_COLUMNS},
            "volume": F.coalesce("volume", F.lit(0)),
        }
    )


class ResumePoint(NamedTuple):
    """Per-series checkpoint for incremental computation; both fields are null on a full run.

    Attributes:
        after: Timestamp of the last computed bar. Bars up to it are used only for lookback.
        state: State of :func:`combine_recurrences` at that bar, as an array.
    """

    after: Column
    state: Column


def combine_recurrences(indicators: Sequence[Indicator]) -> Jointly:
    """Combine the recurrences of all stateful indicators into one."""
    return Jointly.of(
        [indicator.recurrence for indicator in indicators if indicator.recurrence]
    )


def compute_indicators_in_blocks(
    bars: DataFrame,
    indicators: Sequence[Indicator],
    resume: ResumePoint | None = None,
    group_sizes: GroupSizes | None = None,
    num_partitions: int | None = None,
) -> tuple[DataFrame, Blocks]:
    """Add indicator columns, preserving the block partitioning for further window operations.

    Bars are shuffled and sorted once, regardless of the number of indicators. Finding long series
    takes an extra scan of the keys unless ``group_sizes`` gives the size of every series.
    ``num_partitions`` sets the shuffle partition count, which is otherwise left to the session.
    """
    overlap = max(indicator.reach for indicator in indicators)
    blocks = Blocks.cut(
        bars,
        SERIES_KEY,
        ["ts"],
        find_hot_groups(bars, SERIES_KEY, group_sizes),
        before=overlap,
    )
    blocks = blocks.in_tasks(num_partitions)
    df = blocks.on_all_cores(blocks.assign(clean_bars(bars)))
    lookback = Lookback(blocks.window)
    for step in merge_steps(*(indicator.steps(lookback) for indicator in indicators)):
        df = df.withColumns(step)
    df, initial_state = blocks.trim(df), None
    if resume:
        df = df.where(resume.after.isNull() | (F.col("ts") > resume.after))
        initial_state = resume.state
    df = with_joint_states(df, blocks, combine_recurrences(indicators), initial_state)
    final_columns = {
        name: value
        for indicator in indicators
        for name, value in indicator.finish().items()
    }
    return df.withColumns(final_columns), blocks


def with_factors(
    bars: DataFrame, indicators: Sequence[Indicator] = BUILTIN_INDICATORS
) -> DataFrame:
    """Return the cleaned bars with one column per factor, null where the factor is undefined."""
    df, _ = compute_indicators_in_blocks(bars, indicators)
    temp_columns = [
        name for name in df.columns if name.startswith("_") and name not in bars.columns
    ]
    return df.drop(*temp_columns)


def compute_wide_factors(
    bars: DataFrame, indicators: Sequence[Indicator] = BUILTIN_INDICATORS
) -> DataFrame:
    """Return one row per bar, with the bar key and one column per factor."""
    factors_df = with_factors(bars.select(BAR_COLUMNS), indicators)
    return factors_df.drop(*(name for name in BAR_COLUMNS if name not in BAR_KEY))


def compute_long_factors(
    bars: DataFrame, indicators: Sequence[Indicator] = BUILTIN_INDICATORS
) -> DataFrame:
    """Return one row per bar and factor with a finite value, in the factor table's format."""
    return to_long(compute_wide_factors(bars, indicators))


def to_long(wide_df: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Unpivot factor columns, dropping null and non-finite values.

    ``columns`` maps factor names to column names. By default, every column outside the bar key is
    treated as a factor with the same name.
    """
    if columns is None:
        columns = {
            column: column for column in wide_df.columns if column not in BAR_KEY
        }
    columns_sql = ", ".join(f"`{column}`" for column in columns.values())
    return explode_values(
        wide_df.selectExpr(*BAR_KEY, f"array({columns_sql}) AS values"), list(columns)
    )


def explode_values(df: DataFrame, names: list[str]) -> DataFrame:
    """Explode ``values`` into one (``factor_name``, ``factor_value``) row per finite element.

    Uses a single generator because ``unpivot`` would compile one projection per factor.
    """
    id_columns = [column for column in df.columns if column != "values"]
    factor_name = F.get(F.from_json(F.lit(json.dumps(names)), "array<string>"), "_slot")
    return (
        df.selectExpr(*id_columns, "posexplode_outer(values) AS (_slot, factor_value)")
        .where(is_finite("factor_value"))
        .select(*id_columns, factor_name.alias("factor_name"), "factor_value")
    )


def clean_factor_values(factor_values: DataFrame) -> DataFrame:
    """Keep finite factor values with non-null keys, and deduplicate by key.

    The factor table has no uniqueness constraint, so duplicates resolve to the maximum value.
    """
    return (
        _filter_valid_values(factor_values)
        .groupBy(*FACTOR_KEY)
        .agg(F.max("factor_value").alias("factor_value"))
    )


def to_wide(
    factor_values: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Pivot the given factors into columns, with one row per bar key that has a valid value.

    ``names`` is a list of factor names or a mapping from factor name to output column name.
    """
    columns = names if isinstance(names, Mapping) else {name: name for name in names}
    selected_df = _filter_valid_values(factor_values).where(
        F.col("factor_name").isin(*columns)
    )
    return (
        selected_df.withColumn(
            "_place", F.array_position(F.lit(list(columns)), F.col("factor_name"))
        )
        .groupBy(*BAR_KEY)
        .agg(
            *(
                F.expr(
                    f"max(IF(_place = {position}, factor_value, NULL)) AS `{column}`"
                )
                for position, column in enumerate(columns.values(), 1)
            )
        )
    )


def _filter_valid_values(factor_values: DataFrame) -> DataFrame:
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in FACTOR_KEY)
    return factor_values.where(keys_not_null).where(is_finite("factor_value"))
