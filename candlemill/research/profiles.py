"""Data profiling and audit reports for a store's tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.builtin import BUILTIN_NAMES
from candlemill.factors.compute import compute_wide_factors
from candlemill.functions.numbers import finite_or_null
from candlemill.schemas import (
    BAR_KEY,
    FACTOR_KEY,
    FACTOR_VALUES,
    PRICE_VOLUME,
    SERIES_KEY,
)
from candlemill.store import Store


def estimate_builtin_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact count and approximate percentiles per interval and built-in factor.

    Percentile columns are named ``p01`` and so on, and have a relative rank error of about
    1/``accuracy``. Sketches are built on the wide rows in each task and then merged, so the
    values are never unpivoted or shuffled.
    """
    fractions = F.lit([percentile / 100 for percentile in percentiles])

    def profile_factor(name: str) -> Column:
        value = finite_or_null(name)
        return F.named_struct(
            *(F.lit("factor_name"), F.lit(name)),
            *(F.lit("n_values"), F.count(value)),
            *(F.lit("estimates"), F.percentile_approx(value, fractions, accuracy)),
        )

    return (
        compute_wide_factors(bars)
        .groupBy("bar_interval")
        .agg(F.array(*map(profile_factor, BUILTIN_NAMES)).alias("profiles"))
        .select("bar_interval", F.inline("profiles"))
        .where("n_values > 0")
        .selectExpr(
            "*", *(f"estimates[{i}] AS p{p:02d}" for i, p in enumerate(percentiles))
        )
        .drop("estimates")
    )


def estimate_monthly_coverage(bars: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count bars and estimate distinct tickers and ticker-days per interval and month.

    The default HyperLogLog sketches have a standard error of about 0.6%.
    """

    def estimate_distinct(*columns: Column | str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), precision_bits)
        )

    date = F.to_date("ts")
    return bars.groupBy(
        "bar_interval", F.trunc(date, "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_bars"),
        estimate_distinct("ticker").alias("approx_tickers"),
        estimate_distinct("ticker", date).alias("approx_ticker_days"),
    )


def audit_factor_table(
    factor_values: DataFrame, catalog: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count invalid, orphaned and duplicate rows for each factor in the values or the catalog."""
    key_counts = (
        factor_values.where("factor_name IS NOT NULL")
        .groupBy(*FACTOR_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count(finite_or_null("factor_value")).alias("usable"),
        )
    )
    joined = key_counts.join(
        bars.select(*BAR_KEY, F.lit(True).alias("has_bar")), BAR_KEY, "left"
    )
    counts = joined.groupBy("factor_name").agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(copies - usable) AS n_unusable"),
        F.expr("sum(IF(has_bar, 0, copies)) AS n_without_bar"),
        F.expr("sum(copies - 1) AS n_surplus"),
    )
    catalog_factors = catalog.select("factor_name", F.lit(True).alias("in_catalog"))
    return catalog_factors.join(counts, "factor_name", "full").fillna(0).fillna(False)


def build_series_inventory(store: Store) -> DataFrame:
    """Return the row count and time range of each series in the bar and factor tables."""
    bars, factor_values = (
        store.read(spec).select(F.lit(spec.name).alias("table_name"), *BAR_KEY)
        for spec in (PRICE_VOLUME, FACTOR_VALUES)
    )
    return (
        bars.union(factor_values)
        .groupBy("table_name", *SERIES_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
