"""Queries for factor research."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.mining import mine_into_catalog
from candlemill.plans.vetting import vet_candidates
from candlemill.research import performance, profiles, sections
from candlemill.research.equity import compute_track_records
from candlemill.research.peers import find_correlated_peers
from candlemill.research.redundancy import compute_factor_correlations
from candlemill.schemas import FACTOR_MASTER, FACTOR_VALUES, PRICE_VOLUME
from candlemill.sources.tables import read_table
from candlemill.store import Store

# Custom factors included in research tables by default.
CHOSEN_FACTORS = (
    "flow_tilt_5",
    "flow_tilt_8",
    "crowd_heat_10",
    "desk_vote",
    "gap_echo_3",
    "quiet_drift_15",
)

# Candidate formulas evaluated by default.
CANDIDATES = {
    "trend_gap": "ema(Close,20)/Close-1",
    "cost_ratio": "cumsum(typical_price*Volume)/cumsum(Volume)/Close",
    "range_heat": "ema(true_range,14)/Close",
    "snap_back": "ln(Close[-1]/Close)/std(return_1,20)",
    "volume_surge": "Volume/mean(Volume,1440)",
    "obv": "cumsum(sign(Close-Close[-1])*Volume)",
}


def _read_values_and_bars(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, FACTOR_VALUES), read_table(
        spark, folder, PRICE_VOLUME
    )


def factor_matrix(
    spark: SparkSession, folder: str, factor_names: Sequence[str] = CHOSEN_FACTORS
) -> DataFrame:
    """Pivot stored factor values to wide format and join each daily bar's next return."""
    matrix = performance.build_factor_matrix(
        *_read_values_and_bars(spark, folder), factor_names
    )
    return matrix.drop("bar_interval", "next_ts")


def cross_section_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and standardise each stored factor across tickers at each timestamp."""
    return sections.cross_section_scores(read_table(spark, folder, FACTOR_VALUES))


def factor_information_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored factor's cross-sectional rank correlation with next-period returns."""
    return performance.compute_information_coefficients(
        *_read_values_and_bars(spark, folder)
    )


def track_factor_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-short equity, drawdown and win rate per catalog factor, plus market equity."""
    return compute_track_records(
        *_read_values_and_bars(spark, folder), read_table(spark, folder, FACTOR_MASTER)
    )


def vet_candidate_factors(
    spark: SparkSession,
    folder: str,
    formulas: Mapping[str, str] = CANDIDATES,
    min_sharpe: float = 0.5,
) -> DataFrame:
    """Return each candidate formula's Sharpe ratio and whether it was added to the store."""
    return vet_candidates(Store.scratch_copy(spark, folder), formulas, min_sharpe)


def factor_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between stored factors to identify redundant ones."""
    return compute_factor_correlations(read_table(spark, folder, FACTOR_VALUES))


def audit_stored_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Report factor values orphaned by pruning or bulk loads and catalog entries without values."""
    return profiles.audit_factor_table(
        *(
            read_table(spark, folder, spec)
            for spec in (FACTOR_VALUES, FACTOR_MASTER, PRICE_VOLUME)
        )
    )


def approx_factor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each built-in factor's median and tail quantiles per interval, for screening."""
    return profiles.estimate_builtin_quantiles(read_table(spark, folder, PRICE_VOLUME))


def approx_store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct tickers and ticker-days stored per interval and month."""
    return profiles.estimate_monthly_coverage(read_table(spark, folder, PRICE_VOLUME))


def approx_correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's approximate top five peers by daily return correlation."""
    return find_correlated_peers(read_table(spark, folder, PRICE_VOLUME))


def mine_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Search for new factors and return the catalog entries written for the top ten."""
    return mine_into_catalog(Store.scratch_copy(spark, folder))
