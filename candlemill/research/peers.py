"""Approximate nearest-neighbour search for tickers with correlated daily returns.

To avoid an all-pairs comparison, tickers are sorted into several orderings that place similar
ones close together: by random-hyperplane LSH signatures of their returns (Charikar, 2002), and by
trading period, so that a series that overlaps with few others still finds them. Each ordering is
split into fixed-size tiles, and each tile emits only the top peers of each ticker. The number of
orderings grows with the number of tiles. The result is then refined by comparing each ticker's
peers with one another, since they are likely to be correlated too, until the mean correlation
stops improving. The correlations are exact; only the peer selection is approximate.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import clamp, is_finite
from candlemill.functions.times import epoch_micros
from candlemill.operators.ranking import number_rows
from candlemill.operators.skew import lookup_join
from candlemill.research.performance import IS_DAILY, compute_next_returns
from candlemill.schemas import SERIES_KEY
from candlemill.session import materialize

# Probability that two series with correlation 0.5 fall on the same side of a random hyperplane.
_BIT_AGREEMENT_RATE = 2 / 3
# Signature bits in addition to those needed to index the tiles.
_EXTRA_HASH_BITS = 2
_MIN_GAIN = 0.002
_MAX_TYPICAL_RETURN = 0.1
_RETURN_CLIP_MULTIPLE = 2.5
_MICROS_PER_DAY = 86_400_000_000
_PEER_SCHEMA = "ticker string, peer string, n_shared bigint, correlation double"


def find_correlated_peers(
    bars: DataFrame,
    top_k: int = 5,
    min_overlap: int = 30,
    tile: int = 512,
    expected_collisions: float = 2.0,
) -> DataFrame:
    """Return up to ``top_k`` peers per ticker with the highest daily return correlations found.

    Args:
        bars: Price bars; only daily bars are used.
        top_k: Maximum number of peers per ticker.
        min_overlap: Minimum number of shared timestamps required to compare two tickers.
        tile: Tile size, i.e. the number of tickers compared at once.
        expected_collisions: Expected number of times two tickers with correlation 0.5 share a
            tile, regardless of the total number of tickers.
    """
    returns_by_year = materialize(_group_returns_by_ticker_year(bars))
    spans = materialize(_get_history_spans(returns_by_year, min_overlap))
    n_tickers = spans.count()

    def search_tile(tile_returns: pa.Table) -> pa.Table:
        return _find_top_peers_in_tile(tile_returns, top_k, min_overlap)

    def find_peers_in_tiles(tiles: DataFrame) -> DataFrame:
        tile_returns = returns_by_year.drop("traits").join(tiles, "ticker")
        return tile_returns.groupBy("ordering", "tile").applyInArrow(
            search_tile, _PEER_SCHEMA
        )

    if n_tickers <= tile:
        return find_peers_in_tiles(
            spans.selectExpr("ticker", "0 AS ordering", "0 AS tile")
        )
    n_bits = math.log2(n_tickers / tile)
    n_signatures = math.ceil(expected_collisions / _BIT_AGREEMENT_RATE**n_bits)
    sort_keys = materialize(
        _places(
            returns_by_year, spans, n_signatures, math.ceil(n_bits) + _EXTRA_HASH_BITS
        )
    )
    tiles = number_rows(
        sort_keys, ["ordering"], ["place", "ticker"], "number"
    ).selectExpr("ticker", "ordering", f"(number - 1) DIV {tile} AS tile")
    top_peers = _keep_top_peers(find_peers_in_tiles(tiles), top_k)
    prev_mean = -math.inf
    while (
        mean := top_peers.agg(F.avg("correlation")).first()[0] or 0
    ) > prev_mean + _MIN_GAIN:
        peer_tiles = top_peers.selectExpr(
            "explode(array(ticker, peer)) AS member",
            "0 AS ordering",
            f"pmod(xxhash64(ticker), {math.ceil(n_tickers * (top_k + 1) / tile)}) AS tile",
        )
        candidates = find_peers_in_tiles(
            peer_tiles.withColumnRenamed("member", "ticker").distinct()
        )
        top_peers = _keep_top_peers(top_peers.unionByName(candidates), top_k)
        prev_mean = mean
    return top_peers


def _keep_top_peers(candidates: DataFrame, top_k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition("ticker")
        .groupBy("ticker", "peer", "n_shared")
        .agg(F.max("correlation").alias("correlation"))
    )
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    ranked = deduplicated.withColumn("place", F.row_number().over(rank_window))
    return materialize(ranked.where(f"place <= {top_k}").drop("place"))


def _group_returns_by_ticker_year(bars: DataFrame) -> DataFrame:
    """Collect arrays of ``times``, returns (``moves``) and features (``traits``) per ticker-year.

    Grouping by year keeps shuffled rows few and bounded in size. A feature is the return scaled
    by the ticker's typical absolute return and clipped so that no outlier dominates a signature,
    minus the market mean, and weighted by the number of tickers trading at that timestamp.
    """
    year_window = Window.partitionBy(*SERIES_KEY, "year")
    typical_return = F.expr(f"avg(least(abs(move), {_MAX_TYPICAL_RETURN}))").over(
        year_window
    )
    scaled = F.coalesce(F.try_divide("move", typical_return), F.lit(0.0))
    returns = materialize(
        compute_next_returns(bars.where(IS_DAILY))
        .where(is_finite("next_return"))
        .select(
            *SERIES_KEY,
            F.year("next_ts"),
            epoch_micros(F.col("next_ts")),
            "next_return",
        )
        .toDF(*SERIES_KEY, "year", "at", "move")
        .withColumn("scaled", scaled)
        .withColumn(
            "scaled",
            clamp(F.col("scaled"), -_RETURN_CLIP_MULTIPLE, _RETURN_CLIP_MULTIPLE),
        )
    )
    market = returns.groupBy("at").agg(
        F.avg("scaled").alias("common"), F.count("*").alias("crowd")
    )
    point = F.expr("struct(at, move, (scaled - common) * crowd AS trait)")
    return (
        lookup_join(returns, materialize(market), ["at"])
        .groupBy("ticker", "year")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select("ticker", "points.at", "points.move", "points.trait")
        .toDF("ticker", "times", "moves", "traits")
    )


def _get_history_spans(returns_by_year: DataFrame, min_overlap: int) -> DataFrame:
    """Return the first and last timestamps (``ends``) of tickers with enough returns to compare."""
    return (
        returns_by_year.groupBy("ticker")
        .agg(
            F.expr("sum(size(times)) AS n_moves"),
            F.expr("array(min(array_min(times)), max(array_max(times))) AS ends"),
        )
        .where(f"n_moves >= {min_overlap}")
    )


def _places(
    returns_by_year: DataFrame, spans: DataFrame, n_signatures: int, n_bits: int
) -> DataFrame:
    """Compute the sort key (``place``) of each eligible ticker in each ``ordering``."""

    @F.pandas_udf("array<double>")
    def project(times: pd.Series, features: pd.Series) -> pd.Series:
        return times.combine(
            features, lambda ts, x: x @ _generate_hyperplanes(ts, n_signatures * n_bits)
        )

    bit_expr = f"shiftleft(CAST(height > 0 AS bigint), plane % {n_bits})"
    signature_keys = (
        returns_by_year.select(
            "ticker", F.posexplode(project("times", "traits")).alias("plane", "height")
        )
        .groupBy("ticker", "plane")
        .agg(F.sum("height").alias("height"))
        .groupBy("ticker", F.expr(f"plane DIV {n_bits} AS ordering"))
        .agg(F.expr(f"bit_or({bit_expr}) AS place"))
    )
    # Sort by the time of day of the series' timestamps, then by its start or end date.
    calendar_keys = spans.selectExpr(
        "ticker", "posexplode(ends) AS (side, at)"
    ).selectExpr(
        "ticker",
        f"{n_signatures} + side AS ordering",
        f"shiftleft(pmod(at, {_MICROS_PER_DAY}), 24) + at DIV {_MICROS_PER_DAY} AS place",
    )
    return signature_keys.join(spans, "ticker", "left_semi").unionByName(calendar_keys)


def _generate_hyperplanes(times: np.ndarray, n_planes: int) -> np.ndarray:
    """Derive ``n_planes`` signs per timestamp by hashing, so that every task gets the same ones."""
    offsets = np.arange(1, -(-n_planes // 64) + 1, dtype=np.uint64)
    hashes = pd.util.hash_array((pd.util.hash_array(times)[:, None] + offsets).ravel())
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(len(times), -1)[:, :n_planes]
    return bits * 2.0 - 1


def _find_top_peers_in_tile(
    tile_returns: pa.Table, top_k: int, min_overlap: int
) -> pa.Table:
    tickers = tile_returns["ticker"].unique().sort()
    lengths = pc.list_value_length(tile_returns["times"])
    row_idx = np.repeat(pc.index_in(tile_returns["ticker"], tickers), lengths)
    _, time_idx, ticker_counts = np.unique(
        pc.list_flatten(tile_returns["times"]), return_inverse=True, return_counts=True
    )
    # Drop timestamps that only one ticker has, since they contribute to no pair.
    is_shared = ticker_counts[time_idx] > 1
    col_idx = np.cumsum(ticker_counts > 1) - 1
    returns = np.zeros((len(tickers), col_idx[-1] + 1))
    present = np.zeros_like(returns)
    cells = row_idx[is_shared], col_idx[time_idx[is_shared]]
    returns[cells], present[cells] = (
        pc.list_flatten(tile_returns["moves"]).to_numpy()[is_shared],
        1,
    )

    with np.errstate(all="ignore"):
        counts, sums, sum_sq = (
            values @ present.T for values in (present, returns, returns**2)
        )
        sum_sq_dev = sum_sq - sums**2 / counts
        pearson = (returns @ returns.T - sums * sums.T / counts) / np.sqrt(
            sum_sq_dev * sum_sq_dev.T
        )
    has_variance = sum_sq_dev > 1e-12 * sum_sq
    comparable = (
        (counts >= min_overlap)
        & has_variance
        & has_variance.T
        & ~np.eye(len(tickers), dtype=bool)
    )
    ranked = np.argsort(np.where(comparable, -pearson, np.inf), axis=1, kind="stable")[
        :, :top_k
    ]
    ticker_idx, rank = np.nonzero(np.take_along_axis(comparable, ranked, axis=1))
    peer_idx = ranked[ticker_idx, rank]
    return pa.table(
        {
            "ticker": tickers.take(ticker_idx),
            "peer": tickers.take(peer_idx),
            "n_shared": counts[ticker_idx, peer_idx].astype(np.int64),
            "correlation": pearson[ticker_idx, peer_idx].clip(-1, 1),
        }
    )
