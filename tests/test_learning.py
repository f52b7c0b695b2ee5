"""Tests for held-out model accuracy and the absence of look-ahead bias."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.learning import next_return
from candlemill.learning.linear import LinearModel
from candlemill.learning.news_impact import ImpactModel
from candlemill.plans.judging import judge_new_articles
from candlemill.queries import factors_sql, learning, research_sql
from candlemill.queries.research import CHOSEN_FACTORS
from candlemill.schemas import FACTOR_VALUES, PRICE_VOLUME
from candlemill.sources.tables import read_table
from tests.helpers import (
    assert_rows_equal,
    at,
    daily_bars,
    make_df,
    parametrize_datasets,
    run_sql,
    settings,
    collect_sorted,
    write_tables,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def spearman(left, right):
    return left.rank().corr(right.rank())


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.1), ("sf0.1", 0.25)])
def test_impact_predictions_beat_majority_class_baseline(
    spark, data_root, scale, margin
):
    scored = learning.learn_news_impact(spark, f"{data_root}/{scale}").toPandas()
    accuracy = (scored.label == scored.predicted_impact).mean()
    assert accuracy > scored.label.value_counts(normalize=True).max() + margin


def test_impact_model_trains_only_on_pre_cutoff_data_and_can_be_reloaded(
    spark, store, tmp_path
):
    # Synthetic headlines. Labels are inverted from the cutoff onward.
    articles = [("blank", at("2026-02-01"), "", None)]
    impacts = [("blank", "A", 1)]
    for n in range(60):
        is_train, is_positive = n < 20, n % 2 == 0
        text = "profits soar" if is_positive else "losses mount"
        articles.append(
            (f"n{n}", at("2025-06-01" if is_train else "2026-01-01"), "", text)
        )
        impacts += [
            (f"n{n}", ticker, 1 if is_positive == is_train else -1) for ticker in "aA"
        ]
    impacts += [("n59", "A", 0), ("n58", "A", None), ("n57", None, 1)]
    folder = write_tables(tmp_path / "in", news_master=articles, news_impact=impacts)

    scored = learning.learn_news_impact(spark, folder, store_path=store.path)
    assert collect_sorted(scored.groupBy("label", "predicted_impact").count()) == [
        (-1, 1, 20),
        (1, -1, 19),
    ]
    unseen = make_df(spark, "full_text string, ticker string", [("Losses again", "B")])
    loaded_model = ImpactModel.load(store.model_path("news_impact"))
    assert loaded_model.score(unseen).first().predicted_impact == -1
    untrained = learning.learn_news_impact(spark, folder, cutoff=date(2020, 1, 1))
    assert set(collect_sorted(untrained, "predicted_impact")) == {(0,)}


def test_unlabeled_mentions_are_scored_once_by_saved_model(spark, store, tmp_path):
    # Synthetic headlines. The last two are unlabeled.
    texts = ["ABC profits soar", "ABC losses mount"] * 11
    folder = write_tables(
        tmp_path / "in",
        price_volume=daily_bars("ABC", [1.0]),
        news_master=[
            (f"n{n}", at("2025-06-01"), "", text) for n, text in enumerate(texts)
        ],
        news_impact=[(f"n{n}", "abc", (-1) ** n) for n in range(20)],
    )
    payloads_path = f"{folder}/payloads.parquet"

    def run():
        added = judge_new_articles(spark, payloads_path, store.path, seed_path=folder)
        return collect_sorted(added), store.model_path("news_impact")

    added, model_path = run()
    assert added == [("n20", "ABC", 1), ("n21", "ABC", -1)]
    assert run() == ([], model_path)


@parametrize_datasets("sf0.1")
def test_return_forecasts_correlate_with_held_out_returns(spark, tables, store):
    predicted = learning.learn_next_return(spark, tables, store_path=store.path)
    holdout_filter = "WHERE ts >= '2026-01-12' AND next_return IS NOT NULL"
    matrix_sql = research_sql.FACTOR_MATRIX
    expected = run_sql(
        tables, f"SELECT ticker, ts, next_return FROM ({matrix_sql}) {holdout_filter}"
    )
    assert_rows_equal(predicted.drop("predicted_return"), expected)
    scored = predicted.toPandas()
    assert np.isfinite(scored.predicted_return).all()
    assert spearman(scored.predicted_return, scored.next_return) > 0.25

    inputs = (read_table(spark, tables, spec) for spec in (FACTOR_VALUES, PRICE_VOLUME))
    rescored = next_return.build_return_examples(*inputs, CHOSEN_FACTORS).withColumn(
        "predicted_return",
        LinearModel.load(spark, store.model_path("next_return")).prediction(),
    )
    assert predicted.exceptAll(rescored.select(predicted.columns)).isEmpty()


@parametrize_datasets("sf0.1")
def test_volatility_forecasts_correlate_with_held_out_volatility(spark, tables):
    forecasts = learning.forecast_volatility(spark, tables)
    expected_sql = f"""
        SELECT ticker, ts, lead(volatility_5, 5) OVER (PARTITION BY ticker ORDER BY ts) AS realized
        FROM ({factors_sql.VOLATILITY_FACTORS}) WHERE bar_interval = '1day'
        QUALIFY realized + volatility_20 IS NOT NULL AND ts >= '2025-11-01'"""
    assert_rows_equal(forecasts.drop("forecast"), run_sql(tables, expected_sql))
    scored = forecasts.toPandas()
    assert spearman(scored.forecast, scored.realized) > 0.25
    assert 0.5 < scored.forecast.median() / scored.realized.median() < 2


@pytest.mark.parametrize(
    "query", [learning.learn_next_return, learning.forecast_volatility]
)
def test_forecasts_are_independent_of_future_bars_and_data_layout(
    spark, data_root, tmp_path, query
):
    folder = f"{data_root}/sf0.01"
    date_filters = [("ts", "<", at("2026-01-22"))]
    tables = {
        name: pq.read_table(
            f"{folder}/{name}.parquet", filters=date_filters
        ).to_pylist()[::-1]
        for name in ("price_volume", "factor_values")
    }
    with settings(spark, NO_COALESCE_SETTINGS):
        truncated = collect_sorted(query(spark, write_tables(tmp_path, **tables)))
    assert len(truncated) > 100
    assert set(truncated) < set(collect_sorted(query(spark, folder)))


def test_forecast_falls_back_to_recent_volatility_without_training_data(
    spark, tmp_path
):
    closes = 100 + np.sin(np.arange(26.0))
    folder = write_tables(tmp_path, price_volume=daily_bars("A", closes.tolist()))
    (row,) = learning.forecast_volatility(
        spark, folder, cutoff=date(2020, 1, 1)
    ).collect()
    assert row.forecast == pytest.approx(np.std(closes[1:21] / closes[:20], ddof=1))


@parametrize_datasets("sf0.01")
def test_regime_clustering_converges_and_is_deterministic(spark, tables):
    regimes = learning.cluster_market_regimes(spark, tables)
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows_equal(learning.cluster_market_regimes(spark, tables), regimes)
    join_keys = "ticker, bar_interval, ts"
    features = run_sql(
        tables,
        f"""SELECT ticker, ts, zscore_20 AS x, ln(volatility_20) AS y, ln(volume_ratio_20) AS z
            FROM ({factors_sql.BOLLINGER_FACTORS})
            JOIN ({factors_sql.VOLATILITY_FACTORS}) USING ({join_keys})
            JOIN ({factors_sql.VOLUME_FACTORS}) USING ({join_keys})
            WHERE bar_interval = '1day' AND x IS NOT NULL
              AND volatility_20 > 1e-6 AND volume_ratio_20 > 0""",
    )
    rows = regimes.toPandas().merge(
        features.to_pandas(), on=["ticker", "ts"], how="outer"
    )
    assert not rows.isna().any(axis=None)
    points = rows[["x", "y", "z"]].pipe(lambda p: (p - p.mean()) / p.std(ddof=0))
    centroids = points.groupby(rows.regime).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert len(centroids) == 4
    np.testing.assert_allclose(
        rows.distance, distances[rows.index, rows.regime], atol=1e-9
    )
    assert (distances.argmin(axis=1) == rows.regime).mean() > 0.98
    assert (rows.distance**2).mean() < 1.7


@pytest.mark.parametrize("label", [-1, 0, 1])
def test_models_train_on_single_example(spark, label):
    example = make_df(
        spark, "full_text string, ticker string, label int", [("", "A", label)]
    )
    assert ImpactModel.train(example).score(example).first().predicted_impact == label
    linear_model = LinearModel.fit(
        example, ["double(length(ticker))"], "double(label)", penalty=0.1
    )
    assert example.select(linear_model.prediction()).first()[0] == label
