"""Tests for the ML models: scored rows and labels, holdout accuracy and look-ahead leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.building import bars, make_source
from tests.comparing import assert_same_rows, run_named_sql
from tidegauge.operators.learning import with_clusters
from tidegauge.plans import models
from tidegauge.sources.inputs import Inputs, read_input

KEY_COLUMNS = ["series", "close_date"]

parametrize_datasets = pytest.mark.parametrize("folder", ["sample", "awkward"])
parametrize_models = pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (models.next_day_direction_model, "prob_up"),
        (models.volatility_forecast, "predicted_vol"),
    ],
)


def to_indexed_pandas(table):
    return table.to_pandas().set_index(KEY_COLUMNS).sort_index()


def get_scored_keys(source):
    indicators = to_indexed_pandas(run_named_sql("all_indicators", source)).dropna(
        subset=["rsi_14", "percent_b"]
    )
    return [
        key
        for key in indicators[indicators.price > 0].index
        if key[1] >= date(2025, 6, 1)
    ]


def get_future_values(values, keys, days_ahead):
    return values.reindex(
        [(series, day + timedelta(days_ahead)) for series, day in keys]
    ).to_numpy()


def compute_realized_volatility(source, keys):
    returns = to_indexed_pandas(run_named_sql("log_returns", source)).r
    return np.sqrt(
        np.mean(
            [get_future_values(returns, keys, days) ** 2 for days in range(1, 8)],
            axis=0,
        )
    )


@parametrize_datasets
def test_direction_model_returns_expected_keys_and_labels(spark, request, folder):
    source = request.getfixturevalue(folder)
    scored = to_indexed_pandas(models.next_day_direction_model(spark, source).toArrow())
    keys = get_scored_keys(source)
    prices = to_indexed_pandas(run_named_sql("bars", source)).price
    pairs = zip(get_future_values(prices, keys, 0), get_future_values(prices, keys, 1))
    assert list(scored.index) == keys
    assert list(scored.went_up) == [
        None if np.isnan(next_price) else next_price > price
        for price, next_price in pairs
    ]
    assert scored.prob_up.between(0, 1, inclusive="neither").all()


def test_direction_model_beats_random_baseline_on_holdout(spark, sample):
    scored = to_indexed_pandas(
        models.next_day_direction_model(spark, sample).dropna().toArrow()
    )
    log_loss = -np.log(
        np.where(scored.went_up, scored.prob_up, 1 - scored.prob_up)
    ).mean()
    pos_scores = scored.prob_up[scored.went_up].to_numpy()
    neg_scores = scored.prob_up[~scored.went_up].to_numpy()
    assert log_loss < np.log(2)
    assert (pos_scores[:, None] > neg_scores).mean() > 0.53


@parametrize_datasets
def test_volatility_model_returns_expected_keys_and_labels(spark, request, folder):
    source = request.getfixturevalue(folder)
    scored = to_indexed_pandas(models.volatility_forecast(spark, source).toArrow())
    keys = get_scored_keys(source)
    assert list(scored.index) == keys
    np.testing.assert_allclose(
        scored.realized_vol, compute_realized_volatility(source, keys), rtol=1e-9
    )
    assert scored.predicted_vol.between(0, np.inf, inclusive="left").all()


def test_volatility_model_beats_training_mean_on_holdout(spark, sample):
    indicators = to_indexed_pandas(run_named_sql("all_indicators", sample)).dropna(
        subset=["rsi_14", "percent_b"]
    )
    train_keys = [key for key in indicators.index if key[1] <= date(2025, 5, 24)]
    scored = to_indexed_pandas(
        models.volatility_forecast(spark, sample).dropna().toArrow()
    )
    baseline_mae = (
        (
            scored.realized_vol
            - np.nanmean(compute_realized_volatility(sample, train_keys))
        )
        .abs()
        .mean()
    )
    assert (
        scored.realized_vol - scored.predicted_vol
    ).abs().mean() < 0.8 * baseline_mae


@parametrize_models
def test_future_prices_do_not_leak_into_forecasts(spark, awkward, job, estimate):
    is_future = "close_date > DATE '2025-06-01'"
    perturbed_df = read_input(spark, awkward, "daily_prices").withColumn(
        "price", expr(f"IF({is_future}, price * dayofweek(close_date), price)")
    )
    forecasts = (
        job(spark, source).where(f"NOT {is_future}").select(*KEY_COLUMNS, estimate)
        for source in (awkward, Inputs(readers={"daily_prices": lambda: perturbed_df}))
    )
    assert_same_rows(*forecasts)


@parametrize_models
@pytest.mark.parametrize(
    "days", [30, 140], ids=["no training case", "one outcome only"]
)
def test_models_handle_insufficient_training_data(spark, job, estimate, days):
    source = make_source(
        spark, daily_prices=bars("aaa", [2.0**day for day in range(days)])
    )
    predictions = pd.Series([row[estimate] for row in job(spark, source).collect()])
    assert len(predictions)
    assert predictions.between(0, 1, inclusive="left").all()


@parametrize_datasets
def test_regime_clusters_are_compact_and_converged(spark, request, folder):
    source = request.getfixturevalue(folder)
    clustered = to_indexed_pandas(
        models.market_regime_clusters(spark, source).toArrow()
    )
    panel = to_indexed_pandas(run_named_sql("indicator_panel", source)).dropna(
        subset=["rsi_14", "percent_b"]
    )
    panel = panel[panel.middle_band > 0]
    features = clustered[list(models.REGIME_FEATURES)]
    ratios = [panel[name] / panel.middle_band for name in ("bb_width", "histogram")]
    np.testing.assert_allclose(
        features.T, [panel.rsi_14, panel.percent_b, *ratios], atol=1e-9
    )

    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(clustered.regime).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == clustered.regime).mean() >= 0.97
    assert (
        sq_distances[np.arange(len(clustered)), clustered.regime].sum()
        <= 0.45 * (scaled**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "values", [[1.0] * 9, [1.0, 2.0, 2.0], [0.0] * 500 + [1.0, 1.001, 1.002, 900.0]]
)
def test_cluster_count_matches_distinct_points_up_to_k(spark, values):
    df = spark.createDataFrame(
        [(value, 3.0) for value in values], "x DOUBLE, constant DOUBLE"
    )
    clusters = {
        row.cluster for row in with_clusters(df, df.columns, 5, "cluster").collect()
    }
    assert clusters == set(range(len(set(values))))
