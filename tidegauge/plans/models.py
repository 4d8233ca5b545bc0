"""Jobs that fit forecasting and clustering models to prices and indicators.

To avoid look-ahead bias, each day's forecast uses only bars up to and including that day, and
models are trained only on samples whose label was known before the first forecast date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegauge.defaults import resolve_run_date
from tidegauge.functions.dates import months_before
from tidegauge.functions.windows import BY_DATE
from tidegauge.operators.changes import with_daily_growth, with_day_offset_values
from tidegauge.operators.indicators import BANDS, MACD, RSI, with_indicators
from tidegauge.operators.learning import fit_least_squares, fit_log_odds, with_clusters
from tidegauge.operators.panel import compute_panel
from tidegauge.operators.rolling import RollingMean, with_rolling
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import checkpoint
from tidegauge.sources.inputs import Source

FORECAST_MONTHS = 3
VOLATILITY_DAYS = 7
REGIME_FEATURES = ("rsi_14", "percent_b", "relative_width", "relative_histogram")

# Absolute daily log returns: the outlier threshold for bad prints, the baseline below which a price
# is treated as pegged, and an epsilon that keeps logarithms finite when the price is constant.
_SPIKE, _PEGGED, _STILL = 0.5, 0.003, 1e-4

_DIRECTION_FEATURES = (
    # Ordinary returns tend to show momentum, spikes reverse, and pegged prices mean-revert.
    f"IF(abs(move) < {_SPIKE}, greatest(-3, least(3, move / (usual_move + {_STILL}))), 0)",
    f"IF(abs(move) >= {_SPIKE} AND abs(percent_b - 0.5) > 0.5, signum(move), 0)",
    f"IF(usual_move < {_PEGGED}, percent_b - 0.5, 0)",
    "percent_b",
    "rsi_14",
)
_BASELINE_LOG_MOVE_SQL = f"ln(usual_move + {_STILL})"
_VOLATILITY_FEATURES = (
    _BASELINE_LOG_MOVE_SQL,
    f"ln(recent_move + {_STILL}) - {_BASELINE_LOG_MOVE_SQL}",
    f"ln(least(bb_width / price, 2) + {_STILL}) - {_BASELINE_LOG_MOVE_SQL}",
    f"IF(abs(move) >= {_SPIKE} AND abs(percent_b - 0.5) > 0.5, 1, 0)",
    "abs(rsi_14 - 50)",
)


def return_autoregression(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    min_samples: int = 60,
) -> DataFrame:
    """Fit an AR(2) model to each series' daily log returns and forecast its next close.

    The two coefficients have a closed-form solution in terms of covariances, so fitting takes a
    single aggregation.
    """
    as_of = resolve_run_date(as_of)
    bars = read_closed_bars(spark, source, as_of)
    returns = with_daily_growth(bars).selectExpr("*", "ln(growth) AS r")
    samples = with_day_offset_values(returns, "r", {"r1": -1, "r2": -2}).dropna(
        subset=["r", "r1", "r2"]
    )
    moments = samples.groupBy("series").agg(
        expr("count(*) AS sample_count"),
        expr("max(close_date) + 1 AS forecast_date"),
        *(expr(f"avg({name}) AS mean_{name}") for name in ("r", "r1", "r2")),
        *(
            expr(f"max_by({name}, close_date) AS last_{name}")
            for name in ("price", "r", "r1")
        ),
        expr("var_pop(r1) AS s11"),
        expr("var_pop(r2) AS s22"),
        expr("covar_pop(r1, r2) AS s12"),
        expr("covar_pop(r, r1) AS s01"),
        expr("covar_pop(r, r2) AS s02"),
    )
    # With constant or collinear lags the matrix is singular and its determinant is rounding error.
    is_solvable = "least(s11, s22) > 1e-28 AND s12 * s12 < (1 - 1e-12) * s11 * s22"
    determinant = f"IF({is_solvable}, s11 * s22 - s12 * s12, NULL)"
    return (
        moments.filter(f"sample_count >= {min_samples}")
        .selectExpr(
            "*",
            f"(s01 * s22 - s02 * s12) / {determinant} AS lag_1",
            f"(s02 * s11 - s01 * s12) / {determinant} AS lag_2",
        )
        .selectExpr("*", "mean_r - lag_1 * mean_r1 - lag_2 * mean_r2 AS intercept")
        .selectExpr(
            "series",
            "sample_count",
            "intercept",
            "lag_1",
            "lag_2",
            "forecast_date",
            "last_price * exp(intercept + lag_1 * last_r + lag_2 * last_r1) AS forecast_price",
        )
    )


def next_day_direction_model(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    since: date | None = None,
) -> DataFrame:
    """Predict the probability that each asset closes higher the next day, based on its indicators.

    Scores dates from ``since`` onward, by default the month of ``as_of`` and the three before it.
    """
    as_of = resolve_run_date(as_of)
    since = since or _get_forecast_start(as_of)
    bars = with_day_offset_values(
        _with_return_features(read_closed_bars(spark, source, as_of)),
        "price",
        {"next": 1},
    )
    samples = _prepare_samples(
        bars.selectExpr("* EXCEPT (next)", "next > price AS went_up"), "went_up"
    )
    train_df = samples.filter(
        f"went_up IS NOT NULL AND close_date + 1 < DATE '{since}'"
    )
    log_odds = fit_log_odds(train_df, _DIRECTION_FEATURES, "went_up")
    scored = samples.filter(f"close_date >= DATE '{since}'").withColumn(
        "log_odds", log_odds
    )
    # Clip the log-odds so that an imbalanced training set cannot yield a probability of 0 or 1.
    probability_sql = "1 / (1 + exp(-greatest(-6, least(6, log_odds)))) AS prob_up"
    return scored.selectExpr("series", "close_date", "went_up", probability_sql)


def volatility_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    since: date | None = None,
) -> DataFrame:
    """Forecast the root mean square of each asset's daily log returns over the next week.

    Scores dates from ``since`` onward, by default the month of ``as_of`` and the three before it.
    The label is the log ratio of realized volatility to the asset's baseline absolute return.
    Fitting in log space targets the median, which is robust to rare spikes.
    """
    as_of = resolve_run_date(as_of)
    since = since or _get_forecast_start(as_of)
    forward_window = (
        f"OVER ({BY_DATE} RANGE BETWEEN 1 FOLLOWING AND {VOLATILITY_DAYS} FOLLOWING)"
    )
    realized_vol_sql = f"IF(count(move) {forward_window} = {VOLATILITY_DAYS}, sqrt(avg(move * move) {forward_window}), NULL)"
    bars = _with_return_features(read_closed_bars(spark, source, as_of))
    samples = _prepare_samples(
        bars.selectExpr("*", f"{realized_vol_sql} AS realized_vol"), "realized_vol"
    )
    train_df = samples.filter(
        f"realized_vol IS NOT NULL AND close_date + {VOLATILITY_DAYS} < DATE '{since}'"
    )
    label_sql = f"ln(realized_vol + {_STILL}) - {_BASELINE_LOG_MOVE_SQL}"
    log_ratio = fit_least_squares(train_df, _VOLATILITY_FEATURES, label_sql)
    scored = samples.filter(f"close_date >= DATE '{since}'").withColumn(
        "log_ratio", log_ratio
    )
    predicted_vol_sql = f"greatest(0, exp(log_ratio + {_BASELINE_LOG_MOVE_SQL}) - {_STILL}) AS predicted_vol"
    return scored.selectExpr("series", "close_date", "realized_vol", predicted_vol_sql)


def market_regime_clusters(
    spark: SparkSession, source: Source, as_of: date | None = None, regimes: int = 5
) -> DataFrame:
    """Cluster the indicator panel into market regimes and assign one to each asset and day."""
    as_of = resolve_run_date(as_of)
    panel = compute_panel(
        read_closed_bars(spark, source, as_of), as_of, RSI | BANDS | MACD
    )
    valid_rows = panel.filter(
        "middle_band > 0 AND rsi_14 IS NOT NULL AND percent_b IS NOT NULL"
    )
    features = valid_rows.selectExpr(
        "*",
        "bb_width / middle_band AS relative_width",
        "histogram / middle_band AS relative_histogram",
    ).select("series", "close_date", *REGIME_FEATURES)
    return with_clusters(checkpoint(features), REGIME_FEATURES, regimes, "regime")


def _get_forecast_start(as_of: date) -> date:
    return months_before(as_of.replace(day=1), FORECAST_MONTHS)


def _with_return_features(bars: DataFrame) -> DataFrame:
    """Add the daily log return, ``move``, and its mean absolute value over 10 and 50 bars.

    Spikes are excluded from the rolling means.
    """
    returns = with_daily_growth(bars).selectExpr(
        "* EXCEPT (growth)", "ln(growth) AS move"
    )
    abs_returns = returns.selectExpr(
        "*", f"IF(abs(move) < {_SPIKE}, abs(move), NULL) AS size"
    )
    rolling_means = {
        "recent": RollingMean("size", 10, min_periods=1),
        "usual": RollingMean("size", 50, min_periods=1),
    }
    return with_rolling(abs_returns, rolling_means).selectExpr(
        "* EXCEPT (size, recent, usual)",
        "coalesce(recent, usual, 0) AS recent_move",
        "coalesce(usual, 0) AS usual_move",
    )


def _prepare_samples(bars: DataFrame, label_col: str) -> DataFrame:
    """Return the bars with valid features, checkpointed because fitting scans them repeatedly."""
    features = with_indicators(bars, RSI | BANDS)
    valid_rows = features.filter(
        "price > 0 AND rsi_14 IS NOT NULL AND percent_b IS NOT NULL"
    )
    feature_cols = (
        "price",
        "move",
        "recent_move",
        "usual_move",
        "rsi_14",
        "percent_b",
        "bb_width",
    )
    return checkpoint(
        valid_rows.select("series", "close_date", label_col, *feature_cols)
    )
