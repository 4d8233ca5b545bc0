"""Jobs that identify correlated assets, whose verdicts are therefore not independent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tidegauge.defaults import BROAD_INDEX, resolve_run_date
from tidegauge.feeds.bars import get_latest_closes
from tidegauge.functions.windows import BY_DATE
from tidegauge.operators.components import find_connected_components
from tidegauge.operators.neighbours import find_exact_neighbours, find_approx_neighbours
from tidegauge.operators.rolling import RollingCovariance, with_rolling
from tidegauge.operators.vectors import compute_factor_loadings, build_return_vectors
from tidegauge.plans.reading import read_closed_bars
from tidegauge.session import checkpoint
from tidegauge.sources.inputs import Source, read_input


def index_correlation(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    index_series: str = BROAD_INDEX,
    window_size: int = 30,
) -> DataFrame:
    """Compute each asset's rolling correlation and beta against an equity index.

    The window covers ``window_size`` shared trading days. Coins also trade when the index is
    closed, so both returns are measured between consecutive shared days.
    """
    as_of = resolve_run_date(as_of)
    bars = read_input(spark, source, "quote_bars")
    index_closes = get_latest_closes(
        bars.filter(bars["series"] == index_series)
    ).filter("close_price > 0")
    # Safe to broadcast: a single series has at most one close per day.
    index_levels = broadcast(
        index_closes.selectExpr("bar_date AS close_date", "close_price AS level")
    )
    aligned_bars = (
        read_closed_bars(spark, source, as_of)
        .filter("price > 0")
        .join(index_levels, "close_date")
    )
    returns = aligned_bars.selectExpr(
        "series",
        "close_date",
        f"price / lag(price) OVER ({BY_DATE}) - 1 AS own",
        f"level / lag(level) OVER ({BY_DATE}) - 1 AS market",
    )
    aggregations = {
        "covariance": RollingCovariance("own", "market", window_size),
        "own_variance": RollingCovariance("own", "own", window_size),
        "market_variance": RollingCovariance("market", "market", window_size),
    }
    moments = with_rolling(returns, aggregations).filter("covariance IS NOT NULL")
    return moments.selectExpr(
        "series",
        "close_date",
        "try_divide(covariance, sqrt(own_variance * market_variance)) AS correlation",
        "try_divide(covariance, market_variance) AS beta",
    )


def correlated_peers(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    num_peers: int = 5,
    window_size: int = 512,
    search_effort: float = 5.0,
) -> DataFrame:
    """Find each asset's ``num_peers`` most correlated peers over the last 90 days.

    Uses an approximate nearest-neighbour search: each asset is compared with the ``window_size``
    nearest assets in each of ``search_effort * sqrt(asset count / window_size)`` sort orders.
    The reported correlations are always exact.
    """
    as_of = resolve_run_date(as_of)
    return find_approx_neighbours(
        _load_return_vectors(spark, source, as_of),
        num_peers,
        window_size,
        search_effort,
    )


def correlation_groups(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    num_peers: int = 3,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Group assets into the connected components of their correlation graph.

    Each asset is linked to those of its top ``num_peers`` peers that meet ``min_correlation``.
    """
    as_of = resolve_run_date(as_of)
    vectors = _load_return_vectors(spark, source, as_of)
    return find_connected_components(
        vectors, find_exact_neighbours(vectors, num_peers, min_correlation)
    )


def market_factor_loadings(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute each asset's loading on the market factor (the first principal component)."""
    as_of = resolve_run_date(as_of)
    return compute_factor_loadings(_load_return_vectors(spark, source, as_of))


def _load_return_vectors(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    return checkpoint(
        build_return_vectors(read_closed_bars(spark, source, as_of), as_of)
    )
