"""Per-series price changes, daily growth, forward returns and year-over-year changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tidegauge.functions.windows import BY_DATE, window_clause


def with_price_change(bars: DataFrame) -> DataFrame:
    """Add ``price_change`` from the previous bar and its ``gain`` and ``loss`` components.

    Following the RSI convention, both components are 0 when the change is zero or null.
    """
    return bars.selectExpr(
        "*", f"price - lag(price) OVER ({BY_DATE}) AS price_change"
    ).selectExpr(
        "*",
        "IF(price_change > 0, price_change, 0) AS gain",
        "IF(price_change < 0, -price_change, 0) AS loss",
    )


def with_day_offset_values(
    bars: DataFrame, value: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Add ``value`` at each exact calendar-day offset. Negative offsets look back."""
    frame_bounds = {
        name: f"{abs(days)} {'FOLLOWING' if days > 0 else 'PRECEDING'}"
        for name, days in offsets.items()
    }
    return bars.selectExpr(
        "*",
        *(
            f"max({value}) OVER ({BY_DATE} RANGE BETWEEN {bound} AND {bound}) AS {name}"
            for name, bound in frame_bounds.items()
        ),
    )


def with_daily_growth(bars: DataFrame) -> DataFrame:
    """Add ``growth``, the price divided by the previous calendar day's, if both are positive."""
    prev_price = f"lag(price) OVER ({BY_DATE})"
    is_valid = f"lag(close_date) OVER ({BY_DATE}) = close_date - 1 AND price > 0 AND {prev_price} > 0"
    return bars.selectExpr("*", f"IF({is_valid}, price / {prev_price}, NULL) AS growth")


def with_forward_returns(bars: DataFrame, horizons: Iterable[int]) -> DataFrame:
    """Add ``return_<n>``, the exact ``n``-day forward return, if both prices are positive."""
    offsets = {f"_later_{days}": days for days in horizons}
    return with_day_offset_values(bars, "price", offsets).selectExpr(
        f"* EXCEPT ({', '.join(offsets)})",
        *(
            f"IF(price > 0 AND {future_col} > 0, {future_col} / price - 1, NULL) AS return_{days}"
            for future_col, days in offsets.items()
        ),
    )


def with_yoy_change(observations: DataFrame) -> DataFrame:
    """Add the value from 12 calendar months earlier and the year-over-year percent change.

    The prior observation is matched by date, so missing months do not misalign the comparison.
    """
    prior_year_window = f"{window_clause(order='obs_date')} RANGE BETWEEN 366 PRECEDING AND 365 PRECEDING"
    candidates = f"collect_list(struct(obs_date, obs_value)) OVER ({prior_year_window})"
    prior_value = (
        f"try_element_at(map_from_entries({candidates}), add_months(obs_date, -12))"
    )
    return observations.selectExpr("*", f"{prior_value} AS prior_value").selectExpr(
        "*", "100 * (try_divide(obs_value, prior_value) - 1) AS yoy_pct"
    )
