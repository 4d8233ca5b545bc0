"""Rolling means, standard deviations and covariances per series.

Spark recomputes a sliding frame for every row, so frames of 10, 20 and 50 rows cost 80 updates per
row. Here only a short pane is aggregated, and longer frames are assembled from lagged panes
(Li et al., "No Pane, No Gain", 2005). Nothing is subtracted from a running total, so an outlier
causes no residual rounding error once it leaves the frame.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tidegauge.functions.windows import window_clause

_MAX_PANE_ROWS = 10

# Maps an SQL aggregate to SQL expressions for its value in each pane of a frame, latest pane first.
PaneExpressions = Callable[[str], list[str]]


@dataclass(frozen=True)
class RollingMean:
    """The mean of the non-null values of ``column`` over the last ``length`` rows.

    It is null with fewer than ``min_periods`` values; by default the frame must be full.
    """

    column: str
    length: int
    min_periods: int | None = None

    def sql(self, get_pane_exprs: PaneExpressions) -> str:
        """Build the SQL expression for the mean from per-pane aggregates."""
        counts, sums, mins, maxes = (
            get_pane_exprs(f"{name}({self.column})")
            for name in ("count", "sum", "min", "max")
        )
        # Clamp to [min, max] so that the mean of a constant price equals that price despite
        # rounding, since the signal rules compare the two.
        mean = f"greatest({_null_safe_sum_sql(sums)} / {_null_safe_sum_sql(counts)}, least({', '.join(mins)}, NULL))"
        mean = f"least({mean}, greatest({', '.join(maxes)}, NULL))"
        return f"IF({_null_safe_sum_sql(counts)} >= {self.min_periods or self.length}, {mean}, NULL)"


@dataclass(frozen=True)
class RollingCovariance:
    """The sample covariance of two columns over the last ``length`` rows; null if any value is."""

    x: str
    y: str
    length: int

    def sql(self, get_pane_exprs: PaneExpressions) -> str:
        """Build the SQL expression for the covariance from within-pane and between-pane terms."""
        pane_covs = get_pane_exprs(f"covar_pop({self.x}, {self.y})")
        pane_size = self.length // len(pane_covs)
        # Subtract the latest pane's sum so that a constant column gives exactly zero.
        x_deltas, y_deltas = (
            [f"({pane_sum} - {sums[0]})" for pane_sum in sums[1:]]
            for sums in (
                get_pane_exprs(f"sum({self.x})"),
                get_pane_exprs(f"sum({self.y})"),
            )
        )
        products = _null_safe_sum_sql(
            [f"{x} * {y}" for x, y in zip(x_deltas, y_deltas)]
        )
        between_panes = f"({products} - {_null_safe_sum_sql(x_deltas)} * {_null_safe_sum_sql(y_deltas)} / {len(pane_covs)}) / {pane_size}"
        covariance = f"try_divide({pane_size} * {_null_safe_sum_sql(pane_covs)} + {between_panes}, {self.length - 1})"
        is_full = " AND ".join(
            f"{_null_safe_sum_sql(get_pane_exprs(f'count({column})'))} = {self.length}"
            for column in (self.x, self.y)
        )
        return f"IF({is_full}, {covariance}, NULL)"


@dataclass(frozen=True)
class RollingStd:
    """The sample standard deviation over the last ``length`` rows; null if any value is."""

    column: str
    length: int

    def sql(self, get_pane_exprs: PaneExpressions) -> str:
        """Build the SQL expression for the standard deviation from per-pane aggregates."""
        return f"sqrt({RollingCovariance(self.column, self.column, self.length).sql(get_pane_exprs)})"


RollingStatistic = RollingMean | RollingCovariance | RollingStd


def with_rolling(
    df: DataFrame,
    statistics: Mapping[str, RollingStatistic],
    by: Sequence[str] = ("series",),
    order: str = "close_date",
) -> DataFrame:
    """Add the named rolling statistics, with one shuffle and one sort for all of them.

    Frames are measured in rows, not days, and end at the current row. Rows with nulls count too.
    """
    lengths = [statistic.length for statistic in statistics.values()]
    if min(lengths) < 1:
        raise ValueError("A rolling frame needs at least one row.")
    pane_size = _choose_pane_size(lengths)
    pane_cols = [f"_pane_{offset}" for offset in range(max(lengths) // pane_size)]
    fields: dict[str, str] = {}

    def get_pane_exprs(length: int, aggregate: str) -> list[str]:
        field = fields.setdefault(
            aggregate, f"{aggregate.partition('(')[0]}_{len(fields)}"
        )
        return [f"{pane}.{field}" for pane in pane_cols[: length // pane_size]]

    statistic_exprs = [
        f"{statistic.sql(partial(get_pane_exprs, statistic.length))} AS {name}"
        for name, statistic in statistics.items()
    ]
    window = window_clause(by, order)
    latest_pane = ", ".join(
        f"{aggregate} OVER ({window} ROWS {pane_size - 1} PRECEDING) AS {field}"
        for aggregate, field in fields.items()
    )
    lagged_panes = (
        f"lag({pane_cols[0]}, {offset * pane_size}) OVER ({window}) AS {pane}"
        for offset, pane in enumerate(pane_cols[1:], start=1)
    )
    panes_df = df.selectExpr(
        "*", f"struct({latest_pane}) AS {pane_cols[0]}"
    ).selectExpr("*", *lagged_panes)
    return panes_df.selectExpr(f"* EXCEPT ({', '.join(pane_cols)})", *statistic_exprs)


def _choose_pane_size(lengths: Sequence[int]) -> int:
    gcd = math.gcd(*lengths)
    return max((n for n in range(2, _MAX_PANE_ROWS + 1) if gcd % n == 0), default=gcd)


def _null_safe_sum_sql(terms: Sequence[str]) -> str:
    """Build an SQL sum that treats null terms, such as panes before the series starts, as zero."""
    return "(" + (" + ".join(f"coalesce({term}, 0)" for term in terms) or "0") + ")"
