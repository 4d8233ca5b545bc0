"""Per-series vectors of recent returns, and their principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from tidegauge.operators.changes import with_daily_growth
from tidegauge.operators.periods import filter_lookback_window

VECTOR_DAYS = 90
MIN_RETURNS = 60


def build_return_vectors(
    bars: DataFrame,
    as_of: date,
    days: int = VECTOR_DAYS,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Build a ``vector`` of daily log returns per series over the last ``days`` closed days.

    Vectors are mean-centred and L2-normalised, so their dot product is the Pearson correlation.
    Missing returns are filled with 0. Series with constant returns, or fewer than ``min_returns``
    observed returns, are dropped.
    """
    daily_growth = with_daily_growth(
        filter_lookback_window(bars, as_of, days + 1)
    ).filter("growth IS NOT NULL")
    day_offset_sql = f"datediff(close_date, DATE '{as_of}')"
    missing_days_sql = f"array_except(sequence({-days}, -1), known.day)"
    zero_fill_sql = f"transform({missing_days_sql}, day -> struct(day, 0D AS r))"
    # Generators evaluate their array once; a projection could be inlined and rerun per element.
    return (
        daily_growth.groupBy("series")
        .agg(
            expr(
                f"collect_list(struct({day_offset_sql} AS day, ln(growth) AS r)) AS known"
            )
        )
        .filter(f"size(known) >= {min_returns}")
        .selectExpr("series", f"sort_array(concat(known, {zero_fill_sql})).r AS r")
        .selectExpr(
            "series",
            f"inline(array(struct(r, {_array_sum_sql('r', 'x')} / {days} AS mean)))",
        )
        .filter("array_min(r) < array_max(r)")
        .selectExpr(
            "*",
            f"explode(array(sqrt({_array_sum_sql('r', '(x - mean) * (x - mean)')}))) AS norm",
        )
        .selectExpr("series", "transform(r, x -> (x - mean) / norm) AS vector")
    )


def _array_sum_sql(array_sql: str, term_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, x) -> total + {term_sql})"


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix, one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def compute_factor_loadings(vectors: DataFrame) -> DataFrame:
    """Compute each series' correlation with the first principal component.

    ``explained_share`` is that component's explained variance ratio.

    The series-by-series correlation matrix ``Z Z'`` is never materialised. The day-by-day Gram
    matrix ``Z' Z`` has the same eigenvalues, can be summed over series, and stays small regardless
    of the number of series.
    """
    partial_sums = vectors.select("vector").mapInArrow(
        _compute_partial_moments, "moments ARRAY<DOUBLE>"
    )
    moment_sums = (
        partial_sums.select(posexplode("moments")).groupBy("pos").sum("col").toArrow()
    )
    if not moment_sums.num_rows:
        return vectors.selectExpr("series", "0D AS loading", "0D AS explained_share")
    flat_moments = moment_sums.sort_by("pos").column(1).to_numpy()
    moments = flat_moments.reshape(int(np.sqrt(len(flat_moments))), -1)
    gram_matrix = moments[:-1, :-1]
    vector_sum = moments[-1, :-1]
    series_count = moments[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    first_component = eigenvectors[:, -1] * (
        1 if eigenvectors[:, -1] @ vector_sum >= 0 else -1
    )
    weights_sql = ", ".join(f"{weight!r}D" for weight in first_component.tolist())
    loading_sql = _array_sum_sql(
        f"zip_with(vector, array({weights_sql}), (z, weight) -> z * weight)", "x"
    )
    return vectors.selectExpr(
        "series",
        f"greatest(-1D, least(1D, {loading_sql})) AS loading",
        f"{float(eigenvalues[-1] / series_count)!r}D AS explained_share",
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``Z' Z``, appending a ones column to ``Z`` to get its sum and count."""
    moments = None
    for batch in filter(len, batches):
        matrix = np.column_stack([as_matrix(batch["vector"]), np.ones(len(batch))])
        moments = matrix.T @ matrix if moments is None else moments + matrix.T @ matrix
    if moments is not None:
        yield pa.record_batch({"moments": [moments.ravel()]})
