"""Select the latest or top N rows per group.

All of these functions reduce each group before the shuffle, so they tolerate skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number


def get_latest_per_group(
    df: DataFrame,
    by: Sequence[str] = ("series",),
    order: Sequence[str] = ("close_date",),
) -> DataFrame:
    """Return the latest row per group by ``order``. Tied rows must be exact duplicates."""
    value_cols = [*order, *(name for name in df.columns if name not in {*by, *order})]
    grouped = df.groupBy(*by)
    if len(order) == 1:
        # Flat aggregation buffers allow a hash aggregate; a struct forces a sort aggregate.
        return grouped.agg(
            *(expr(f"max_by({name}, {order[0]}) AS {name}") for name in value_cols)
        )
    return grouped.agg(expr(f"max(struct({', '.join(value_cols)})) AS latest")).select(
        *by, "latest.*"
    )


def get_top_n(
    df: DataFrame,
    n: int,
    by: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order``, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def get_last_n_rows(
    df: DataFrame, n: int, by: Sequence[str] = ("series",), order: str = "close_date"
) -> DataFrame:
    """Return the latest ``n`` rows per group, or all of them if there are fewer."""
    return get_top_n(df, n, by, [desc(order)], "_recency").drop("_recency")
