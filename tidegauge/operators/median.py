"""Exact medians for groups of any size.

Spark's built-in ``median`` collects all values of a group in one task's memory. Here the values
stay range-partitioned across the cluster, and only the partitions containing the median are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tidegauge.session import checkpoint


def count_values_by_range(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Count each distinct non-null value per group and add its range partition ID as ``slice``.

    The result is checkpointed because recomputing the shuffle could pick different range bounds.
    """
    counts = df.filter(f"{value_col} IS NOT NULL").groupBy(*by, value_col).count()
    partitioned = counts.repartitionByRange(*by, value_col)
    return checkpoint(partitioned.withColumn("slice", spark_partition_id()))


def compute_exact_median(
    counts: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` from the output of ``count_values_by_range``.

    For an even number of values, the median is the mean of the middle two.
    """
    keys = ", ".join(by)
    partition_sizes = counts.groupBy(*by, "slice").agg(expr("sum(count) AS count"))
    partition_ranks = partition_sizes.selectExpr(
        "*",
        f"sum(count) OVER (PARTITION BY {keys} ORDER BY slice) AS last_rank",
        f"sum(count) OVER (PARTITION BY {keys}) AS total",
    )
    contains_median = "2 * last_rank >= total AND 2 * (last_rank - count) <= total"
    median_partitions = partition_ranks.filter(contains_median).selectExpr(
        *by, "slice", "total", "last_rank - count AS below"
    )
    ranked = counts.join(median_partitions, [*by, "slice"]).selectExpr(
        "*",
        f"below + sum(count) OVER (PARTITION BY {keys}, slice ORDER BY {value_col}) AS last_rank",
    )
    median = expr(f"(min({value_col}) + max({value_col})) / 2 AS median")
    return ranked.filter(contains_median).groupBy(*by).agg(median)
