"""Range-partition long series into contiguous blocks that can be processed in parallel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tidegauge.functions.windows import window_clause

# Use several blocks per shuffle partition so that hash partitioning balances the load.
_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 65_536
_MIN_BLOCK_ROWS = 25_000
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class Blocks:
    """Block boundaries on the ``order`` column for each long series. Most series have none.

    ``cuts`` holds at most about ``_MAX_BLOCKS`` boundaries regardless of table size, so it is
    safe to broadcast. It affects only partitioning, never results. ``has_piles`` flags hot keys:
    at least a block's worth of rows share one ``order`` value and cannot be split.
    """

    order: str
    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_piles: bool = False

    @classmethod
    def measure(
        cls, df: DataFrame, order: str, block_rows: int | None = None
    ) -> Blocks:
        """Estimate boundaries that split each series into blocks of about ``block_rows`` rows.

        As in range partitioning, boundaries come from a random sample of bounded size. They are
        spaced by row count rather than time, so bursts of quotes are also split evenly.
        """
        spark = df.sparkSession
        row_count = df.count()
        if block_rows is None:
            num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            block_rows = max(
                row_count // (_BLOCKS_PER_PARTITION * num_partitions), _MIN_BLOCK_ROWS
            )
        block_rows = max(block_rows, row_count // _MAX_BLOCKS)
        if row_count <= block_rows:
            return cls(order)
        stride = min(_SAMPLES_PER_BLOCK, block_rows)
        sample_df = (
            df.select("series", order).dropna().sample(stride / block_rows, seed=0)
        )
        boundaries = (
            sample_df.selectExpr(
                "*", f"row_number() OVER ({window_clause(order=order)}) AS place"
            )
            .filter(f"place % {stride} = 0")
            .groupBy("series")
            .agg(
                expr(f"sort_array(collect_set({order})) AS cuts"),
                expr("count(*) AS drawn"),
            )
            .toArrow()
        )
        if not boundaries.num_rows:
            return cls(order)
        distinct_counts = pc.list_value_length(boundaries["cuts"]).to_numpy()
        has_hot_keys = bool((distinct_counts < boundaries["drawn"].to_numpy()).any())
        return cls(
            order,
            spark.createDataFrame(boundaries).drop("drawn"),
            int(distinct_counts.max()),
            has_hot_keys,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``block``, the number of boundaries at or before each row within its series."""
        if self.cuts is None:
            return df.withColumn("block", lit(0))
        df = df.join(broadcast(self.cuts), "series", "left").withColumn("block", lit(0))
        # Unroll the binary search into one projection per step to stay in whole-stage codegen.
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate = f"block + {2**power}"
            reaches_boundary = f"get(cuts, {candidate} - 1) <= {self.order}"
            df = df.withColumn(
                "block", expr(f"IF({reaches_boundary}, {candidate}, block)")
            )
        return df.drop("cuts")

    def assign_long(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but keep only series that have block boundaries."""
        # Unlike an inner join, a semi join is pushed down below any upstream aggregate.
        return self.assign(df.join(broadcast(self.cuts), "series", "left_semi"))


def with_lag_columns(
    df: DataFrame, by: Sequence[str], lag_columns: Mapping[str, str], blocks: Blocks
) -> DataFrame:
    """Add the previous row's values per group. ``lag_columns`` maps output to source columns.

    Equivalent to ``lag`` for groups too large for one task: the first row of each block uses the
    last row of the previous block. ``by`` must include ``series``, and ``blocks.order`` must be
    unique within a group.
    """
    values = f"struct({', '.join(f'{column} AS {name}' for name, column in lag_columns.items())})"
    if blocks.cuts is None:
        lag_expr = f"lag({values}) OVER ({window_clause(by, blocks.order)}) AS _before"
        return df.selectExpr("*", lag_expr).select(*df.columns, "_before.*")
    block_keys = [*by, "block"]
    prev_block_values = (
        blocks.assign_long(df)
        .groupBy(*block_keys)
        .agg(expr(f"max_by({values}, {blocks.order}) AS last"))
        .selectExpr(
            *block_keys, f"lag(last) OVER ({window_clause(by, 'block')}) AS _handed_on"
        )
    )
    lag_within_block = f"lag({values}) OVER ({window_clause(block_keys, blocks.order)})"
    return (
        blocks.assign(df)
        .join(prev_block_values.hint("merge"), block_keys, "left")
        .selectExpr("*", f"coalesce({lag_within_block}, _handed_on) AS _before")
        .select(*df.columns, "_before.*")
    )
