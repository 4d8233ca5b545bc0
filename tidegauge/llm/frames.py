"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, make_valid_utf8

from tidegauge.session import checkpoint, new_scratch_path


def sanitise_utf8(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, preserving nulls."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def text_or_empty(column: Column | str = "text") -> Column:
    """Apply ``sanitise_utf8`` and replace nulls with the empty string."""
    return coalesce(sanitise_utf8(column), lit(""))


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column with the same name."""
    temp_col = "_result"
    while temp_col in map(str.lower, df.columns):
        temp_col += "_"
    # The explode blocks predicate pushdown on the new columns, which would recompute the struct.
    df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group-level aggregates onto each row without moving a whole group into one task.

    Partial aggregation runs before the shuffle. Checkpointing the aggregates makes both sides of
    the join shuffle, which lets adaptive query execution split skewed join keys.
    """
    return df.join(checkpoint(df.groupBy(*keys).agg(*aggregates)), list(keys))


def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner an accurate size.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
