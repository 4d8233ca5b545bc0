"""Helpers for comparing a job's output with its reference SQL or with another run."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegauge.sources.inputs import INPUT_SCHEMAS
from tidegauge.specs import build_spec_sql

RELATIVE_TOLERANCE = 1e-9

# Ratios and coefficients, which need an absolute tolerance near zero.
UNITLESS_COLUMNS = {
    "percent_b",
    "zscore",
    "correlation",
    "beta",
    "intercept",
    "lag_1",
    "lag_2",
    "loading",
}

# Differences of nearly equal prices, whose rounding error scales with the price.
PRICE_DIFFERENCE_COLUMNS = {
    "macd_line",
    "signal_line",
    "histogram",
    "bb_width",
    "line_value",
}


def run_named_sql(name: str, input_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL spec ``name`` on the tables in ``input_dir``, replacing those in ``overrides``."""
    return run_sql(build_spec_sql(name), input_dir, **overrides)


def run_sql(sql: str, input_dir: str, **overrides: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS.keys() - overrides.keys():
            path = f"{input_dir}/{table_name}.parquet"
            if os.path.exists(path):
                path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{path_glob}'"
                )
        for table_name, arrow_table in overrides.items():
            connection.register(table_name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding error."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_close = np.isclose(
                actual_col,
                expected_col,
                RELATIVE_TOLERANCE,
                _get_absolute_tolerance(field.name, expected),
            )
            is_match = is_close | (
                np.array(actual_col.is_null(), bool)
                & np.array(expected_col.is_null(), bool)
            )
        else:
            is_match = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~is_match)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()} against\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _get_absolute_tolerance(name: str, expected: pa.Table) -> float | np.ndarray:
    if name in PRICE_DIFFERENCE_COLUMNS:
        magnitudes = expected[name].to_pandas().abs().fillna(0)
        return (
            1e-11
            * magnitudes.groupby(expected["series"].to_pandas())
            .transform("max")
            .to_numpy()
        )
    return RELATIVE_TOLERANCE if name in UNITLESS_COLUMNS else 0.0


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        )
    )
    sort_keys = [f.name for f in table.schema if not pa.types.is_floating(f.type)]
    return table.sort_by([(name, "ascending") for name in sort_keys])
