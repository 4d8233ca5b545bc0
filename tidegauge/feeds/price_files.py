"""Parse and validate daily price CSV files, ingested as one row per file.

Each file has its own header, so columns are resolved by name per file. Spark's CSV reader would
apply a single header to all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    expr,
    isnull,
    lit,
    split,
    when,
)

from tidegauge.defaults import PRICE_MEASURES
from tidegauge.functions.dates import parse_date
from tidegauge.functions.numbers import parse_decimal
from tidegauge.operators.ranking import get_latest_per_group

# The columns that a price file must have, in any order.
REQUIRED_COLUMNS = ("timestamp", *PRICE_MEASURES)


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line, with typed values and a rejection ``reason`` if invalid.

    ``line_no`` 0 is the header row and is emitted even for an empty file. It holds the rejection
    reason when the file is missing a required column.
    """
    required_cols = lit(list(REQUIRED_COLUMNS))
    split_df = files.withColumn(
        "lines", expr(r"array_remove(split(csv_text, '\r?\n'), '')")
    )
    with_header_df = split_df.withColumn(
        "header", expr("coalesce(split(get(lines, 0), ','), array())")
    )
    header_checked_df = with_header_df.withColumns(
        {
            "missing_columns": array_join(array_except(required_cols, "header"), ","),
            "extra_columns": array_join(
                F.filter("header", lambda name: ~array_contains(required_cols, name)),
                ",",
            ),
        }
    )
    lines = header_checked_df.selectExpr(
        "file_id",
        "series",
        "header",
        "missing_columns",
        "extra_columns",
        "posexplode(IF(size(lines) = 0, array(''), lines)) AS (line_no, line)",
    ).withColumn("fields", split("line", ","))
    raw_values = {
        name: expr(f"get(fields, int(array_position(header, '{name}')) - 1)")
        for name in REQUIRED_COLUMNS
    }
    typed_df = lines.withColumns(
        {
            "close_date": parse_date(raw_values["timestamp"]),
            **{name: parse_decimal(raw_values[name]) for name in PRICE_MEASURES},
        }
    )
    return typed_df.withColumn("reason", _get_rejection_reason(raw_values)).drop(
        "header", "fields"
    )


def _get_rejection_reason(raw_values: dict[str, Column]) -> Column:
    reason = (
        when(
            expr("missing_columns != ''"),
            expr("'missing columns: ' || missing_columns"),
        )
        .when(expr("line_no = 0"), None)
        .when(expr("size(fields) != size(header)"), "wrong number of fields")
        .when(isnull("close_date"), "bad timestamp")
    )
    for name in PRICE_MEASURES:
        reason = reason.when((raw_values[name] != "") & isnull(name), f"bad {name}")
    return reason


def get_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation. A rejected file appears once, as its header row."""
    return lines.filter("reason IS NOT NULL AND (line_no = 0 OR missing_columns = '')")


def imported_prices(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by series and day, keeping the last one from the latest file."""
    key_cols = ["series", "close_date"]
    order_cols = ["file_id", "line_no"]
    valid_lines = lines.filter("line_no > 0 AND reason IS NULL").select(
        *key_cols, *order_cols, *PRICE_MEASURES
    )
    return get_latest_per_group(valid_lines, key_cols, order_cols).drop(*order_cols)


def summarise_file_conformance(lines: DataFrame) -> DataFrame:
    """Summarise conformance to the declared price schema, with one row per file."""
    file_counts = lines.groupBy("file_id", "missing_columns", "extra_columns").agg(
        expr("count_if(line_no > 0) AS line_count"), expr("count(reason) AS unfit")
    )
    return file_counts.selectExpr(
        "* EXCEPT (unfit)",
        "IF(missing_columns = '', unfit, NULL) AS bad_lines",
        "unfit = 0 AS conforms",
    )
