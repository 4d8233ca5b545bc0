"""Register stored tables as catalog views for SQL users and build their data dictionary."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources.schema import Table

log = logging.getLogger(__name__)


def is_transient(spark: SparkSession) -> bool:
    """Return whether the catalog is in-memory, so its entries are lost when the session ends."""
    return (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        and spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") == "builtin"
    )


def warn_if_transient(spark: SparkSession, database: str) -> None:
    """Log a warning if the views in ``database`` will not persist beyond the session."""
    if is_transient(spark):
        log.warning(
            "The names in %s end with this session, whose catalog is in memory.",
            database,
        )


def sync_table_view(
    spark: SparkSession,
    database: str,
    location: str,
    table: Table,
    snapshot: tuple[str, str] | None,
) -> None:
    """Create or replace the view ``<database>.<table>`` over the current rows, with its comments.

    ``snapshot`` is the Parquet path and SQL predicate that select those rows, or None if the table
    has no data files. If the database does not exist, it is created at ``location``.
    """
    if snapshot:
        query = f"SELECT {', '.join(table.columns)} FROM parquet.{_name(snapshot[0])} WHERE {snapshot[1]}"
    else:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.fields
        )
        query = f"SELECT {', '.join(null_exprs)} WHERE FALSE"
    column_defs = ", ".join(
        f"{f.name} COMMENT {_quote_sql_string(f.metadata['comment'])}"
        for f in table.fields
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_name(database)} LOCATION {_quote_sql_string(location)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_name(database)}.{_name(table.name)} ({column_defs})"
        f" COMMENT {_quote_sql_string(table.description)} AS {query}"
    )


def build_data_dictionary(
    spark: SparkSession, database: str, table_name: str
) -> DataFrame:
    """Return the type, description, row count and non-null count for each column of a view."""
    view = spark.table(f"{_name(database)}.{_name(table_name)}")
    column_stats_sql = ", ".join(
        f"""struct({_quote_sql_string(field.name)} AS column_name,
                   {_quote_sql_string(f"{database}.{table_name}")} AS table_name,
                   {_quote_sql_string(field.dataType.simpleString())} AS data_type,
                   {_quote_sql_string(field.metadata.get("comment", ""))} AS description,
                   count(*) AS row_count,
                   count({_name(field.name)}) AS non_null)""" for field in view.schema
    )
    return view.selectExpr(f"array({column_stats_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


def _name(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
