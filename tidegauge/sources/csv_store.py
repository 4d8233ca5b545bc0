"""CSV-backed table store for local runs, spreadsheets and chart pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import desc, monotonically_increasing_id, row_number
from pyspark.sql.types import StructType

from tidegauge.sources.files import count_glob_matches, is_file
from tidegauge.sources.schema import Table
from tidegauge.sources.store import Store

# Use RFC 4180 quoting and disable trimming so that any series name round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches everything Spark creates in a CSV output directory.
_EXPORTED_FILES_GLOB = "{part-*.csv,.*.crc,_SUCCESS,_temporary}"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header row.

    With a ``schema``, the read fails on any header or value that does not match it. Without one,
    the schema is inferred, which requires a second pass over the files.
    """
    # With the default nullValue, a quoted empty string would also be read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema, enforceSchema=False)


class CsvStore(Store):
    """Store each table as a CSV directory with headers, no index column and nulls as empty fields.

    Rows are sorted ascending by the table key within each file. For ``newest_first`` tables, each
    series is written to one file in descending date order. ``replace`` overwrites in place to keep
    the path stable for other tools, but fails if it contains anything besides a previous export.
    """

    def exists(self, table: Table) -> bool:
        return is_file(self.spark, f"{self.folder(table)}/_SUCCESS")

    def read(self, table: Table) -> DataFrame:
        return read_csv(self.spark, self.folder(table), table.schema)

    def read_numbered(self, table: Table) -> DataFrame:
        """Read the table and add ``line_no``, a 1-based row number per series in file order."""
        df = self.read(table).withColumn("line_no", monotonically_increasing_id())
        file_order_window = Window.partitionBy("series").orderBy("line_no")
        return df.withColumn(
            "line_no", row_number().over(file_order_window).cast("bigint")
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        path = self.folder(table)
        export_file_count = count_glob_matches(
            self.spark, f"{path}/{_EXPORTED_FILES_GLOB}"
        )
        if (
            is_file(self.spark, path)
            or count_glob_matches(self.spark, f"{path}/*") > export_file_count
        ):
            raise FileExistsError(
                f"{path} holds more than an earlier export; it is left alone."
            )
        _build_writer(table, df).csv(path, mode="overwrite")

    def append(self, table: Table, df: DataFrame) -> None:
        _build_writer(table, df).csv(self.folder(table), mode="append")


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    df, sort_cols = table.conform(df), table.key
    if table.newest_first:
        sort_cols = ("series", desc(table.date_column))
        if not table.pregrouped:
            df = df.repartition("series")
    return df.sortWithinPartitions(*sort_cols).write.options(**_CSV_OPTIONS)
