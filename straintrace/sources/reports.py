"""Read and write human-readable, spreadsheet-compatible CSV and TSV reports."""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    floor,
    format_string,
    lit,
    replace,
    transform,
    when,
)

from straintrace.execution import map_concurrently, get_task_count
from straintrace.sources import files

ROWS_PER_FILE = 100_000


def escape_folder_name(value: str) -> str:
    """Percent-encode a value for use as a directory name, preventing path traversal."""
    return quote(value, safe="").replace(".", "%2E")


def to_csv_line(fields: Column) -> Column:
    """Format a string array as a CSV record, quoted like `write_csv`. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = format_string('"%s"', replace(field, lit('"'), lit('""')))
        return when(field.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def write_csv(
    df: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    sep: str = ",",
    header: bool = True,
) -> None:
    """Write `df` as CSV to a new `path`, partitioned by the `folders` columns.

    Whitespace is preserved, and quotes are escaped by doubling, as spreadsheets expect.
    """
    df.write.partitionBy(*folders).csv(
        path,
        sep=sep,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def partition_by_rank(
    df: DataFrame, partition_col: str, rank_col: str = "top_rank"
) -> DataFrame:
    """Range-partition and sort rankings for a partitioned write, in buckets of `ROWS_PER_FILE` ranks.

    Unlike `orderBy`, this preserves parallelism; writing many small directories from one task is slow.
    """
    rank_bucket = floor(col(rank_col) / ROWS_PER_FILE)
    repartitioned = df.repartitionByRange(
        get_task_count(df.sparkSession), partition_col, rank_bucket
    )
    return repartitioned.sortWithinPartitions(partition_col, rank_col)


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file or directory in `write_csv` format, with a header and all columns as strings."""
    return spark.read.csv(
        files.require_path(spark, location), header=True, escape='"', multiLine=True
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each report as CSV with a header to `<output_dir>/<name>`."""
    map_concurrently(
        spark, lambda name: write_csv(reports[name], f"{output_dir}/{name}"), reports
    )
