"""Read and write metadata CSV files, whose column order may vary between files."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from straintrace.execution import checkpointed
from straintrace.functions.text import null_if_any
from straintrace.operators.ranking import with_row_number
from straintrace.rules import MISSING_MARKERS
from straintrace.sources import files
from straintrace.sources.lines import get_data_lines, get_header_lines, read_lines
from straintrace.sources.reports import escape_folder_name, write_csv

logger = logging.getLogger(__name__)

# Maps table column names to CSV header names.
HEADER_NAMES = {
    "accession": "Accession",
    "country": "Country",
    "region": "Region",
    "sample_year": "Year",
    "stx": "Stx",
    "pt": "PT",
}

# A quote is special only at the start of a field. Spark's CSV reader assumes one column order
# for all files and accepts unclosed quotes, so fields are parsed with a regex instead.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD_AND_COMMA = rf'\G({_QUOTED}[^,]*+|(?!")[^,]*+),'


class MetadataFiles(NamedTuple):
    """Parsed metadata: typed `rows`, and `rejected` lines with their rejection reason.

    `columns` lists each `cohort, field_name` in the headers of accepted files. `extra_values` holds
    `file_name, line_no, field_name, field_value` for the columns not included in `rows`.
    """

    rows: DataFrame
    rejected: DataFrame
    columns: DataFrame
    extra_values: DataFrame

    def extra_columns(self) -> DataFrame:
        """Return the `columns` that are not part of the standard schema."""
        return self.columns.filter(~col("field_name").isin(*HEADER_NAMES.values()))

    def in_delivery_order(self) -> DataFrame:
        """Return `rows` with file name and line number as a `row_no` struct that sorts in input order."""
        with_sort_key = self.rows.select(
            struct("file_name", "line_no").alias("row_no"), "*"
        )
        return with_sort_key.drop("file_name", "line_no")


def parse_metadata(lines: DataFrame) -> MetadataFiles:
    """Parse numbered lines into one row per accepted line, converting missing markers to null.

    Rejects all lines of a file without an Accession column, lines with an unclosed quote and
    lines with more fields than their header. Short lines are padded with nulls.
    """
    headers = _headers(lines)
    data_lines = get_data_lines(lines).withColumn("fields", _split_fields(col("text")))
    block_headers = (
        data_lines.select("file_name", "block").distinct().join(headers, "file_name")
    )
    reason = (
        when(col("width").isNull(), "no header line")
        .when(col("refusal").isNotNull(), col("refusal"))
        .when(_has_unclosed_quote(), "unclosed quote")
        .when(size("fields") > col("width"), "more fields than the header")
    )
    extras = transform(
        array_except("titles", lit([*HEADER_NAMES.values(), ""])),
        lambda header_name: struct(
            header_name.alias("field_name"),
            _unquote(get("fields", _header_index(header_name))).alias("field_value"),
        ),
    )
    parsed = checkpointed(
        data_lines.join(
            block_headers.drop("cohort", "text").hint("merge"),
            ["file_name", "block"],
            "left",
        )
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            "cohort",
            "reason",
            when(col("reason").isNotNull(), col("text")).alias("text"),
            *(
                _unquote(get("fields", col(f"{name}_at"))).alias(name)
                for name in HEADER_NAMES
            ),
            extras.alias("extras"),
        )
    )
    accepted = parsed.filter(col("reason").isNull())
    year = regexp_extract("sample_year", r"\A *([0-9]{1,9}) *\z", 1).try_cast("int")
    rows = (
        accepted.drop("reason", "text", "extras")
        .withColumns(
            {name: null_if_any(col(name), MISSING_MARKERS) for name in HEADER_NAMES}
        )
        .withColumn("sample_year", year)
    )
    header_status = headers.select(
        "file_name", lit(1).alias("line_no"), col("refusal").alias("reason"), "text"
    )
    line_status = parsed.select(*header_status.columns).unionByName(header_status)
    columns = headers.filter(col("refusal").isNull()).select(
        "cohort", explode(array_remove("titles", "")).alias("field_name")
    )
    extra_values = accepted.select("file_name", "line_no", inline("extras"))
    return MetadataFiles(
        rows,
        line_status.filter(col("reason").isNotNull()),
        columns.distinct(),
        extra_values.withColumn(
            "field_value", null_if_any(col("field_value"), MISSING_MARKERS)
        ),
    )


def read_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Read raw metadata with a `row_no` column from a `.parquet` table or from CSV files."""
    if files.is_parquet(location):
        return spark.read.parquet(files.require_path(spark, location))
    parsed = parse_metadata(read_lines(spark, location))
    if n_rejected := parsed.rejected.count():
        logger.warning("left out %d unreadable lines of %s", n_rejected, location)
    numbered = with_row_number(parsed.rows, [], ["file_name", "line_no"], "row_no")
    return numbered.select("row_no", "cohort", *HEADER_NAMES)


def write_metadata(metadata: DataFrame, path: str) -> None:
    """Write CSV that `parse_metadata` can read: partitioned by cohort, with a header, Accession first."""
    output_cols = (
        col(name).alias(header_name) for name, header_name in HEADER_NAMES.items()
    )
    write_csv(metadata.select("cohort", *output_cols), path, folders=["cohort"])


def write_wide_metadata(
    spark: SparkSession,
    table_path: str,
    extra_columns: Mapping[str, Sequence[str]],
    path: str,
) -> None:
    """Export a Parquet table like `write_metadata`, flattening each cohort's `extras` map into columns."""
    # Header names may differ only by case, and writing those requires a case-sensitive session.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", True)
    for cohort, extra_names in extra_columns.items():
        cohort_df = session.read.parquet(table_path).filter(col("cohort") == cohort)
        wide_df = cohort_df.select(
            *HEADER_NAMES, *(col("extras")[name] for name in extra_names)
        )
        write_csv(
            wide_df.toDF(*HEADER_NAMES.values(), *extra_names),
            f"{path}/cohort={escape_folder_name(cohort)}",
        )


def _headers(lines: DataFrame) -> DataFrame:
    """Parse each header into `titles`, `width`, standard column indexes and any error (`refusal`)."""
    rejection_reason = when(_has_unclosed_quote(), "unclosed quote in the header").when(
        col("accession_at") < 0, "no Accession column"
    )
    return (
        get_header_lines(lines)
        .withColumn("text", regexp_replace("text", "\\A\ufeff", ""))
        .withColumn("fields", _split_fields(col("text")))
        .withColumn("titles", transform("fields", _unquote))
        .withColumns(
            {
                f"{name}_at": _header_index(lit(header_name))
                for name, header_name in HEADER_NAMES.items()
            }
        )
        .withColumns({"width": size("fields"), "refusal": rejection_reason})
        .drop("fields")
    )


def _header_index(header_name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `header_name`, or -1 if absent."""
    return (array_position("titles", header_name) - 1).cast("int")


def _split_fields(text: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first unclosed quote."""
    return regexp_extract_all(concat(text, lit(",")), lit(_FIELD_AND_COMMA), 1)


def _has_unclosed_quote() -> Column:
    return array_join("fields", ",") != col("text")


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, rf"\A{_QUOTED}", 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, rf"\A{_QUOTED}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
