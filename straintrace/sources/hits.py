"""Read and parse the twelve-field tabular output of a sequence aligner."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split, when

from straintrace.functions.text import strip_carriage_return
from straintrace.operators.ranking import with_row_number
from straintrace.sources.lines import read_lines

# Field names and types in file order, followed by the validation regex for each type.
HIT_FIELDS = {
    "query_id": "string",
    "subject_id": "string",
    "pct_identity": "double",
    "align_length": "bigint",
    "mismatches": "bigint",
    "gap_opens": "bigint",
    "query_start": "bigint",
    "query_end": "bigint",
    "hit_start": "bigint",
    "hit_end": "bigint",
    "evalue": "double",
    "bit_score": "double",
}
_PATTERNS = {
    "string": r"[^\t]+",
    "double": r"[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "bigint": r"[0-9]{1,18}",
}


def read_hit_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read aligner output as `line_no, line_text`, numbered across all files in file name order."""
    lines = read_lines(spark, location).withColumnRenamed("line_no", "place")
    return with_row_number(lines, [], ["file_name", "place"], "line_no").select(
        "line_no", "line_text"
    )


def parse_hits(lines: DataFrame) -> DataFrame:
    """Parse each valid `line_text` into typed columns, appended to the other columns of `lines`."""
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    fields = split(strip_carriage_return("line_text"), "\t")
    typed_cols = (
        get("fields", index).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(HIT_FIELDS.items())
    )
    return (
        lines.filter(_is_valid())
        .withColumn("fields", fields)
        .select(*passthrough_cols, *typed_cols)
    )


def get_invalid_hit_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_hits` rejects, with a `reason` column."""
    text = strip_carriage_return("line_text")
    reason = (
        when(text == "", "empty line")
        .when(text.startswith("#"), "comment")
        .when(size(split(text, "\t")) != len(HIT_FIELDS), "not twelve fields")
        .otherwise("unreadable field")
    )
    return lines.filter(~_is_valid()).withColumn("reason", reason)


def _is_valid() -> Column:
    line_pattern = r"\t".join(_PATTERNS[data_type] for data_type in HIT_FIELDS.values())
    return col("line_text").rlike(rf"\A{line_pattern}\r?\z")
