"""Read input text files as numbered lines: `file_name, cohort, line_no, line_text`.

Each file has its own header. Parsers that join data lines to it use the file name and line block
as the join key, which distributes a very large file across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from straintrace.execution import checkpointed
from straintrace.functions.text import strip_carriage_return
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import with_running_sums
from straintrace.sources import files

BLOCK_LINES = 1024


def read_lines(spark: SparkSession, location: str, cohort: str = "all") -> DataFrame:
    """Read the file, directory or glob at `location` as numbered lines.

    `file_name` is the cohort plus the path relative to `location`, so it does not depend on where
    the input is stored.

    Lines are numbered as each split is read, then offset by the line count of the file's preceding
    splits. Checkpointing keeps the initial numbering stable, and the lines never need sorting.
    """
    depth = files.get_root_depth(spark, files.require_path(spark, location))
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}", ""
    )
    raw_lines = checkpointed(
        spark.read.text(location, lineSep="\n").select(
            concat(lit(cohort), relative_path).alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line_text"),
        )
    )
    split_keys = ["file_name", "split_start"]
    splits = raw_lines.groupBy(split_keys).agg(
        count("*").alias("n"), F.max("read_no").alias("last")
    )
    split_ends = with_running_sums(
        checkpointed(splits), ["file_name"], ["split_start"], {"end": col("n")}
    )
    offsets = checkpointed(
        split_ends.select(*split_keys, (col("end") - col("last")).alias("shift"))
    )
    return lookup_join(raw_lines, offsets, split_keys).select(
        "file_name",
        lit(cohort).alias("cohort"),
        (col("read_no") + col("shift")).alias("line_no"),
        "line_text",
    )


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return `file_name, cohort, text` for the first line of each file."""
    return lines.filter(col("line_no") == 1).select(
        "file_name", "cohort", strip_carriage_return("line_text").alias("text")
    )


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return `file_name, cohort, line_no, block, text` for the non-empty lines after the header."""
    return lines.filter(
        (col("line_no") != 1) & ~col("line_text").isin("", "\r")
    ).select(
        "file_name",
        "cohort",
        "line_no",
        floor(col("line_no") / BLOCK_LINES).alias("block"),
        strip_carriage_return("line_text").alias("text"),
    )
