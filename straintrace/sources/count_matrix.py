"""Parse wide tab-separated count matrices without creating a Spark column per sample or k-mer."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from straintrace.execution import checkpointed
from straintrace.functions.text import lowercase
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import with_row_number
from straintrace.rules import ACCESSION_PREFIX
from straintrace.sources.lines import get_data_lines, get_header_lines

STRIP_FIELDS = 128

_COUNT = "[0-9]{1,9}"


@dataclass(frozen=True)
class MatrixFiles:
    """Count matrices parsed from a DataFrame of numbered lines.

    A header has one ignored field followed by column labels. Each data line has a row label and
    one count per column; lines with a different field count are rejected. A file is treated as
    having samples in rows if any accepted row label starts with `sample_prefix` (case-insensitive).
    Set `samples_in_rows` to override this detection for all files. Labels are preserved verbatim.
    """

    lines: DataFrame
    sample_prefix: str = ACCESSION_PREFIX
    samples_in_rows: bool | None = None

    def written_cells(self) -> DataFrame:
        """Return `file_name, cohort, sample_id, kmer, n` per positive count, keeping duplicates.

        Lines are split map-side into chunks of `STRIP_FIELDS` fields, and all-zero chunks are
        dropped. Each chunk is then joined to its column labels, which distributes a wide file
        across many tasks and shuffles each row label once per chunk instead of once per count.
        """
        chunk_array = regexp_extract_all(
            "text", lit(rf"(?:\t[^\t]*+){{1,{STRIP_FIELDS}}}"), 0
        )
        data_chunks = (
            self._data.select(
                "file_name", "width", _row_label().alias("row_label"), "text"
            )
            .select("*", posexplode(chunk_array).alias("strip_no", "strip"))
            .filter(col("strip").rlike("[1-9]"))
            .drop("text")
        )
        chunk_starts = sequence(
            lit(1), greatest("n_columns", lit(1)), lit(STRIP_FIELDS)
        )
        chunk_labels = transform(
            chunk_starts, lambda start: F.slice("labels", start, STRIP_FIELDS)
        )
        header_chunks = self._layouts.select(
            "file_name",
            "cohort",
            "samples_in_rows",
            col("n_columns").alias("width"),
            posexplode(chunk_labels).alias("strip_no", "column_labels"),
        )
        samples_in_rows = col("samples_in_rows")
        row_label = col("row_label")
        column_label = get("column_labels", col("field_no") - 1)
        count = when(
            col("field").rlike(rf"\A{_COUNT}\z"), col("field").try_cast("long")
        )
        return (
            lookup_join(data_chunks, header_chunks, ["file_name", "width", "strip_no"])
            .select("*", posexplode(split("strip", "\t")).alias("field_no", "field"))
            .filter((col("field_no") > 0) & (col("field") != "0"))
            .select(
                "file_name",
                "cohort",
                when(samples_in_rows, row_label)
                .otherwise(column_label)
                .alias("sample_id"),
                when(samples_in_rows, column_label).otherwise(row_label).alias("kmer"),
                count.alias("n"),
            )
            .filter(col("n") > 0)
        )

    def identified_cells(self, catalogue: DataFrame) -> DataFrame:
        """Return `written_cells` with the lowest `kmer_id` of an exact catalogue match, or null."""
        kmer_ids = checkpointed(
            catalogue.groupBy("kmer").agg(F.min("kmer_id").alias("kmer_id"))
        )
        return lookup_join(self.written_cells(), kmer_ids, ["kmer"], "left")

    def cells(self) -> DataFrame:
        """Sum `written_cells` into one row per file, sample and k-mer."""
        return (
            self.written_cells()
            .groupBy("file_name", "cohort", "sample_id", "kmer")
            .agg(F.sum("n").alias("n"))
        )

    def samples(self) -> DataFrame:
        """Return `file_name, cohort, place, sample_id` per listed sample, even if all-zero."""
        return self._axis(col("samples_in_rows"), "sample_id")

    def kmers(self) -> DataFrame:
        """Return `file_name, cohort, place, kmer` per listed k-mer, even if all-zero."""
        return self._axis(~col("samples_in_rows"), "kmer")

    def numbered_samples(self) -> DataFrame:
        """Return `samples` with a 1-based `sample_no` within each file."""
        numbered_df = with_row_number(
            checkpointed(self.samples()), ["file_name"], ["place"], "sample_no"
        )
        return numbered_df.select(
            "file_name", col("sample_no").cast("int"), "cohort", "sample_id"
        )

    def rejected(self) -> DataFrame:
        """Return `file_name, line_no, reason, text` for each rejected line."""
        reason = when(col("n_columns").isNull(), "no header line").when(
            ~_matches_header_width(), "another number of fields than the header"
        )
        return self._judged.select(
            "file_name", "line_no", reason.alias("reason"), "text"
        ).filter(col("reason").isNotNull())

    def summary(self) -> DataFrame:
        """Return each file's orientation, shape, and totals of rejected lines and invalid counts."""
        invalid_count_pattern = lit(rf"\t(?!{_COUNT}(?:\t|\z))")
        stats_by_width = self._data.groupBy("file_name", "width").agg(
            bool_or("names_sample").alias("names_sample"),
            F.count("*").alias("n_lines"),
            F.sum(regexp_count("text", invalid_count_pattern)).alias("n_bad"),
        )

        def sum_if(column_name: str, condition: Column) -> Column:
            return F.sum(when(condition, col(column_name)).otherwise(0))

        samples_in_rows = self._orientation()
        n_rows = sum_if("n_lines", _matches_header_width())
        n_columns = col("n_columns").cast("long")
        return (
            self._headers.join(stats_by_width, "file_name", "left")
            .groupBy("file_name", "cohort", "n_columns")
            .agg(
                samples_in_rows.alias("samples_in_rows"),
                when(samples_in_rows, n_rows).otherwise(n_columns).alias("n_samples"),
                when(samples_in_rows, n_columns).otherwise(n_rows).alias("n_kmers"),
                sum_if("n_lines", ~_matches_header_width()).alias("n_rejected_lines"),
                sum_if("n_bad", _matches_header_width()).alias("n_bad_counts"),
            )
            .drop("n_columns")
        )

    @cached_property
    def _headers(self) -> DataFrame:
        fields = split("text", "\t")
        return get_header_lines(self.lines).select(
            "file_name",
            "cohort",
            F.slice(fields, 2, size(fields)).alias("labels"),
            (size(fields) - 1).alias("n_columns"),
        )

    @cached_property
    def _data(self) -> DataFrame:
        n_tabs = octet_length("text") - octet_length(replace("text", lit("\t")))
        line_prefix = lowercase(substring("text", 1, len(self.sample_prefix)))
        return get_data_lines(self.lines).select(
            "file_name",
            "line_no",
            "text",
            n_tabs.alias("width"),
            (line_prefix == self.sample_prefix.lower()).alias("names_sample"),
        )

    @cached_property
    def _layouts(self) -> DataFrame:
        """Each file's header and orientation."""
        headers = checkpointed(self._headers)
        stats_by_width = self._data.groupBy("file_name", "width").agg(
            bool_or("names_sample").alias("names_sample")
        )
        orientations = (
            headers.join(stats_by_width, "file_name", "left")
            .groupBy("file_name")
            .agg(self._orientation().alias("samples_in_rows"))
        )
        return checkpointed(headers.join(orientations, "file_name"))

    @cached_property
    def _judged(self) -> DataFrame:
        """Data lines joined to their file's layout, without the potentially large labels array."""
        return lookup_join(
            self._data, self._layouts.drop("labels"), ["file_name"], "left"
        )

    def _orientation(self) -> Column:
        if self.samples_in_rows is not None:
            return lit(self.samples_in_rows)
        return count_if(_matches_header_width() & col("names_sample")) > 0

    def _axis(self, is_row_axis: Column, name: str) -> DataFrame:
        row_labels = self._judged.filter(is_row_axis & _matches_header_width()).select(
            "file_name",
            "cohort",
            col("line_no").alias("place"),
            _row_label().alias(name),
        )
        column_labels = self._layouts.filter(~is_row_axis).select(
            "file_name", "cohort", posexplode("labels").alias("place", name)
        )
        return row_labels.unionByName(column_labels)


def _row_label() -> Column:
    return substring_index("text", "\t", 1)


def _matches_header_width() -> Column:
    return col("width") == col("n_columns")
