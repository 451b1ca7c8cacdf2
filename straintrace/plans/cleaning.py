"""Cleaning job: transform raw metadata into one labelled row per sequenced sample."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_json,
    when,
)

from straintrace import rules
from straintrace.execution import checkpointed, collect_bounded, run_concurrently
from straintrace.operators import cleaning, profiling
from straintrace.operators.counts import filter_cohort
from straintrace.operators.identity import id_overlap
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import top_per_group
from straintrace.sources.delivery import Delivery
from straintrace.sources.metadata_csv import (
    MetadataFiles,
    write_metadata,
    write_wide_metadata,
)
from straintrace.sources.reports import write_reports
from straintrace.sources.store import VersionedFolder, save_table

STAGES = ("normalized", "stx", "pt", "repeats", "rare_classes", "matrix")
MAX_COLUMNS = 20_000


def standardize(metadata: DataFrame) -> DataFrame:
    """Clear missing-value markers, normalize text fields and standardize location names."""
    return cleaning.recode_values(
        cleaning.normalize_text(cleaning.nullify_missing_markers(metadata))
    )


@dataclass(frozen=True)
class Cleaning:
    """Pipeline that transforms `raw` metadata into `clean` rows for the `sequenced` samples.

    Stage order matters. Rows without a typing result are dropped before deduplication so that a
    later valid record is kept. Rare classes are identified before filtering to sequenced samples.
    """

    raw: DataFrame
    sequenced: DataFrame

    @cached_property
    def described(self) -> DataFrame:
        """The first valid record per sample, with its dropped duplicates counted in `n_removed`."""
        return checkpointed(
            cleaning.deduplicate_keep_first(
                cleaning.drop_sentinels(standardize(self.raw))
            )
        )

    @cached_property
    def merged(self) -> DataFrame:
        """`described` with rare countries and regions merged into catch-all classes."""
        return cleaning.merge_rare_classes(self.described.drop("n_removed"))

    @cached_property
    def clean(self) -> DataFrame:
        """`merged` filtered to the sequenced samples."""
        return checkpointed(cleaning.filter_sequenced(self.merged, self.sequenced))

    def audit(self) -> DataFrame:
        """Count remaining rows, dropped rows and remaining classes per cohort and stage."""
        group_cols = ["cohort", "country", "region"]
        last_passed = (
            when(cleaning.is_sentinel("stx"), 1)
            .when(cleaning.is_sentinel("pt"), 2)
            .otherwise(3)
        )
        # Count the first three stages in one scan. Placeholder rows for the later stages ensure
        # they are reported even when their count is 0.
        early_stages = (
            standardize(self.raw)
            .groupBy(*group_cols, last_passed.alias("last_passed"))
            .count()
            .withColumn("stage_no", explode(sequence(lit(1), lit(len(STAGES)))))
            .withColumn(
                "count", when(col("stage_no") <= col("last_passed"), col("count"))
            )
            .drop("last_passed")
        )
        late_stages = (
            df.select(
                *group_cols, lit(1).alias("count"), lit(stage_no).alias("stage_no")
            )
            for stage_no, df in enumerate(
                (self.described, self.merged, self.clean), start=4
            )
        )
        is_retained = col("count").isNotNull()
        stage_counts = (
            reduce(DataFrame.unionByName, late_stages, early_stages)
            .groupBy("cohort", "stage_no")
            .agg(
                coalesce(F.sum("count"), lit(0)).alias("n_rows"),
                count_distinct(when(is_retained, col("country"))).alias("n_countries"),
                count_distinct(when(is_retained, col("region"))).alias("n_regions"),
            )
        )
        previous_count = lag("n_rows").over(
            Window.partitionBy("cohort").orderBy("stage_no")
        )
        return stage_counts.select(
            "cohort",
            "stage_no",
            element_at(lit(list(STAGES)), col("stage_no")).alias("stage"),
            "n_rows",
            coalesce(previous_count - col("n_rows"), lit(0)).alias("n_dropped"),
            "n_countries",
            "n_regions",
        )

    def conflicts(self) -> DataFrame:
        """Return training cohort countries that map to multiple regions.

        Checks both before and after merging rare classes, since the merge can hide real conflicts.
        """
        return _union_stages(
            before_merge=profiling.region_conflicts(
                filter_cohort(self.described, rules.TRAIN)
            ),
            after_merge=profiling.region_conflicts(
                filter_cohort(self.merged, rules.TRAIN)
            ),
        )

    def unseen_classes(self) -> DataFrame:
        """Return test cohort countries and regions that are missing from the training cohort."""
        return profiling.unseen_classes(self.merged, rules.TARGETS)

    def profile(self) -> DataFrame:
        """Count missing and distinct values per field and cohort, before and after cleaning."""
        fields = ["accession", *rules.DESCRIPTION_FIELDS]
        return _union_stages(
            raw=profiling.column_profile(self.raw, fields, ["cohort"]),
            clean=profiling.column_profile(self.clean, fields, ["cohort"]),
        )

    def first_accessions(self, n: int = 5) -> DataFrame:
        """Return the first `n` clean accessions per cohort, for spot-checking the ID format."""
        first_rows = top_per_group(self.clean, ["cohort"], ["row_no"], n, "place")
        return first_rows.select("cohort", "place", "accession")

    def write(self, folder: str, **extra_reports: DataFrame) -> None:
        """Write the clean rows as a Parquet `table` and per-cohort `csv`, along with `reports`."""
        spark = self.raw.sparkSession
        reports = {
            "audit": self.audit(),
            "region_conflicts": self.conflicts().withColumn(
                "regions", to_json("regions")
            ),
            "unseen_classes": self.unseen_classes(),
            **extra_reports,
        }
        run_concurrently(
            spark,
            lambda: self.clean.write.parquet(f"{folder}/table"),
            lambda: write_metadata(self.clean, f"{folder}/csv"),
            lambda: write_reports(spark, reports, f"{folder}/reports"),
        )


def clean_tables(metadata: DataFrame, counts: DataFrame, output_dir: str) -> DataFrame:
    """Clean loaded metadata, and publish it with its reports."""
    pipeline = Cleaning(metadata, counts)
    with VersionedFolder(metadata.sparkSession, output_dir).publish() as folder:
        pipeline.write(folder)
    return pipeline.clean


def clean_delivery(
    source: Delivery, output_dir: str, keep_extra: bool = False
) -> DataFrame:
    """Clean the source metadata files, and publish the result with reports and rejected lines.

    With `keep_extra`, also add an `extras` map column and publish the rows with all their columns
    to the `all_columns` subfolder.
    """
    with VersionedFolder(source.spark, output_dir).publish() as folder:
        clean_df = write_clean_delivery(source, folder)
        if keep_extra:
            clean_df = _write_all_columns(
                clean_df, source.metadata, f"{folder}/all_columns"
            )
    return clean_df.drop("row_no")


def build_cleaning_pipeline(source: Delivery) -> Cleaning:
    """Build a pipeline that cleans the source's metadata and keeps the samples in its matrices."""
    metadata_files, sequenced = run_concurrently(
        source.spark,
        lambda: source.metadata,
        lambda: checkpointed(
            source.matrices.samples().select("cohort", "sample_id").distinct()
        ),
    )
    return Cleaning(metadata_files.in_delivery_order(), sequenced)


def melt_extra_fields(clean_df: DataFrame, metadata_files: MetadataFiles) -> DataFrame:
    """Return each clean row once per extra column in its cohort, with `field_name, field_value`.

    Values come from the row's source line and are normalized, so missing ones become empty strings.
    """
    extra_values = metadata_files.extra_values.select(
        struct("file_name", "line_no").alias("row_no"), "field_name", "field_value"
    )
    expanded = lookup_join(
        clean_df, checkpointed(metadata_files.extra_columns()), ["cohort"]
    )
    joined = expanded.join(extra_values, ["row_no", "field_name"], "left")
    return cleaning.normalize_text(joined, ["field_value"])


def write_clean_delivery(source: Delivery, folder: str) -> DataFrame:
    """Clean the source metadata and write its standard columns and reports to `folder`."""
    pipeline = build_cleaning_pipeline(source)
    metadata_files = source.metadata
    overlap = id_overlap(pipeline.described, pipeline.sequenced)
    pipeline.write(
        folder,
        rejected_lines=metadata_files.rejected,
        column_profile=pipeline.profile(),
        id_overlap=overlap.withColumn("examples", to_json("examples")),
        first_accessions=pipeline.first_accessions(),
    )
    return pipeline.clean


def _write_all_columns(
    clean_df: DataFrame, metadata_files: MetadataFiles, folder: str
) -> DataFrame:
    spark = clean_df.sparkSession
    fields = checkpointed(melt_extra_fields(clean_df, metadata_files))
    entries = collect_list(struct("field_name", "field_value"))
    extras = fields.groupBy("row_no").agg(map_from_entries(entries).alias("extras"))
    table = save_table(clean_df.join(extras, "row_no", "left"), f"{folder}/table")

    columns_by_cohort = {cohort: [] for cohort in (rules.TRAIN, rules.TEST)}
    for cohort, name in sorted(
        collect_bounded(metadata_files.extra_columns(), MAX_COLUMNS, "columns")
    ):
        columns_by_cohort.setdefault(cohort, []).append(name)
    write_wide_metadata(spark, f"{folder}/table", columns_by_cohort, f"{folder}/csv")

    missing_counts = fields.groupBy("cohort", "field_name").agg(
        count("*").alias("n_rows"),
        count_if(col("field_value") == "").alias("n_missing"),
    )
    write_reports(spark, {"missing_values": missing_counts}, folder)
    return table


def _union_stages(**stages: DataFrame) -> DataFrame:
    stage_dfs = (
        df.select(lit(name).alias("stage"), "*") for name, df in stages.items()
    )
    return reduce(DataFrame.unionByName, stage_dfs)
