"""Train a separate k-mer model for each requested column of the input metadata."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from straintrace.errors import InputError
from straintrace.execution import (
    checkpointed,
    local_table,
    map_concurrently,
    run_concurrently,
    temporary_dir,
)
from straintrace.operators.counts import filter_cohort
from straintrace.operators.evaluation import model_scores
from straintrace.operators.sampling import class_sizes
from straintrace.plans import training
from straintrace.plans.cleaning import build_cleaning_pipeline, melt_extra_fields
from straintrace.plans.features import Cohorts
from straintrace.plans.loading import read_cohorts, write_counts
from straintrace.rules import TEST, TRAIN
from straintrace.sources.delivery import Delivery
from straintrace.sources.metadata_csv import HEADER_NAMES, MetadataFiles
from straintrace.sources.reports import escape_folder_name
from straintrace.sources.store import VersionedFolder

_SUMMARY_SCHEMA = (
    "target_name string, n_samples bigint, n_classes bigint, n_test bigint, holdout_pct int, "
    "strategy string, n_balanced bigint, balance_score double, valid_f1 double, test_f1 double"
)


def train_named_targets(
    source: Delivery,
    headers: Sequence[str],
    output_dir: str,
    model_dir: str,
    config: training.TrainingConfig,
) -> DataFrame:
    """Clean the input and train one model per header, named after the lowercased header.

    Samples with a null target are excluded from that target's model and scaler. Targets that are
    non-null for the same samples share a training matrix and its pruning. Returns one row per
    target with the dataset sizes, chosen split and balancing strategy, and macro F1 scores.
    """
    spark = source.spark
    _require_columns(source.metadata, headers)
    with temporary_dir(spark, "counts") as counts_dir:
        clean_df, _ = run_concurrently(
            spark,
            lambda: build_cleaning_pipeline(source).clean,
            lambda: write_counts(source.matrices, counts_dir),
        )
        titles = {f"target_{i}": header.lower() for i, header in enumerate(headers)}
        target_headers = dict(zip(titles, headers, strict=True))
        labelled_df = checkpointed(
            _with_targets(clean_df, source.metadata, target_headers)
        )

        def build_cohorts(targets: Sequence[str]) -> Cohorts:
            loaded = replace(
                read_cohorts(labelled_df, counts_dir, targets), titles=titles
            )
            cohorts = training.configure_cohorts(loaded, config)
            training.prepare_cohorts(cohorts)
            return cohorts

        cohort_groups = map_concurrently(
            spark, build_cohorts, _group_targets_by_samples(labelled_df, list(titles))
        )

        def train(target: str) -> tuple:
            [cohorts], name = (
                group for group in cohort_groups if target in group.targets
            ), titles[target]
            report_path, model_path = (
                f"{root}/{escape_folder_name(name)}" for root in (output_dir, model_dir)
            )
            with VersionedFolder(spark, report_path).publish() as folder:
                outcome = training.train_target(
                    cohorts, target, folder, model_path, config
                )
            return name, *_build_summary_row(cohorts, target, outcome)

        return local_table(
            spark, map_concurrently(spark, train, titles), _SUMMARY_SCHEMA
        )


def _require_columns(metadata: MetadataFiles, headers: Sequence[str]) -> None:
    if HEADER_NAMES["accession"] in headers or len(
        {name.lower() for name in headers}
    ) < len(headers):
        raise InputError(
            "targets must differ in more than case, and Accession cannot be one"
        )
    for cohort in (TRAIN, TEST):
        found = filter_cohort(metadata.columns, cohort).filter(
            col("field_name").isin(*headers)
        )
        if missing := set(headers) - {row.field_name for row in found.collect()}:
            raise InputError(
                f"the {cohort} metadata has no column {', '.join(sorted(missing))}"
            )


def _with_targets(
    clean_df: DataFrame, metadata: MetadataFiles, target_headers: Mapping[str, str]
) -> DataFrame:
    """Add a string column per target, holding the cleaned value of its source column."""
    header_to_column = {title: name for name, title in HEADER_NAMES.items()}
    labelled_df = clean_df
    for target, header in target_headers.items():
        if header in header_to_column:
            labelled_df = labelled_df.withColumn(
                target, col(header_to_column[header]).cast("string")
            )
        else:
            values = melt_extra_fields(clean_df, metadata).filter(
                col("field_name") == header
            )
            target_values = values.select("row_no", col("field_value").alias(target))
            labelled_df = labelled_df.join(target_values, "row_no", "left")
    return labelled_df


def _group_targets_by_samples(
    labelled_df: DataFrame, targets: Sequence[str]
) -> list[tuple[str, ...]]:
    """Group targets that are non-null in exactly the same rows and can therefore share a matrix."""
    pairs = list(product(targets, repeat=2))
    counts = labelled_df.agg(
        *(count_if(isnull(a) != isnull(b)) for a, b in pairs)
    ).first()
    null_mismatches = dict(zip(pairs, counts, strict=True))
    return sorted(
        {tuple(b for b in targets if not null_mismatches[a, b]) for a in targets}
    )


def _build_summary_row(
    cohorts: Cohorts, target: str, outcome: training.Outcome
) -> tuple:
    holdout_pct = outcome.split.scores.filter("chosen").first().holdout_pct
    chosen_strategy = outcome.split.strategies.filter(
        col("chosen") & (col("holdout_pct") == holdout_pct)
    )
    validation_scores = model_scores(outcome.validation, []).first()
    test_scores = model_scores(outcome.test, []).first()
    return (
        cohorts.matrix.n_samples,
        len(class_sizes(cohorts.matrix.samples, target)),
        test_scores.n,
        holdout_pct,
        *(chosen_strategy.select("strategy", "n_rows", "score").first() or (None,) * 3),
        validation_scores.macro_f1,
        test_scores.macro_f1,
    )
