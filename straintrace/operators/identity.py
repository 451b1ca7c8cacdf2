"""Match metadata records to sequenced samples by sample id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    when,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed
from straintrace.functions.text import sample_key
from straintrace.operators.ranking import first_per_group, top_per_group
from straintrace.rules import TARGETS

SAMPLE_KEY = ["cohort", "sample_id"]

_STATUSES = ("shared", "metadata_only", "matrix_only")


def id_overlap(
    metadata: DataFrame, samples: DataFrame, n_examples: int = 5
) -> DataFrame:
    """Count the shared, metadata-only and matrix-only ids in each cohort.

    Ids are compared without normalisation. Each status lists its lowest `n_examples` ids.
    """
    metadata_ids = metadata.select(
        "cohort", col("accession").alias("sample_id"), lit(True).alias("described")
    )
    matrix_ids = samples.select(*SAMPLE_KEY, lit(False).alias("described"))
    status = (
        when(bool_and("described"), "metadata_only")
        .when(bool_or("described"), "shared")
        .otherwise("matrix_only")
    )
    ids = checkpointed(
        metadata_ids.unionByName(matrix_ids)
        .groupBy(*SAMPLE_KEY)
        .agg(status.alias("status"))
    )
    count_exprs = (
        count(when(col("status") == name, col("sample_id"))).alias(name)
        for name in _STATUSES
    )
    counts = (
        ids.groupBy("cohort")
        .agg(*count_exprs)
        .unpivot("cohort", _STATUSES, "status", "n_ids")
    )
    group_cols = ["cohort", "status"]
    examples = (
        top_per_group(
            ids.dropna(subset="sample_id"),
            group_cols,
            ["sample_id"],
            n_examples,
            "place",
        )
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("sample_id")).alias("examples"))
    )
    return counts.join(examples, group_cols, "left").withColumn(
        "examples", coalesce("examples", array())
    )


def sample_labels(metadata: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Deduplicate by cohort and normalised accession, keeping the first row's `targets`.

    `n_rows` is the sample's row count before deduplication.
    """
    labels = metadata.filter(col("accession").isNotNull()).select(
        "cohort", sample_key("accession").alias("sample_id"), "row_no", *targets
    )
    return first_per_group(labels, SAMPLE_KEY, "row_no")


def align_samples(metadata: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the samples found in both tables with their labels, ignoring id case and padding."""
    row_counts = (
        counts.groupBy(*SAMPLE_KEY)
        .count()
        .groupBy("cohort", sample_key("sample_id").alias("sample_id"))
        .agg(F.sum("count").alias("n_count_rows"))
    )
    labels = sample_labels(metadata, ("country", "region"))
    matched = checkpointed(
        labels.withColumnRenamed("n_rows", "n_metadata_rows").join(
            row_counts, SAMPLE_KEY
        )
    )
    if matched.isEmpty():
        raise InputError("the metadata and the counts share no sample")
    return matched
