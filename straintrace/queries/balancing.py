"""Queries for class imbalance metrics, stratified splitting and resampling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from straintrace.execution import checkpointed
from straintrace.operators import balancing, diversity, neighbours, sampling
from straintrace.operators.profiling import with_shares
from straintrace.plans.features import label_counts
from straintrace.plans.reporting import write_balance
from straintrace.queries import inputs
from straintrace.rules import TARGETS


def class_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class proportions per cleaned cohort, to show label shift in the test cohort."""
    counts = label_counts(
        inputs.cleaning(spark, data_dir).clean, TARGETS, by=["cohort"]
    )
    return with_shares(counts, ["cohort", "target_name"], "class_label")


def balance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-target imbalance metrics for unfiltered, filtered and balanced data."""
    counts = checkpointed(inputs.cohorts(spark, data_dir).class_counts())
    selected = counts.filter(col("stage") == "selected")
    majority_counts = selected.groupBy("target_name").agg(F.max("n").alias("n"))
    balanced = (
        selected.drop("n")
        .join(majority_counts, "target_name")
        .withColumn("stage", lit("after"))
    )
    group_cols = ["target_name", "stage"]
    metrics = checkpointed(
        diversity.balance_metrics(counts.unionByName(balanced), group_cols)
    )
    with inputs.publish_output(spark, "balance") as folder:
        write_balance(metrics, f"{folder}/balance", group_cols)
    return metrics


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training sample weights per target that give every class the same total weight."""
    metadata = inputs.load_training_metadata(spark, data_dir)

    def compute_weights(target: str) -> DataFrame:
        weighted = sampling.class_weights(
            metadata, target, sampling.class_sizes(metadata, target)
        )
        return weighted.select(
            lit(target).alias("target_name"),
            "accession",
            col(target).alias("class_label"),
            "class_size",
            "class_share",
            "weight",
        )

    return reduce(DataFrame.unionByName, map(compute_weights, TARGETS))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training samples to 30, 25 and 20 percent hold-out sets, stratified by region."""
    return sampling.stratified_split(
        _load_region_labels(spark, data_dir), "accession", "region"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training samples to five shuffled folds, stratified by region."""
    return sampling.stratified_folds(
        _load_region_labels(spark, data_dir), "accession", "region"
    )


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly oversample each region to the majority class size, keeping all original samples."""
    resampled = sampling.oversample(
        _load_region_labels(spark, data_dir), "accession", "region"
    )
    return resampled.select("region", "draw_no", "accession", "is_copy")


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly undersample each region's training samples to the smallest class size."""
    resampled = sampling.undersample(
        _load_region_labels(spark, data_dir), "accession", "region"
    )
    return resampled.select("region", "draw_no", "accession", "class_size")


def choose_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feasible balancing strategies per target and which gives the best balance."""
    counts = label_counts(inputs.load_training_metadata(spark, data_dir), TARGETS)
    return balancing.compare_strategies(counts, ["target_name"])


def class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-region neighbours of every sample in a minority region."""
    minority = neighbours.minority_samples(
        _load_region_vectors(spark, data_dir), "region"
    )
    return neighbours.nearest_in_class(minority, "region")


def approx_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate same-region neighbours, for classes too large for an exact search."""
    minority = neighbours.minority_samples(
        _load_region_vectors(spark, data_dir), "region"
    )
    return neighbours.approx_nearest_in_class(minority, "region")


def isolated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each training sample's distance from its own region to flag possible mislabelling."""
    return neighbours.isolation(_load_region_vectors(spark, data_dir), "region")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SMOTE samples to bring regions with six or more samples to the majority size."""
    cohorts, space = inputs.load_selected_features(spark, data_dir)
    samples = cohorts.examples(space, "region").withColumnRenamed("label", "region")
    return space.centred(balancing.smote(samples, "region"))


def _load_region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_training_metadata(spark, data_dir).select("accession", "region")


def _load_region_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_region_examples(spark, data_dir).withColumnRenamed(
        "label", "region"
    )
