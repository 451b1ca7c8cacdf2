"""Streaming versions of the batch jobs, built from the same operators.

No job sets a watermark: a sample may get new metadata or be resequenced years later, so late data
is never dropped. State grows with the sample count, so `create_job_session` keeps it in RocksDB
rather than on the heap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from straintrace.execution import checkpointed
from straintrace.functions.text import sample_key
from straintrace.models.bundle import ModelBundle
from straintrace.operators import cleaning, counts, evaluation
from straintrace.operators.identity import SAMPLE_KEY
from straintrace.operators.subtypes import filter_typed
from straintrace.plans.cleaning import standardize
from straintrace.sources.store import StoredTable
from straintrace.streaming.live_table import LiveTable

# Each state row is a bitmap of 2^10 ids, stored in words of 2^6 bits.
_RANGE_BITS, _WORD_BITS = 10, 6


def metadata_intake(metadata: DataFrame, state_dir: str) -> LiveTable:
    """Clean metadata and keep the earliest valid record per sample, regardless of arrival order."""
    valid = cleaning.drop_sentinels(standardize(metadata.dropna(subset="accession")))
    deduplicated = cleaning.deduplicate_keep_first(valid).drop("n_removed")
    return LiveTable.of_updates(deduplicated, ["cohort", "accession"], state_dir)


def counts_by_year(metadata: DataFrame, state_dir: str) -> LiveTable:
    """Count the samples with valid typing results per region and year."""
    typed_samples = filter_typed(cleaning.strip_columns(metadata))
    totals = typed_samples.groupBy("region", "sample_year").agg(count("*").alias("n"))
    return LiveTable.of_snapshots(totals, state_dir)


def sample_coverage(count_rows: DataFrame, state_dir: str) -> LiveTable:
    """Maintain each sample's exact distinct batch count, distinct k-mer count and total count.

    Observed ids are stored as one bitmap per id range to bound the size of each state row:
    the control strain appears in every batch, so its set of ids grows indefinitely.
    """

    def build_observation(kind: str, id_col: Column, n: Column) -> Column:
        return struct(lit(kind).alias("kind"), id_col.alias("seen"), n.alias("n"))

    observations = array(
        build_observation("batch", col("batch_id"), counts.non_negative_count()),
        build_observation("kmer", when(col("n") > 0, col("kmer_id")), lit(0)),
    )
    partial_aggregates = (
        count_rows.withColumn("sample_id", sample_key("sample_id"))
        .select(*SAMPLE_KEY, inline(observations))
        .dropna(subset="seen")
        .groupBy(*SAMPLE_KEY, "kind", shiftright("seen", _RANGE_BITS).alias("id_range"))
        .agg(
            _count_distinct_in_range(col("seen")).alias("n_seen"), F.sum("n").alias("n")
        )
    )

    def sum_distinct_counts(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("n_seen")).otherwise(0))

    def aggregate_by_sample(df: DataFrame) -> DataFrame:
        return df.groupBy(*SAMPLE_KEY).agg(
            sum_distinct_counts("batch").alias("n_batches"),
            sum_distinct_counts("kmer").alias("n_kmers"),
            F.sum("n").alias("total_n"),
        )

    return LiveTable.of_roll_up(
        partial_aggregates,
        SAMPLE_KEY,
        ["kind", "id_range"],
        aggregate_by_sample,
        state_dir,
    )


def model_scores(predictions: DataFrame, state_dir: str) -> LiveTable:
    """Maintain cumulative accuracy and F1 for each run and target."""
    model_keys = ["run_id", "target_name"]
    return LiveTable.of_roll_up(
        evaluation.label_tallies(predictions, model_keys),
        model_keys,
        ["class_label"],
        lambda label_counts: evaluation.scores_from_tallies(
            label_counts, model_keys
        ).drop("n_labels"),
        state_dir,
    )


def score_samples(
    count_rows: DataFrame, bundle: ModelBundle, state_dir: str
) -> LiveTable:
    """Maintain each sample's cumulative profile and `predicted_label`, rescoring as new counts arrive.

    The stored profiles serve as state, with one row per sample instead of one per matrix cell.
    Adding counts is not idempotent, so each commit records its batch id and replays are skipped.
    """
    table = StoredTable(count_rows.sparkSession, f"{state_dir}/table", SAMPLE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = table.folder.latest()
        if latest and latest.notes["batch_no"] >= batch_id:
            return
        if latest:
            stored_counts = counts.explode_profiles(
                table.rows_for(counts.sample_keys(batch_df)), *SAMPLE_KEY
            )
            batch_df = batch_df.unionByName(stored_counts, allowMissingColumns=True)
        profiles = checkpointed(counts.sample_profiles(batch_df))
        predictions = bundle.predict(profiles).select(*SAMPLE_KEY, "predicted_label")
        table.upsert(profiles.join(predictions, SAMPLE_KEY), batch_no=batch_id)

    return LiveTable(count_rows, "append", process_batch, table, state_dir)


def _count_distinct_in_range(ids: Column) -> Column:
    """Count the distinct `ids` within one id range, using a fixed-size bitmap aggregate."""
    n_words = 1 << (_RANGE_BITS - _WORD_BITS)
    word_index = shiftright(ids, _WORD_BITS).bitwiseAND(n_words - 1)
    bit_offset = ids.bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    words = (
        bit_or(when(word_index == i, bit_mask).otherwise(0)) for i in range(n_words)
    )
    return sum(map(bit_count, words))
