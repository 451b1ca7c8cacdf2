"""Tests for physical plan properties that determine performance at scale."""

import random
import re

from pyspark.sql.functions import spark_partition_id

from straintrace.execution import local_table
from straintrace.operators import correlation
from straintrace.operators.counts import filter_cohort, sample_profiles
from straintrace.operators.matrix import build_training_matrix
from straintrace.operators.sequence_search import find_matches
from straintrace.queries import cleaning, inputs, sequences, surveillance
from straintrace.sources.count_matrix import MatrixFiles
from straintrace.sources.tables import SCHEMAS, read_table


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def operators(df, capsys):
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan(df, capsys), re.MULTILINE)


def get_shuffled_columns(df, capsys):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan(df, capsys), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan_text = plan(
        sample_profiles(filter_cohort(inputs.counts(spark, small_dir), "train")), capsys
    )
    assert "EqualTo(cohort,train)" in plan_text and "batch_id" not in plan_text
    plan_text = plan(surveillance.stx_pt_cooccurrence(spark, small_dir), capsys)
    assert "ReadSchema: struct<stx:string,pt:string>" in plan_text


def test_partial_aggregation_precedes_first_shuffle(spark, small_dir, capsys):
    for df in (
        sample_profiles(inputs.counts(spark, small_dir)),
        cleaning.dedupe_keep_first(spark, small_dir),
        sequences.best_hit(spark, small_dir),
    ):
        operator_names = operators(df, capsys)
        assert operator_names[operator_names.index("Exchange") - 1].endswith(
            "Aggregate"
        )


def test_top_kmers_applies_group_limit_before_shuffle(spark, small_dir, capsys):
    assert "WindowGroupLimit Exchange" in " ".join(
        operators(inputs.top_kmers(spark, small_dir), capsys)
    )


def test_wide_matrix_is_distributed_without_shuffling_raw_lines(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr("straintrace.operators.joins.BROADCAST_BYTES", 0)
    header = "\t".join(["kmer", *(f"SRR{i}" for i in range(15_000))])
    lines = [("f", "train", 1, header), ("f", "train", 2, "ACGT" + "\t0\t3\t4" * 5000)]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    cells_df = MatrixFiles(
        local_table(session, lines, SCHEMAS["matrix_lines"])
    ).written_cells()
    assert not get_shuffled_columns(cells_df, capsys) & {"text", "line_text", "labels"}
    partition_sums = [
        row[1] for row in cells_df.groupBy(spark_partition_id()).sum("n").collect()
    ]
    assert sum(partition_sums) == 35_000 > 4 * max(partition_sums)


def test_large_catalogue_search_does_not_shuffle_positions(
    spark, table, small_dir, capsys
):
    rng = random.Random(0)
    kmers = [
        (i, "".join(rng.choices("ACGT", k=rng.randint(20, 100)))) for i in range(30_000)
    ]
    subjects_df = read_table(spark, small_dir, "subject_sequences")
    matches_df = find_matches(
        table(kmers, SCHEMAS["kmers"]), subjects_df, max_mismatches=1
    )
    assert not get_shuffled_columns(matches_df, capsys) & {"seed", "ahead"}


def test_pair_search_shuffles_only_pairs_and_their_cells(
    spark, small_dir, capsys, monkeypatch
):
    monkeypatch.setattr(correlation, "CELLS_PER_TASK", 5000)
    monkeypatch.setattr(correlation, "checkpointed", lambda df: stages.append(df) or df)
    stages = []
    stages.append(
        correlation.correlated_pairs(
            build_training_matrix(inputs.counts(spark, small_dir))
        )
    )
    candidates_df, candidate_cells_df, confirmed_df = stages
    assert get_shuffled_columns(candidates_df, capsys) == {"kmer_a", "kmer_b"}
    assert not get_shuffled_columns(confirmed_df, capsys) & {"kmer_ids", "counts"}
    candidate_kmers = {kmer for pair in candidates_df.collect() for kmer in pair}
    assert {row.kmer_id for row in candidate_cells_df.collect()} == candidate_kmers


def test_exact_search_uses_broadcast_hash_joins_and_no_python_udfs(
    spark, small_dir, capsys
):
    operator_names = operators(sequences.search_sequences(spark, small_dir), capsys)
    assert {name for name in operator_names if "Join" in name} == {"BroadcastHashJoin"}
    assert not [
        name for name in operator_names if re.search("Python|Arrow|Pandas", name)
    ]
