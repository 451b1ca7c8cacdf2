"""Test that streaming results are unaffected by micro-batch boundaries, failures and replays."""

from dataclasses import replace
from pathlib import Path

import pytest

from straintrace.models.forest import ForestSettings
from straintrace.operators.counts import sample_profiles
from straintrace.queries import inputs, live_sql
from straintrace.sources.tables import read_table, stream_table, get_table_path
from straintrace.streaming import jobs
from tests.support import assert_matches_sql, rows, stop_before_commit


def run_with_incremental_input(spark, source_dir, table_name, job, tmp_path):
    """Feed `job` a table's three files one by one, injecting a pre- and a post-commit failure."""
    landing_dir = Path(get_table_path(str(tmp_path), table_name))
    landing_dir.mkdir()
    part_files = sorted(Path(get_table_path(source_dir, table_name)).iterdir())

    def add_file_and_build_job(part_file):
        (landing_dir / part_file.name).write_bytes(part_file.read_bytes())
        return build_job()

    def build_job():
        return job(
            stream_table(spark, str(tmp_path), table_name, 1), str(tmp_path / "state")
        )

    with stop_before_commit("/table/"):
        add_file_and_build_job(part_files[2]).catch_up()

    streaming_job = add_file_and_build_job(part_files[0])

    def fail_after_commit(batch_df, batch_id):
        streaming_job.take_in(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        replace(streaming_job, take_in=fail_after_commit).catch_up()
    return add_file_and_build_job(part_files[1]).catch_up()


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (jobs.metadata_intake, "sample_metadata", live_sql.STREAM_METADATA_INTAKE),
        (jobs.counts_by_year, "sample_metadata", live_sql.STREAM_COUNTS_BY_YEAR),
        (jobs.sample_coverage, "kmer_counts", live_sql.STREAM_SAMPLE_COVERAGE),
        (jobs.model_scores, "logged_predictions", live_sql.STREAM_MODEL_SCORES),
    ],
    ids=["metadata", "counts_by_year", "coverage", "model_scores"],
)
def test_streaming_result_matches_batch(spark, awkward_dir, tmp_path, job, name, sql):
    assert_matches_sql(
        run_with_incremental_input(spark, awkward_dir, name, job, tmp_path),
        sql,
        awkward_dir,
    )


def test_stream_starts_empty_and_ingests_new_files(spark, awkward_dir, tmp_path):
    landing_dir = Path(get_table_path(str(tmp_path), "kmer_counts"))
    landing_dir.mkdir()

    def process_available_files():
        stream_df = stream_table(spark, str(tmp_path), "kmer_counts")
        return jobs.sample_coverage(stream_df, str(tmp_path / "state")).catch_up()

    assert process_available_files().select("sample_id", "n_kmers").isEmpty()
    for part_file in Path(get_table_path(awkward_dir, "kmer_counts")).iterdir():
        (landing_dir / part_file.name).write_bytes(part_file.read_bytes())
    assert_matches_sql(
        process_available_files(), live_sql.STREAM_SAMPLE_COVERAGE, awkward_dir
    )


def test_streaming_predictions_match_batch(spark, awkward_dir, tmp_path):
    cohorts, space = inputs.load_selected_features(spark, awkward_dir)
    bundle = cohorts.fit(space, "region", ForestSettings(n_estimators=10, max_depth=6))

    def build_scoring_job(stream_df, state_dir):
        return jobs.score_samples(stream_df, bundle, state_dir)

    actual_df = run_with_incremental_input(
        spark, awkward_dir, "kmer_counts", build_scoring_job, tmp_path
    )
    expected_df = bundle.predict(
        sample_profiles(read_table(spark, awkward_dir, "kmer_counts"))
    )
    assert rows(actual_df.select(expected_df.columns)) == rows(expected_df)
    assert expected_df.select("predicted_label").distinct().count() > 1
