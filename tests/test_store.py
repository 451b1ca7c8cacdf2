"""Test atomic replacement and failure recovery for versioned outputs and stored tables."""

import pytest

from straintrace.errors import InputError
from straintrace.plans.merging import CountStore, SampleStore
from straintrace.queries import deliveries_sql
from straintrace.sources import files
from straintrace.sources.lines import read_lines
from straintrace.sources.metadata_csv import parse_metadata
from straintrace.sources.store import StoredTable, VersionedFolder
from straintrace.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    rows,
    count_scanned_rows,
    stop_before_commit,
)
from tests.test_physical_plans import get_shuffled_columns


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(InputError, match="no finished output"):
        folder.current_path()

    def publish(text):
        with folder.publish(label=text) as path:
            files.create_text(spark, f"{path}/content", text)

    publish("first")
    with stop_before_commit():
        publish("half")
    assert files.read_text(spark, f"{folder.current_path()}/content") == "first"
    publish("second")
    assert [version.notes["label"] for version in folder.history()] == [
        "second",
        "first",
    ]


def test_upserts_are_merged_on_read_until_compaction(spark, table, tmp_path):
    stored, expected = StoredTable(spark, str(tmp_path), ["key"], max_changes=2), {}
    for step, keys in enumerate(["abc", "bd", "be", "a", ""]):
        stored.upsert(table([(step, key) for key in keys], "step int, key string"))
        expected |= dict.fromkeys(keys, step)
        assert rows(stored.read()) == rows(
            (step, key) for key, step in expected.items()
        )
    snapshot_versions = [
        version.number for version in stored.folder.history() if version.notes["full"]
    ]
    assert snapshot_versions == [4, 1]


def test_small_batch_avoids_full_scan_and_rewrite_of_large_table(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), ["id"], max_changes=2)
    stored.replace(spark.range(1_000_000, numPartitions=1))
    for key in range(5):
        stored.upsert(spark.range(key, key + 1))
    assert [
        version.number for version in stored.folder.history() if version.notes["full"]
    ] == [1]
    matched_df = stored.rows_for(spark.range(3, 4))
    assert rows(matched_df) == [(3,)] and count_scanned_rows(matched_df) < 50_000
    assert stored.read().count() == 1_000_000


def test_merge_skips_reading_stored_counts_and_deduplicates_files_across_folders(
    spark, table, tmp_path
):
    store = CountStore(spark, str(tmp_path / "s"))
    catalogue_df = table([(7, "AC")], SCHEMAS["kmers"])
    store.initialize(table([("SRR1", "test", 0, 7, 2)], SCHEMAS["kmer_counts"]))
    backups = {
        path: path.read_bytes() for path in tmp_path.glob("s/v000001/cells/part-*")
    }
    for path in backups:
        path.write_bytes(b"spoilt by the test, so that reading it would fail")
    for folder, location in {"a": "a", "b": "b/m1.tsv", "c d": "c d/*.tsv"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "m1.tsv").write_text("kmer\tSRR1\nAC\t5\n")
        store.merge(read_lines(spark, str(tmp_path / location), "test"), catalogue_df)
    for path, content in backups.items():
        path.write_bytes(content)
    store.compact()
    assert rows(store.read()) == [("test", "srr1", 7, 7, 5)]
    assert rows(store.read_attachment("merged_files")) == [("test/m1.tsv",)]


def test_incremental_metadata_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "metadata_lines")
    all_metadata = parse_metadata(lines_df)
    store = SampleStore(spark, str(tmp_path))
    store.initialize(read_table(spark, awkward_dir, "sample_metadata"))
    store.merge(parse_metadata(lines_df.filter("file_name < 'a'")))
    rows_before = rows(store.table.read())
    with stop_before_commit():
        store.merge(all_metadata)
    assert rows(store.table.read()) == rows_before

    store.merge(all_metadata)
    assert store.table.read_attachment("report").first().n_inserted > 0
    store.initialize(read_table(spark, awkward_dir, "sample_metadata"))
    store.merge(all_metadata)
    assert rows(store.table.read_attachment("report")) == [
        (0, all_metadata.rows.count())
    ]
    assert_matches_sql(
        store.table.read(), deliveries_sql.MERGE_METADATA_DELIVERIES, awkward_dir
    )


def test_count_matrix_merge_is_idempotent(spark, awkward_dir, tmp_path):
    lines_df, catalogue_df = (
        read_table(spark, awkward_dir, name) for name in ("matrix_lines", "kmers")
    )
    store = CountStore(spark, str(tmp_path))
    store.initialize(read_table(spark, awkward_dir, "kmer_counts"))
    store.merge(lines_df.filter("file_name = 'wide.tsv'"), catalogue_df)
    unknown_df = (
        store.read_attachment("unknown_kmers").select("file_name", "kmer").distinct()
    )
    assert rows(unknown_df) == [("wide.tsv", "TTTT")]
    with stop_before_commit():
        store.merge(lines_df, catalogue_df)
    store.merge(lines_df, catalogue_df)
    store.merge(lines_df, catalogue_df)
    assert_matches_sql(
        store.sample_totals(), deliveries_sql.MERGE_COUNT_DELIVERIES, awkward_dir
    )


def test_sample_totals_do_not_shuffle_kmer_level_rows(spark, table, tmp_path, capsys):
    store = CountStore(spark, str(tmp_path))
    initial_counts = [
        ("SRR1", "test", 0, 7, 2),
        (" srr1", "test", 1, 7, 1),
        ("SRR2", "test", 0, 7, 4),
    ]
    store.initialize(
        table([*initial_counts, ("SRR3", "test", 0, 7, 0)], SCHEMAS["kmer_counts"])
    )
    lines = [
        ("m", "test", line_no, text)
        for line_no, text in enumerate(["\tSRR1", "AC\t5", "GT\t1"], 1)
    ]
    catalogue_df = table([(7, "AC"), (8, "GT")], SCHEMAS["kmers"])
    store.merge(table(lines, SCHEMAS["matrix_lines"]), catalogue_df)
    assert "kmer_id" not in get_shuffled_columns(store.sample_totals(), capsys)
    assert rows(store.sample_totals()) == [
        ("test", "srr1", 2, 9, 6),
        ("test", "srr2", 1, 4, 0),
    ]
