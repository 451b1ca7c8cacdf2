"""Test text file readers and writers. The malformed lines are synthetic test data."""

import gzip

import pytest

from straintrace.errors import InputError
from straintrace.sources.count_matrix import MatrixFiles
from straintrace.sources.delivery import TextFileSource
from straintrace.sources.fasta import read_subjects
from straintrace.sources.hits import get_invalid_hit_lines, parse_hits
from straintrace.sources.lines import read_lines
from straintrace.sources.metadata_csv import (
    HEADER_NAMES,
    parse_metadata,
    write_metadata,
)
from straintrace.sources.tables import SCHEMAS, read_table
from tests.support import rows


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("any_size", "tiny_splits")
def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    lines = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 300)]
    (tmp_path / "plain.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "zipped.txt.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    actual = rows(read_lines(spark, str(tmp_path)))
    assert [row[2:] for row in actual] == list(enumerate(lines, start=1)) * 2


@pytest.mark.usefixtures("tiny_splits")
def test_multiline_fasta_records_are_reassembled_across_splits(spark, tmp_path):
    subjects = {f"s{i:02d}": "ACGTN" * i for i in range(40)}
    records = (
        f">{name} note\r\n{seq[:50]}\r\n{seq[50:]}\r\n"
        for name, seq in subjects.items()
    )
    (tmp_path / "db.fasta").write_bytes("".join(records).encode())
    assert rows(read_subjects(spark, str(tmp_path))) == list(subjects.items())


def test_metadata_csv_round_trip(spark, table, tmp_path):
    df = table(
        [(1, "train", " SRR1", 'isle, "the"', "a ", 2015, "é", None)],
        SCHEMAS["sample_metadata"],
    )
    write_metadata(df, str(tmp_path / "out"))
    lines_df = read_lines(spark, str(tmp_path / "out" / "cohort=train"))
    assert rows(lines_df)[0][3] == "Accession,Country,Region,Year,Stx,PT"
    assert rows(parse_metadata(lines_df).rows.select(*HEADER_NAMES)) == rows(
        df.select(*HEADER_NAMES)
    )


def test_malformed_metadata_lines_are_rejected_with_reason(spark, awkward_dir):
    rejected_df = parse_metadata(
        read_table(spark, awkward_dir, "metadata_lines")
    ).rejected
    assert rows(rejected_df.drop("text")) == [
        ("a.csv", 65, "more fields than the header"),
        ("d.csv", 2, "unclosed quote"),
        ("d.csv", 3, "unclosed quote"),
        ("e.csv", 1, "no Accession column"),
        ("e.csv", 2, "no Accession column"),
        ("headless.csv", 2, "no header line"),
    ]


def test_matrix_parser_rejects_malformed_lines_and_keeps_all_zero_labels(
    spark, awkward_dir
):
    matrices = MatrixFiles(read_table(spark, awkward_dir, "matrix_lines"))
    assert rows(matrices.rejected().select("file_name", "line_no")) == [
        ("headless.tsv", 2),
        ("no_columns.tsv", 3),
        ("turned.tsv", 4),
        ("wide.tsv", 42),
    ]
    assert ("sRr7",) in rows(matrices.samples().select("sample_id"))
    assert ("no_columns.tsv", "AAAAAA") in rows(
        matrices.kmers().select("file_name", "kmer")
    )


def test_matrix_orientation_is_configurable_for_other_accession_prefixes(table):
    lines_df = table(
        [("f", "test", 1, "id\tACGT"), ("f", "test", 2, "ERR1\t4")],
        SCHEMAS["matrix_lines"],
    )
    for matrices in (
        MatrixFiles(lines_df, "err"),
        MatrixFiles(lines_df, samples_in_rows=True),
    ):
        assert rows(matrices.cells()) == [("f", "test", "ERR1", "ACGT", 4)]


def test_every_hit_line_is_parsed_or_rejected(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "hit_lines")
    invalid_df = get_invalid_hit_lines(lines_df)
    assert parse_hits(lines_df).count() + invalid_df.count() == lines_df.count()
    reasons = {row.reason for row in invalid_df.collect()}
    assert reasons == {"comment", "empty line", "not twelve fields", "unreadable field"}


def test_missing_input_error_includes_path(spark, planted, tmp_path):
    with pytest.raises(InputError, match="does not exist: .*nowhere"):
        TextFileSource(spark, *planted.locations()[:3], str(tmp_path / "nowhere"))
