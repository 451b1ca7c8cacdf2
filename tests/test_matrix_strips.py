"""Tests that matrix lines are joined to their column labels once per strip (block of columns)."""

import pytest

from straintrace.sources import count_matrix
from straintrace.sources.tables import SCHEMAS
from tests.support import rows


@pytest.mark.usefixtures("any_size")
def test_lookup_join_receives_one_row_per_nonzero_strip(table, monkeypatch):
    join_inputs = []
    original_join = count_matrix.lookup_join
    monkeypatch.setattr(
        count_matrix,
        "lookup_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    fields = ["", "7", "NA", "12"] * 32 + ["0"] * 128 + ["5", "00", ""]
    header = "\t".join(["kmer", *(f"SRR{i}" for i in range(len(fields)))])
    lines = [("f", "train", 1, header), ("f", "train", 2, "\t".join(["ACGT", *fields]))]
    lines += [("bare", "train", 1, "kmer"), ("bare", "train", 2, "17")]
    cells_df = count_matrix.MatrixFiles(
        table(lines, SCHEMAS["matrix_lines"])
    ).written_cells()
    assert rows(cells_df) == rows(
        ("f", "train", f"SRR{i}", "ACGT", int(field))
        for i, field in enumerate(fields)
        if field in ("5", "7", "12")
    )
    assert [df.count() for df in join_inputs] == [2]
