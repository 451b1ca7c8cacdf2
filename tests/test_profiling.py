"""Tests for profiling metrics against known values and exact distinct counts."""

import pytest

from straintrace.operators import profiling
from straintrace.queries.inputs_sql import melt_sql
from straintrace.queries.surveillance import approx_distinct_counts
from straintrace.rules import TEXT_FIELDS
from tests.support import rows, run_sql


@pytest.mark.usefixtures("any_size")
def test_tied_counts_have_equal_rank_with_null_group_key(table):
    counts = [(None, "a", 5), (None, "b", 5), (None, "c", 1), (2019, "a", 1)]
    ranked_df = profiling.with_count_ranks(
        table(counts, "year int, value string, n bigint"), ["year"]
    )
    assert [row[-1] for row in rows(ranked_df)] == [1, 1, 3, 1]


def assert_close_estimates(estimates, exact):
    for (*key, total, estimate), (*exact_key, exact_total, exact_distinct) in zip(
        rows(estimates), rows(exact), strict=True
    ):
        assert (key, total) == (exact_key, exact_total)
        assert abs(estimate - exact_distinct) <= max(0.05 * exact_distinct, 2)
        assert (estimate == 0) == (total == 0)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = f"""
        SELECT cohort, field_name, count(field_value), count(DISTINCT field_value)
        FROM {melt_sql("sample_metadata", ["accession", *TEXT_FIELDS])} GROUP BY 1, 2"""
    assert_close_estimates(
        approx_distinct_counts(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_distinct_counts_include_empty_strings(table):
    df = table([("", None)], "blank string, absent string")
    estimates_df = profiling.approx_distinct_counts(df, df.columns)
    assert rows(estimates_df) == [("absent", 0, 0), ("blank", 1, 1)]
