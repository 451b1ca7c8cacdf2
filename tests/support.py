"""Helpers for comparing results, reading reports and injecting job failures."""

import csv
import importlib.util
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from straintrace.sources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL from the query's companion `_sql` module, if any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_glob = f"{path}/*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{parquet_glob}'")
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by exactly comparable values first and floats last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> list:
        exact_values = [
            None if isinstance(value, float | list) else value for value in row
        ]
        float_values = [value for value in row if isinstance(value, float)]
        return [[(value is not None, value) for value in exact_values], float_values]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows in any order, with a 1e-9 float tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _close(
            actual_row, expected_row
        ), f"{str(actual_row)[:500]} != {str(expected_row)[:500]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the output of `sql`."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype for _, dtype in result.dtypes] == [
        from_arrow_type(arrow_type).simpleString()
        for arrow_type in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def prefetch_query_results(
    request: pytest.FixtureRequest, run_query: Callable
) -> Iterator[dict[Callable, Future]]:
    """Call `run_query` concurrently on each selected test's `query`, for a module-scoped fixture.

    A single query spends most of its time waiting on small jobs, leaving the cores idle.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    test_params = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    with ThreadPoolExecutor(3) as pool:
        yield {
            params["query"]: pool.submit(run_query, params["query"])
            for params in test_params
            if "query" in params
        }
        pool.shutdown(cancel_futures=True)


def count_scanned_rows(df: DataFrame) -> int:
    """Collect `df` and return the total number of rows output by its file scans."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


def read_report(folder: Path | str, header: bool = True, sep: str = ",") -> list:
    """Read CSV part files in order, returning records as dicts, or as lists if there is no header."""
    records = []
    for part_path in sorted(Path(folder).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += (csv.DictReader if header else csv.reader)(
                csv_file, delimiter=sep
            )
    return records


def read_summary(model_folder: Path) -> dict[str, str]:
    """Parse the `name: value` lines of a saved model's summary into a dict."""
    lines = (model_folder / "summary.txt").read_text().splitlines()
    return dict(line.split(": ", 1) for line in lines)


@contextmanager
def stop_before_commit(folder: str = "") -> Iterator[None]:
    """Inject and expect a failure just before committing an output whose path contains `folder`."""
    original_create_text = files.create_text

    def create_text_or_fail(spark, location, text):
        if location.endswith("_FINISHED") and folder in location:
            raise RuntimeError("stopped by the test")
        original_create_text(spark, location, text)

    with patch.object(files, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def opposite(bases: str) -> str:
    """Return the reverse complement of the uppercase DNA sequence `bases`."""
    return bases[::-1].translate(str.maketrans("ACGT", "TGCA"))


def macro_f1(pairs: Iterable[tuple[str, str]]) -> float:
    """Compute the macro F1 score of `(true, predicted)` pairs."""
    pairs = list(pairs)
    label_counts = Counter(label for pair in pairs for label in pair)
    true_positives = Counter(true for true, predicted in pairs if true == predicted)
    return sum(
        2 * true_positives[label] / n for label, n in label_counts.items()
    ) / len(label_counts)


def majority_baseline_f1(labels: Sequence[str]) -> float:
    """Compute the macro F1 score of always predicting the majority class."""
    [(majority_label, _)] = Counter(labels).most_common(1)
    return macro_f1((label, majority_label) for label in labels)


def _close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False
