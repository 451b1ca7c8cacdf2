"""Column helpers that isolate input columns from an operator's temporary columns."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from straintrace.llm.batches import slice_by_size

Kernel = Callable[[pa.Array], pa.Array]

MAX_SLICE_ELEMENTS = 1 << 22


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_text(value: Column) -> Column:
    """Cast `value` to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


def pack(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns of `df` in a `row` struct and add `temp_cols` at the top level."""
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack(packed_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Undo `pack`. Each column in `results` replaces the one with the same name or is appended."""
    # Compute the results before unnesting, so that input columns cannot shadow temporary ones.
    computed_df = packed_df.select(
        "row", *(v.alias(f"_{i}") for i, v in enumerate(results.values()))
    )
    pending_cols = {
        name.lower(): col(f"_{i}").alias(name) for i, name in enumerate(results)
    }
    columns = [
        pending_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in packed_df.schema["row"].dataType.names
    ]
    return computed_df.select(*columns, *pending_cols.values())


def map_in_slices(
    values: Column, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel to non-null strings or arrays, calling `kernel_factory` once per task.

    The kernel receives up to a few million bytes or elements at a time, or a single larger value,
    so its memory usage does not depend on Spark's batch size.
    """

    @arrow_udf(return_type)
    def kernel_result(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(batch).to_numpy(), MAX_SLICE_ELEMENTS
            ):
                yield kernel(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer won't copy it into every filter on its result.
    return kernel_result.asNondeterministic()(values)
