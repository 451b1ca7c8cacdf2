"""Executor-side sparse vector operations. Memory scales with non-zero entries, not vector size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, posexplode, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from straintrace.functions.arrays import (
    ListColumn,
    flatten_lists,
    slice_batches,
    owner_rows,
    with_vectors,
)

_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with non-zeros sorted by row, then column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_cells(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> "SparseRows":
        """Build a matrix from COO entries, sorting them and dropping explicit zeros."""
        keys = rows * shape[1] + columns
        if values.all() and (keys[:-1] < keys[1:]).all():
            return cls(rows, columns, values, shape)
        order = np.argsort(keys, kind="stable")
        order = order[values[order] != 0]
        return cls(rows[order], columns[order], values[order], shape)

    @classmethod
    def of_vectors(cls, vectors: ListColumn) -> "SparseRows":
        """Build a matrix from equal-length sparse or dense MLlib vectors, one per row."""
        vector_type, size, indices, values = (
            pc.struct_field(vectors, i) for i in range(4)
        )
        is_sparse = np.asarray(vector_type) == _SPARSE_VECTOR_TYPE
        rows = owner_rows(values)
        lengths = np.asarray(pc.list_value_length(values))
        if is_sparse.all():
            columns = flatten_lists(indices).astype(np.int64)
        else:
            columns = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
            columns[is_sparse[rows]] = flatten_lists(indices.filter(is_sparse))
        n_columns = max(pc.max(size).as_py() or 0, int(lengths.max(initial=0)))
        return cls.of_cells(
            rows, columns, flatten_lists(values), (len(vectors), n_columns)
        )

    def to_vectors(self) -> pa.StructArray:
        """Convert the rows to sparse MLlib vectors."""
        n_rows, n_columns = self.shape
        offsets = np.searchsorted(self.rows, np.arange(n_rows + 1))
        fields = to_arrow_type(VectorUDT()).fields
        field_arrays = [
            np.full(n_rows, _SPARSE_VECTOR_TYPE, np.int8),
            np.full(n_rows, n_columns, np.int32),
            pa.ListArray.from_arrays(
                offsets, self.columns.astype(np.int32), fields[2].type
            ),
            pa.ListArray.from_arrays(offsets, self.values, fields[3].type),
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=fields)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense matrix of the selected `columns`, which must be distinct."""
        column_map = np.full(self.shape[1], -1)
        column_map[columns] = np.arange(len(columns))
        positions = column_map[self.columns]
        matrix = np.zeros((self.shape[0], len(columns)))
        is_selected = positions >= 0
        matrix[self.rows[is_selected], positions[is_selected]] = self.values[
            is_selected
        ]
        return matrix

    def towards(self, other: "SparseRows", weights: np.ndarray) -> "SparseRows":
        """Linearly interpolate each row towards the same row of `other` by its weight."""
        keys = [
            matrix.rows * self.shape[1] + matrix.columns for matrix in (self, other)
        ]
        keys = np.concatenate(keys)
        # Both inputs are already sorted, so a stable sort only needs to merge them.
        order = np.argsort(keys, kind="stable")
        positions = np.empty(len(keys), np.int64)
        is_new_key = np.diff(keys[order], prepend=-1) > 0
        unique_keys, positions[order] = (
            keys[order[is_new_key]],
            np.cumsum(is_new_key) - 1,
        )
        start, end = np.zeros((2, len(unique_keys)))
        start[positions[: len(self.values)]] = self.values
        end[positions[len(self.values) :]] = other.values
        rows, columns = np.divmod(unique_keys, max(self.shape[1], 1))
        return SparseRows.of_cells(
            rows, columns, start + weights[rows] * (end - start), self.shape
        )


def map_vectors(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[pa.RecordBatch], SparseRows],
) -> DataFrame:
    """Compute `features` by applying `transform` to each batch slice of `df`.

    Drops `input_cols` and appends `features` as the last column.
    """
    passthrough_schema = df.drop(*input_cols).schema
    passthrough_cols = passthrough_schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(passthrough_cols).append_column(
                "features", transform(batch).to_vectors()
            )

    return df.mapInArrow(
        transform_batches,
        StructType([*passthrough_schema, StructField("features", VectorUDT())]),
    )


def explode_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `features` into one row per non-zero element: `keep_cols`, then `feature, value`."""
    exploded_df = (
        with_vectors(df)
        .select(*keep_cols, unwrap_udt("features").alias("vector"))
        .select(
            *keep_cols,
            "vector.indices",
            posexplode("vector.values").alias("at", "value")
        )
    )
    feature = coalesce(get("indices", "at"), "at")
    return exploded_df.where(col("value") != 0).select(
        *keep_cols, feature.alias("feature"), "value"
    )
