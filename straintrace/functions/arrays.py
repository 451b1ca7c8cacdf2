"""Executor-side conversions between Arrow list or vector columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

ListColumn = pa.Array | pa.ChunkedArray

MAX_DENSE_ROWS = 1024
_SPARSE_VECTOR_TYPE = 0


def flatten_lists(lists: ListColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return np.asarray(pc.list_flatten(lists))


def owner_rows(lists: ListColumn) -> np.ndarray:
    """Return the parent row index of each element of `flatten_lists(lists)`."""
    return np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))


def to_matrix(vectors: ListColumn) -> np.ndarray:
    """Stack equal-length lists or MLlib vectors as the rows of a dense matrix."""
    if not pa.types.is_struct(vectors.type):
        values = flatten_lists(vectors)
        return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
    vector_type, size, indices, values = (pc.struct_field(vectors, i) for i in range(4))
    is_sparse = np.asarray(vector_type) == _SPARSE_VECTOR_TYPE
    if not is_sparse.any():
        return to_matrix(values)
    matrix = np.zeros((len(vectors), pc.max(size).as_py()))
    matrix[~is_sparse] = flatten_lists(values.filter(~is_sparse)).reshape(
        (~is_sparse).sum(), matrix.shape[1]
    )
    indices = indices.filter(is_sparse)
    rows = np.flatnonzero(is_sparse)[owner_rows(indices)]
    matrix[rows, flatten_lists(indices)] = flatten_lists(values.filter(is_sparse))
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = MAX_DENSE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to convert to dense matrices."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def has_vectors(df: DataFrame) -> bool:
    """Return whether `features` holds MLlib vectors rather than arrays."""
    return isinstance(df.schema["features"].dataType, VectorUDT)


def with_vectors(df: DataFrame) -> DataFrame:
    """Convert the `features` column to MLlib vectors if needed."""
    return (
        df
        if has_vectors(df)
        else df.withColumn("features", array_to_vector("features"))
    )


def stored_element_count(df: DataFrame) -> Column:
    """Return the number of values stored in each row's `features`."""
    return F.size(unwrap_udt("features")["values"] if has_vectors(df) else "features")
