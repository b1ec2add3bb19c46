"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Scaled components stay below this in magnitude, so that sums over them fit 64 bits.
LARGEST = 1 << 26


def scaled_rows(column: pa.Array, size: int, scale: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, matrix of floor(scale * component)) of the usable vectors in a column.

    A vector is usable when it has exactly ``size`` components, none of them null, NaN or
    infinite. One whose scaled components reach 2**26 is an error, since later sums
    could not stay exact.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), size), False)))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64())
    x = values.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(x).all(axis=1)
    x = np.floor(scale * x[finite])
    if x.size and np.abs(x).max() >= LARGEST:
        raise ValueError(f"a vector component is too large: {scale} times its value reaches 2**26")
    return rows[finite], x.astype(np.int64)


def lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    n, size = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * size, pa.int32()), pa.array(matrix.reshape(-1), kind))


def schema_with_id(vectors: DataFrame, id_column: str, rest: str, name: str | None = None) -> StructType:
    """The type of the id column of ``vectors``, followed by the columns of a DDL text."""
    return StructType([StructField(name or id_column, vectors.schema[id_column].dataType), *StructType.fromDDL(rest).fields])
