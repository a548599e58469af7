"""Arithmetic on array columns, in double precision.

Per-node operations use Spark's array functions. Pairwise operations use Arrow UDFs, because Spark
interprets its array functions element by element.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from meander.functions.matrices import pack_matrix, to_matrix, unpack_matrix
from meander.functions.numbers import is_finite
from meander.session import pickle_modules_by_value

pickle_modules_by_value(__name__)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has exactly ``dimensions`` elements, all finite. Never null."""
    return F.coalesce(
        (F.size(vector) == dimensions) & F.forall(vector, is_finite), F.lit(False)
    )


def is_valid_nonzero_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector is valid and nonzero. Never null."""
    return is_valid_vector(vector, dimensions) & F.exists(vector, lambda x: x != 0)


def unit(vector: Column) -> Column:
    """L2-normalize a valid nonzero vector."""
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norms = F.array_repeat(F.sqrt(squared_norm), F.size(vector))
    return F.zip_with(vector, norms, lambda x, norm: x / norm)


def mean_vector(col_name: str, dimensions: int) -> Column:
    """Compute the element-wise mean of a vector column, using map-side partial aggregation."""
    return F.expr(
        f"array({', '.join(f'sum({col_name}[{i}]) / count(*)' for i in range(dimensions))})"
    )


@F.arrow_udf(BinaryType())
def packed(vector: pa.Array) -> pa.Array:
    """Serialize a float vector to bytes for faster transfer to ``cosine`` and ``distance``."""
    return pack_matrix(to_matrix(vector), np.float32)


@F.arrow_udf(DoubleType())
def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the cosine similarity of two valid nonzero vectors."""
    a = _to_double_matrix(left)
    b = _to_double_matrix(right)
    return pa.array(np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b)))


@F.arrow_udf(DoubleType())
def distance(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the Euclidean distance between two valid vectors."""
    difference = _to_double_matrix(left) - _to_double_matrix(right)
    return pa.array(np.sqrt(np.vecdot(difference, difference)))


def _to_double_matrix(vectors: pa.Array) -> np.ndarray:
    matrix = (
        to_matrix(vectors)
        if pa.types.is_nested(vectors.type)
        else unpack_matrix(vectors, np.float32)
    )
    return matrix.astype(float)
