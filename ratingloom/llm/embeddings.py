"""Embedding preprocessing: quantization, filtering, padding and casting for exact arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

INT64_INFO = np.iinfo(np.int64)
# Doubles represent every integer below this limit exactly.
FLOAT64_EXACT_INT_LIMIT = 2.0**53


def quantize_embeddings(vectors_df: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of `embedding` to floor(`scale` * x), or null if not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(scale * value))

    return vectors_df.withColumn(
        "embedding", F.transform("embedding", quantize_component)
    )


def infer_element_type(*dfs: DataFrame) -> str:
    """Return 'bigint' if all DataFrames have integer embeddings, and 'double' otherwise."""
    element_types = [df.schema["embedding"].dataType.elementType for df in dfs]
    return (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )


def filter_finite_vectors(
    vectors_df: DataFrame, element_type: str, *extra_cols: Column | str
) -> DataFrame:
    """Select `vec_id`, `embedding` and `extra_cols` from rows with an id and a finite vector."""
    typed_df = vectors_df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>"),
        *extra_cols,
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return typed_df.filter(F.col("vec_id").isNotNull() & is_finite)


def padded_matrix(batch: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Convert the `embedding` column to a matrix, zero-padding shorter vectors to `dim`."""
    values = pc.list_flatten(batch["embedding"]).to_numpy()
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    matrix = np.zeros((len(batch), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast matrices to doubles, or to Python integers if doubles could round an integer score."""
    float_matrices = [matrix.astype(float) for matrix in matrices]
    max_squared_norm = max(
        np.square(matrix).sum(axis=1).max(initial=0.0) for matrix in float_matrices
    )
    if (
        matrices[0].dtype.kind == "i"
        and 4 * max_squared_norm >= FLOAT64_EXACT_INT_LIMIT
    ):
        return [matrix.astype(object) for matrix in matrices]
    return float_matrices


def clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Cast integer results computed via `cast_to_exact_dtype` to int64, saturating on overflow."""
    if values.dtype == object:
        values = np.clip(values, int(INT64_INFO.min), int(INT64_INFO.max))
    return values.astype(np.int64)
