"""Dense and sparse representations of the ``features`` column.

Short vectors are dense: an ``array<double>``. Long vectors, which are mostly indicators, are sparse: a struct of
the ascending ``indices`` and the ``values`` of the non-zero entries. Spark can group by, hash and convert both to Arrow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tabulon.functions.vectors import dot

# Maximum number of features for dense storage, and for forming a Gram matrix when an alternative method exists.
MAX_DENSE_FEATURES = 200


def is_sparse(df: DataFrame) -> bool:
    """Return whether the features are stored as indices and values."""
    return isinstance(df.schema["features"].dataType, StructType)


def weighted_sum(df: DataFrame, weights: Column) -> Column:
    """Return the dot product of the features and the ``weights`` array."""
    if not is_sparse(df):
        return dot(F.col("features"), weights)
    return dot(
        F.col("features.values"),
        F.transform("features.indices", lambda index: weights[index]),
    )


def map_values(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Apply ``func`` to every feature value. It must map 0 to 0."""
    if not is_sparse(df):
        return df.withColumn("features", F.transform("features", func))
    return df.withColumn(
        "features",
        F.col("features").withField("values", F.transform("features.values", func)),
    )


def to_mllib_vector(df: DataFrame, num_features: int) -> Column:
    """Convert the features to an MLlib vector. Parsing JSON is the only way to build a sparse vector in Spark SQL."""
    if not is_sparse(df):
        return array_to_vector("features")
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_features).alias("size"),
        "features.indices",
        "features.values",
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def to_dense(df: DataFrame, num_features: int) -> DataFrame:
    """Convert the features to dense arrays if they are sparse."""
    return (
        df.withColumn("features", vector_to_array(to_mllib_vector(df, num_features)))
        if is_sparse(df)
        else df
    )
