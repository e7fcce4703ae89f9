"""Shared test helpers."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def store(data_dir: Path, name: str, rows: Iterable[Sequence], schema: str) -> str:
    """Write the rows to the Parquet table ``name`` and return the data directory for jobs to read."""
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, ignoring floating-point noise when sorting."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )

    def sort_key(row: tuple) -> list:
        values = (
            round(row[i], 6) if isinstance(row[i], float) else row[i]
            for i in column_order
        )
        return [(value is None, value) for value in values]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ], expected.schema
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(map(_same_value, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def sample_keys_by_hash(keys: Iterable[int], count: int) -> list[int]:
    """Return the first ``count`` keys in hash sampling order, using seed 0."""
    return sorted(keys, key=lambda key: hashlib.md5(f"0:{key}".encode()).hexdigest())[
        :count
    ]


def report(output_dir: Path, name: str):
    """Load the metrics from a job's JSON report."""
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


def r2(actual, predicted) -> float:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    return 1 - np.mean((actual - predicted) ** 2) / actual.var()


def f1(actual, predicted) -> float:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    return 2 * np.sum(actual * predicted) / (actual.sum() + predicted.sum())


def balanced_accuracy(actual, predicted) -> float:
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    return np.mean(
        [np.mean(predicted[actual == label] == label) for label in np.unique(actual)]
    )


def build_design_matrix(
    df: pd.DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    drop_first: bool,
) -> np.ndarray:
    """Standardize numeric columns and one-hot encode categorical columns, fitting on the train split."""
    is_train = (df["split"] == "train").to_numpy()
    features = []
    for name in numeric_columns:
        imputed = df[name].fillna(df[name][is_train].mean())
        features.append(
            (imputed - imputed[is_train].mean()) / (imputed[is_train].std(ddof=0) or 1)
        )
    for name in categorical_columns:
        features += [
            df[name] == value
            for value in sorted(df[name][is_train].dropna().unique())[drop_first:]
        ]
    return np.column_stack(features).astype(float)


def ridge_predictions(
    x: np.ndarray, y: np.ndarray, train_rows: np.ndarray, alpha: float = 0.0
) -> np.ndarray:
    """Fit a minimum-norm ridge regression on ``train_rows`` and return predictions for all rows."""
    x_centred = x - x[train_rows].mean(axis=0)
    y_mean = y[train_rows].mean()
    x_augmented = np.vstack(
        (x_centred[train_rows], math.sqrt(alpha) * np.eye(x.shape[1]))
    )
    y_augmented = np.append(y[train_rows] - y_mean, np.zeros(x.shape[1]))
    return (
        y_mean + x_centred @ np.linalg.lstsq(x_augmented, y_augmented, rcond=1e-10)[0]
    )


def logistic_probabilities(
    x: np.ndarray, y: np.ndarray, train_rows: np.ndarray, alpha: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression on ``train_rows`` with Newton's method and return probabilities for all rows."""
    x = np.column_stack((x, np.ones(len(x))))
    weights = np.zeros(x.shape[1])
    penalty = np.append(np.full(x.shape[1] - 1, alpha), 0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x[train_rows] @ weights))
        hessian = (x[train_rows].T * p * (1 - p)) @ x[train_rows] + np.diag(penalty)
        weights -= np.linalg.pinv(hessian) @ (
            x[train_rows].T @ (p - y[train_rows]) + penalty * weights
        )
    return 1 / (1 + np.exp(-x @ weights))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas(df: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return table.to_pandas().sort_values(list(sort_columns), ignore_index=True)


def brute_force_dbscan(
    keys: np.ndarray, points: np.ndarray, eps: float, min_points: int
) -> list[tuple]:
    """Run DBSCAN by comparing all pairs of points and return ``(key, is_core, cluster)`` tuples."""
    x, y = np.rint(points.T * 1e6).astype(np.int64)
    neighbourhoods = [
        np.flatnonzero(np.abs(x - a) + np.abs(y - b) <= round(eps * 1e6)).astype(
            np.int32
        )
        for a, b in zip(x, y)
    ]
    is_core = np.array(
        [len(neighbourhood) >= min_points for neighbourhood in neighbourhoods]
    )
    labels = np.full(len(keys), -1)
    for start in np.argsort(keys):
        stack = [start] if is_core[start] and labels[start] < 0 else []
        while stack:
            neighbours = neighbourhoods[stack.pop()]
            unassigned = neighbours[labels[neighbours] < 0]
            labels[unassigned] = keys[start]
            stack += list(unassigned[is_core[unassigned]])
    return list(zip(keys.tolist(), is_core.tolist(), labels.tolist()))


def assert_kmeans_converged(
    points: np.ndarray, centroids: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, float]:
    """Assert that centroids are sorted and near the means of non-empty clusters; return the labels and cost."""
    assert centroids.tolist() == sorted(centroids.tolist())
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    cost = squared_distances.min(axis=1).sum()
    assert (
        np.bincount(labels, minlength=len(centroids)).tolist() == list(sizes)
        and min(sizes) > 0
    )
    cost_reduction = sum(
        size * ((points[labels == i] - centroids[i]).mean(axis=0) ** 2).sum()
        for i, size in enumerate(sizes)
    )
    assert cost_reduction <= 0.01 * cost
    return labels, cost


def brute_force_silhouette(
    points: np.ndarray, labels: np.ndarray, sample_indices: Iterable[int]
) -> float:
    """Return the mean silhouette score of the sampled points, comparing each against all points."""
    sizes, scores = np.bincount(labels), []
    for i in sample_indices:
        distance_sums = np.bincount(labels, np.hypot(*(points - points[i]).T))
        intra_dist = distance_sums[labels[i]] / max(sizes[labels[i]] - 1, 1)
        inter_dist = np.delete(distance_sums / sizes, labels[i]).min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[labels[i]] > 1
            else 0
        )
    return np.mean(scores)


def parse_valid_request(body: str | None, fields: dict[str, str]) -> dict | None:
    """Return the parsed JSON body if it has every declared field with the declared type, otherwise None."""
    allowed_types = {"string": (str,), "double": (int, float), "boolean": (bool,)}
    try:
        payload = json.loads(body)
        return (
            payload
            if all(
                type(payload[name]) in allowed_types[dtype]
                for name, dtype in fields.items()
            )
            else None
        )
    except (TypeError, KeyError, ValueError):
        return None
