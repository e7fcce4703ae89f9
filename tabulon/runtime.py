"""Spark session setup and cluster-safe helpers for checkpointing, broadcasting, partitioning and concurrency."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import column

Item = TypeVar("Item")
Result = TypeVar("Result")

# Broadcast threshold in values (rows times columns), equivalent to a few tens of megabytes.
BROADCAST_VALUES = 1_500_000
CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # ICU case mappings take seconds to load in every JVM, and the built-in JVM mappings are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. Jobs do not require these settings."""
    builder = SparkSession.builder.appName("tabulon").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], overrule: bool = False
) -> Iterator[None]:
    """Temporarily apply SQL settings. Values already set take precedence unless ``overrule`` is true."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    changed = [name for name in settings if overrule or previous[name] is None]
    for name in changed:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session falls back on a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabulon-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return os.path.join(get_shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics from the checkpoint.

    An ``Observation`` would avoid the extra scan, but in Spark 4.1 it leaves the session unserializable, which
    breaks every MLlib model that keeps a training summary.
    """
    materialized = materialize(df)
    return (
        materialized,
        materialized.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict(),
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows."""
    materialized = materialize(df)
    return materialized, materialized.count()


def estimate_size_in_values(df: DataFrame, width: int | None = None) -> Column:
    """Build an aggregate size estimate: ``width`` values per row, plus one per 32 bytes of string or binary data."""
    lengths = [
        F.sum(F.octet_length(column(name)))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    text_bytes = sum((F.coalesce(length, F.lit(0)) for length in lengths), F.lit(0))
    return F.count("*") * (width or len(df.columns)) + F.floor(text_bytes / 32)


def fits_broadcast(rows: int, width: int) -> bool:
    """Return whether ``rows`` rows of ``width`` small values fit within the broadcast threshold."""
    return rows * width <= BROADCAST_VALUES


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast threshold. ``rows`` is an upper bound on its row count."""
    return F.broadcast(df) if fits_broadcast(rows, len(df.columns)) else df


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a derived table for a join, adding a broadcast hint if it is small enough.

    The planner estimates it to be as large as its source and would shuffle both sides. Measuring its size
    enables a broadcast join for small tables; large ones still use a shuffle join.
    """
    materialized, metrics = materialize_with_metrics(
        df, values=estimate_size_in_values(df)
    )
    return (
        F.broadcast(materialized)
        if fits_broadcast(metrics["values"], 1)
        else materialized
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` by its first column (the key) if it has far fewer partitions than there are cores.

    Streaming DataFrames and those with enough partitions are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, df[0])


def choose_num_partitions(
    spark: SparkSession, rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Choose a partition count: one per core, subject to the minimum and maximum rows per partition."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, rows // fewest_rows), -(-rows // most_rows))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark actions concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
