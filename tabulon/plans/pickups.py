"""Taxi pickups: ingestion of the monthly files, and demand hotspots by location and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import with_pushdown_barrier, first_match, seeded_hash
from tabulon.functions.dates import calendar_parts, parse_timestamp_ntz, slot_label
from tabulon.functions.numbers import percent
from tabulon.operators.cleaning import passes_all
from tabulon.operators.dbscan import cluster_summary, dbscan
from tabulon.operators.kmeans import KMeansResult, kmeans
from tabulon.operators.ordering import with_row_index
from tabulon.operators.sampling import sample_exact
from tabulon.runtime import materialize, run_concurrently, spread
from tabulon.sources.delimited import Dialect, read_matching_csv
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import nan_to_null, read_table

# The fleet's 2014 file names contain both substrings.
FILE_FRAGMENTS = ("raw-data", "14.csv")
TIME_PATTERN = "M/d/yyyy H:mm:ss"
LINE_SCHEMA = "pickup_id bigint, date_time string, lat double, lon double, base string"

SLOT_KEYS = ["weekday", "hour"]


def validate_lines(raw: DataFrame) -> DataFrame:
    """Add ``pickup_time``, its ``weekday`` and ``hour``, and a rejection ``reason`` (null for valid rows)."""
    parsed = nan_to_null(raw).withColumn(
        "pickup_time",
        with_pushdown_barrier(parse_timestamp_ntz("date_time", TIME_PATTERN)),
    )
    rejection_rules = [
        (F.isnull("lat") | F.isnull("lon"), "no position"),
        (F.isnull("pickup_time"), "no valid time"),
    ]
    return parsed.withColumns(
        {
            **calendar_parts("pickup_time", *SLOT_KEYS),
            "reason": first_match(rejection_rules),
        }
    )


def is_pickup_file() -> Column:
    """Return a predicate matching rows whose ``file_name`` is one of the fleet's 2014 files."""
    return passes_all(
        {fragment: F.col("file_name").contains(fragment) for fragment in FILE_FRAGMENTS}
    )


def select_valid_pickups(validated: DataFrame) -> DataFrame:
    """Filter to valid rows and select the typed pickup columns."""
    return validated.where("reason IS NULL").select(
        "pickup_id", "pickup_time", *SLOT_KEYS, "lat", "lon"
    )


def read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid pickups from the ``ride_pickups`` table."""
    return select_valid_pickups(
        validate_lines(
            spread(read_table(spark, data_dir, "ride_pickups", where=is_pickup_file()))
        )
    )


def ingest_pickup_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load matching CSV files from ``input_dir`` into the ``pickups`` table; write invalid rows to ``quarantine``."""
    output = JobOutput(spark, "pickup_ingest", output_dir)
    schema = f"{LINE_SCHEMA}, _corrupt_record string"
    raw = read_matching_csv(
        spark, input_dir, FILE_FRAGMENTS, schema, Dialect(multiline=multiline)
    )
    validated = materialize(validate_lines(raw))
    pickups, _ = run_concurrently(
        spark,
        lambda: output.table("pickups", select_valid_pickups(validated)),
        lambda: output.table(
            "quarantine",
            validated.dropna(subset="reason").select("reason", *raw.columns),
        ),
    )
    return pickups


def pickup_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored rows to CSV files named by ``file_name``, then load the matching files into a typed table."""
    output = JobOutput(spark, "pickup_ingest", output_dir)
    landing_dir = output.csv(
        "files",
        spread(read_table(spark, data_dir, "ride_pickups")),
        named_by="file_name",
    )
    return ingest_pickup_files(spark, landing_dir, output.folder, multiline=True)


def pickup_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Deterministically sample an exact ``fraction`` or number of ``rows`` of the raw data, indexed in draw order."""
    raw = read_table(spark, data_dir, "ride_pickups").select(
        "pickup_id", "date_time", "lat", "lon"
    )
    sampled = sample_exact(
        raw, "pickup_id", fraction if rows is None else None, rows, seed
    )
    indexed = with_row_index(
        sampled.withColumn("lot", seeded_hash("pickup_id", seed)), ["lot"], "draw"
    )
    return indexed.select("pickup_id", "draw", "date_time", "lat", "lon")


def aggregate_slot_demand(pickups: DataFrame) -> DataFrame:
    """Compute the pickup count and mean coordinates per weekday and hour, for batch or streaming input."""
    return pickups.groupBy(SLOT_KEYS).agg(
        slot_label(*SLOT_KEYS).alias("slot_label"),
        F.count("*").alias("pickups"),
        F.avg("lat").alias("mean_lat"),
        F.avg("lon").alias("mean_lon"),
    )


def pickup_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickup demand by weekday and hour."""
    return aggregate_slot_demand(read_pickups(spark, data_dir))


def pickup_kmeans(spark: SparkSession, data_dir: str, zones: int = 6) -> DataFrame:
    """Assign each pickup to a zone by running k-means on the coordinates across all time slots."""
    pickups = read_pickups(spark, data_dir)
    return (
        kmeans(pickups, "lat", "lon", [zones])
        .assign(pickups)
        .select("pickup_id", "zone", "centre_lat", "centre_lon")
    )


def pickup_hot_zones_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, zones: int = 6
) -> DataFrame:
    """Return the k-means zones per weekday and hour, and write ``zoned_pickups`` partitioned by weekday."""
    pickups = read_pickups(spark, data_dir)
    clustering = kmeans(pickups, "lat", "lon", [zones], SLOT_KEYS)
    assignments = clustering.assign(pickups).select(*pickups.columns, "zone")
    JobOutput(spark, "pickup_hot_zones_kmeans", output_dir).table(
        "zoned_pickups", assignments, ["weekday"]
    )
    return clustering.zones().selectExpr(
        *SLOT_KEYS,
        "zone",
        "centre_lat",
        "centre_lon",
        "size AS pickups",
        "group_size AS slot_pickups",
        "cost",
    )


def pickup_elbow_curve(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = range(1, 11)
) -> DataFrame:
    """Compute the elbow curve: the within-cluster sum of squares (``wcss``) for each k."""
    return _zones_for_feasible_k(
        kmeans(read_pickups(spark, data_dir), "lat", "lon", ks)
    )


def pickup_silhouette_curve(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = range(3, 8)
) -> DataFrame:
    """Compute the mean silhouette score over all pickups for each k; higher means better-separated clusters."""
    clustering = kmeans(read_pickups(spark, data_dir), "lat", "lon", ks)
    return (
        _zones_for_feasible_k(clustering)
        .drop("wcss")
        .join(clustering.silhouettes(), "k")
    )


def pickup_dbscan(
    spark: SparkSession, data_dir: str, eps: float = 0.003, min_pickups: int = 500
) -> DataFrame:
    """Cluster pickups with DBSCAN across all time slots. Noise points are assigned cluster -1."""
    points = read_pickups(spark, data_dir).select("pickup_id", "lat", "lon")
    return dbscan(points, "pickup_id", "lat", "lon", eps, min_pickups).drop(
        "lat", "lon"
    )


def pickup_hot_zones_dbscan(
    spark: SparkSession, data_dir: str, eps: float = 0.01, min_pickups: int = 15
) -> DataFrame:
    """Find dense zones of any shape per weekday and hour with DBSCAN. Noise points are assigned cluster -1."""
    points = read_pickups(spark, data_dir).drop("pickup_time")
    return dbscan(points, "pickup_id", "lat", "lon", eps, min_pickups, SLOT_KEYS).drop(
        "lat", "lon"
    )


def pickup_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the DBSCAN cluster count, largest cluster and noise share per weekday and hour."""
    return cluster_summary(pickup_hot_zones_dbscan(spark, data_dir), SLOT_KEYS).select(
        *SLOT_KEYS,
        slot_label(*SLOT_KEYS).alias("slot_label"),
        F.col("points").alias("pickups"),
        "clusters",
        "largest_cluster",
        "noise",
        percent(F.col("noise"), F.col("points")).alias("noise_pct"),
    )


def _zones_for_feasible_k(clustering: KMeansResult) -> DataFrame:
    """Return the zones for each k that has enough distinct points to form k clusters."""
    return (
        clustering.zones()
        .where("zone_count = k")
        .selectExpr(
            "k",
            "zone",
            "centre_lat",
            "centre_lon",
            "size AS pickups",
            "group_size AS total_pickups",
            "group_cost AS wcss",
        )
    )
