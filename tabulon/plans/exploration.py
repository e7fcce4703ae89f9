"""Exploratory table profiling and two feature preprocessing presets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.learning.preparation import MINMAX, STANDARD, PreprocessingConfig
from tabulon.learning.store import save_model
from tabulon.operators.distributions import box_plot_stats
from tabulon.operators.ordering import desc_nulls_last, page, asc_nulls_last
from tabulon.operators.profiling import (
    count_values,
    describe,
    describe_approx,
    profile_columns,
)
from tabulon.operators.reshaping import column_roles
from tabulon.operators.sampling import split_random
from tabulon.plans.cars import PRICE, PRICING_PROBLEM, TEST_SHARE
from tabulon.runtime import spread
from tabulon.sources.delimited import Dialect, read_csv_inferred
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table


def profile_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = True,
) -> DataFrame:
    """Profile any CSV with a header: shape, column roles, null counts, distinct counts and cardinality."""
    return profile_columns(
        read_csv_inferred(
            spark, path, Dialect(separator, encoding, multiline=multiline)
        )
    )


def csv_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the car listings as CSV and profile the exported files using schema inference."""
    listings = spread(read_table(spark, data_dir, "car_listings"))
    return profile_csv(
        spark, JobOutput(spark, "csv_profile", output_dir).csv("listings", listings)
    )


def describe_table(
    spark: SparkSession, data_dir: str, table: str = "car_listings", key: str = "car_id"
) -> DataFrame:
    """Compute exact summary statistics for every column except the key."""
    return describe(read_table(spark, data_dir, table).drop(key))


def describe_table_approx(
    spark: SparkSession, data_dir: str, table: str = "ride_pickups"
) -> DataFrame:
    """Profile a large table in a single scan, using approximate quartiles and distinct counts."""
    return describe_approx(spread(read_table(spark, data_dir, table)))


def value_counts(
    spark: SparkSession, data_dir: str, table: str = "car_listings"
) -> DataFrame:
    """Count the values of each categorical column, including nulls, ranked by descending frequency."""
    df = read_table(spark, data_dir, table)
    return count_values(df, column_roles(df)[1])


def box_stats(
    spark: SparkSession, data_dir: str, table: str = "car_listings", key: str = "car_id"
) -> DataFrame:
    """Compute box plot statistics and outlier counts for numeric columns, to help choose cleaning thresholds."""
    df = read_table(spark, data_dir, table).drop(key)
    return box_plot_stats(df, column_roles(df)[0])


def sorted_page(
    spark: SparkSession, data_dir: str, limit: int = 1000, offset: int = 100
) -> DataFrame:
    """Return one page of car listings, sorted by descending price and then ascending mileage."""
    listings = read_table(spark, data_dir, "car_listings").select(
        "car_id", "model_key", "mileage", PRICE
    )
    sort_keys = [desc_nulls_last(PRICE), asc_nulls_last("mileage"), "car_id"]
    return page(listings, sort_keys, limit, offset, "row_position").select(
        "row_position", *listings.columns
    )


def features_standard_preset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize numeric listing features and encode categoricals (one-hot, or ordinal if high-cardinality)."""
    return _prepare_listing_features(
        JobOutput(spark, "features_standard_preset", output_dir), data_dir, STANDARD
    )


def features_minmax_preset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale numeric listing features to [0, 1] and one-hot encode categoricals, dropping the first category."""
    return _prepare_listing_features(
        JobOutput(spark, "features_minmax_preset", output_dir), data_dir, MINMAX
    )


def _prepare_listing_features(
    output: JobOutput, data_dir: str, config: PreprocessingConfig
) -> DataFrame:
    """Return one row per listing and input column, and write the feature vectors, names and fitted preprocessor."""
    priced_listings = read_table(output.spark, data_dir, "car_listings").dropna(
        subset=PRICE
    )
    listings = spread(split_random(priced_listings, "car_id", {"test": TEST_SHARE}))
    preprocessor = PRICING_PROBLEM.preparation(
        listings.where("split = 'train'"), config
    )
    save_model(output.spark, preprocessor, output.path("preparation"))
    output.report("feature_names", [feature.name for feature in preprocessor.features])
    output.table(
        "vectors",
        preprocessor.transform(listings).select("car_id", "split", "features"),
    )
    feature_values = preprocessor.entries(listings, ["car_id", "split"])
    return feature_values.select("car_id", "input_column", "split", "feature", "value")
