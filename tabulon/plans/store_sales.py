"""Weekly store sales prediction from store, calendar and economic features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.dates import calendar_parts, is_federal_holiday, parse_date
from tabulon.learning.linear import LeastSquares
from tabulon.learning.moments import cohort_moments
from tabulon.learning.preparation import ORDINAL, ONE_HOT_DROP_FIRST, Preprocessor
from tabulon.learning.problems import Problem
from tabulon.learning.selection import RidgeCrossValidator, best_score_index
from tabulon.learning.trees import RandomForest
from tabulon.operators.cleaning import (
    find_constant_columns,
    drop_constant_columns,
    passes_all,
    filter_sigma_outliers,
    funnel_count_aggregates,
)
from tabulon.operators.correlation import correlation_matrix
from tabulon.operators.reshaping import to_long
from tabulon.operators.sampling import split_random
from tabulon.runtime import materialize_with_metrics, run_concurrently, spread
from tabulon.sources.delimited import Dialect, read_csv
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import literal_table, nan_to_null, read_table

ECONOMIC_COLUMNS = ["temperature", "fuel_price", "cpi", "unemployment"]
CALENDAR_COLUMNS = ["year", "month", "day"]
SALES_PROBLEM = Problem(
    "weekly_sales", [*ECONOMIC_COLUMNS, *CALENDAR_COLUMNS], ["store", "holiday_flag"]
)

TEST_SHARE = 0.2
FOLD_COUNTS = range(3, 25)
DEFAULT_ALPHA = 1.0
ALPHA_HUNDREDTHS = (*range(15), 50, 100)

REPORT_SCHEMA = """
    report_id bigint, store double, week_date string, weekly_sales double, holiday_flag double,
    temperature double, fuel_price double, cpi double, unemployment double
"""


def prepare_reports(reports: DataFrame, output: JobOutput) -> DataFrame:
    """Drop reports missing sales or a date, impute holiday flags, remove outliers and split into train and test.

    Reports the row count after each rule, each column's outlier bounds and any constant features.
    """
    rules = {"has_sales": F.isnotnull("weekly_sales"), "has_date": F.isnotnull("date")}
    parsed, row_counts = materialize_with_metrics(
        reports.withColumn("date", parse_date("week_date", "dd-MM-yyyy")).withColumn(
            "holiday_flag",
            F.coalesce("holiday_flag", is_federal_holiday("date").cast("double")),
        ),
        **dict(zip(["read", *rules], funnel_count_aggregates(rules))),
    )
    inliers, ranges = filter_sigma_outliers(
        parsed.where(passes_all(rules)), ECONOMIC_COLUMNS
    )
    enriched = inliers.withColumns(calendar_parts("date", *CALENDAR_COLUMNS, "weekday"))
    split, constant_features, final_count = run_concurrently(
        output.spark,
        lambda: split_random(enriched, "report_id", {"test": TEST_SHARE}),
        lambda: find_constant_columns(
            enriched, [*SALES_PROBLEM.numbers, *SALES_PROBLEM.categories, "weekday"]
        ),
        enriched.count,
    )
    inlier_counts = [*(stats["rows_before"] for stats in ranges[1:]), final_count]
    output.report(
        "rows_left",
        row_counts
        | {f"usual_{name}": n for name, n in zip(ECONOMIC_COLUMNS, inlier_counts)},
    )
    output.report("kept_ranges", ranges)
    output.report("constant_features", constant_features)
    return split.select(
        "report_id",
        "split",
        "store",
        *CALENDAR_COLUMNS,
        "holiday_flag",
        "weekly_sales",
        *ECONOMIC_COLUMNS,
    )


def store_sales_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cleaned weekly reports with date features and a train/test split column."""
    reports = spread(read_table(spark, data_dir, "store_weeks"))
    return prepare_reports(reports, JobOutput(spark, "store_sales_prepare", output_dir))


def store_sales_drop_constants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop constant features from the cleaned reports and unpivot to one row per report and feature.

    Writes the ``narrowed`` table and reports the ``dropped`` features with their values.
    """
    output = JobOutput(spark, "store_sales_drop_constants", output_dir)
    weekday = F.weekday(F.make_date(*CALENDAR_COLUMNS))
    reports = store_sales_prepare(spark, data_dir, output.folder).withColumn(
        "weekday", weekday
    )
    features = [*SALES_PROBLEM.categories, *SALES_PROBLEM.numbers, "weekday"]
    pruned, dropped = drop_constant_columns(
        reports.select("report_id", "split", "weekly_sales", *features), features
    )
    output.report("dropped", dropped)
    remaining = [name for name in features if name not in dropped]
    unpivoted = to_long(
        output.table("narrowed", pruned), remaining, "double", ["report_id"]
    )
    return unpivoted.withColumnRenamed("column_name", "feature")


def forecast_from_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Clean weekly report CSV files and return least-squares sales predictions with R-squared per split."""
    output = JobOutput(spark, "store_sales_forecast", output_dir)
    reports = prepare_reports(
        nan_to_null(read_csv(spark, path, REPORT_SCHEMA, Dialect(multiline=multiline))),
        output,
    )
    scored = SALES_PROBLEM.fit(
        _train(reports), LeastSquares(), ONE_HOT_DROP_FIRST
    ).transform(reports)
    r2 = SALES_PROBLEM.score_by_split(scored)
    split_r2 = (
        F.when(F.col("split") == "train", r2.get("train"))
        .otherwise(r2.get("test"))
        .cast("double")
    )
    return scored.select(
        "report_id", "split", "weekly_sales", "prediction", split_r2.alias("split_r2")
    )


def store_sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored reports as CSV and predict weekly sales from those files with a linear model."""
    output = JobOutput(spark, "store_sales_forecast", output_dir)
    csv_path = output.csv(
        "weekly_reports", spread(read_table(spark, data_dir, "store_weeks"))
    )
    return forecast_from_csv(spark, csv_path, output.folder, multiline=True)


def store_sales_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the sales, holiday, date and economic columns in the cleaned reports."""
    return correlation_matrix(
        store_sales_prepare(spark, data_dir),
        ["weekly_sales", "holiday_flag", *SALES_PROBLEM.numbers],
    )


def store_sales_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients, ranked by magnitude."""
    model = SALES_PROBLEM.fit(
        _train(store_sales_prepare(spark, data_dir)), LeastSquares(), ONE_HOT_DROP_FIRST
    )
    return literal_table(
        spark,
        model.ranked_features(),
        "feature string, coefficient double, importance_rank int",
    )


def store_sales_fold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ridge model's cross-validated R-squared for 3 to 24 folds and flag the best fold count."""
    _, validator = _ridge_validation(store_sales_prepare(spark, data_dir))
    scores = [validator.scores(folds, DEFAULT_ALPHA) for folds in FOLD_COUNTS]
    best_folds = FOLD_COUNTS[best_score_index(score.mean for score in scores)]
    rows = [
        (folds, score.mean, score.deviation, folds == best_folds)
        for folds, score in zip(FOLD_COUNTS, scores)
    ]
    return literal_table(
        spark, rows, "folds int, mean_r2 double, std_r2 double, is_best boolean"
    )


def store_sales_ridge_grid(
    spark: SparkSession,
    data_dir: str,
    alpha_hundredths: Sequence[int] = ALPHA_HUNDREDTHS,
) -> DataFrame:
    """Grid-search ridge penalties at the best fold count, returning cross-validated and refit train/test R-squared."""
    reports = store_sales_prepare(spark, data_dir)
    preprocessor, validator = _ridge_validation(reports)
    test = preprocessor.transform(reports.where("split = 'test'"))
    (test_moments,) = cohort_moments(
        test.selectExpr("features", "weekly_sales AS label", "1D AS weight"),
        preprocessor.width,
    )
    best_folds = FOLD_COUNTS[
        best_score_index(
            validator.scores(folds, DEFAULT_ALPHA).mean for folds in FOLD_COUNTS
        )
    ]
    rows = []
    for hundredths in sorted(alpha_hundredths):
        refit = validator.whole.ridge(hundredths / 100)
        mean_r2 = validator.scores(best_folds, hundredths / 100).mean
        rows.append(
            (
                hundredths,
                best_folds,
                mean_r2,
                validator.whole.r2(*refit),
                test_moments.r2(*refit),
            )
        )
    best_index = best_score_index(row[2] for row in rows)
    return literal_table(
        spark,
        [(*row, index == best_index) for index, row in enumerate(rows)],
        "alpha_hundredths int, folds int, mean_r2 double, train_r2 double, test_r2 double, is_best boolean",
    )


def store_sales_randomized_trees(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Predict sales with a random forest that samples features at each split and does not bootstrap rows."""
    reports = store_sales_prepare(spark, data_dir)
    forest = RandomForest(
        trees=trees, depth=7, bins=32, resample=False, features_per_split="0.5"
    )
    scored = SALES_PROBLEM.fit(_train(reports), forest, ORDINAL).transform(reports)
    return scored.select("report_id", "split", "weekly_sales", "prediction")


def _train(reports: DataFrame) -> DataFrame:
    return reports.where("split = 'train'")


def _ridge_validation(reports: DataFrame) -> tuple[Preprocessor, RidgeCrossValidator]:
    preprocessor = SALES_PROBLEM.preparation(_train(reports), ONE_HOT_DROP_FIRST)
    train = preprocessor.transform(_train(reports)).withColumnRenamed(
        "weekly_sales", "label"
    )
    return preprocessor, RidgeCrossValidator(
        train, "report_id", preprocessor.width, FOLD_COUNTS
    )
