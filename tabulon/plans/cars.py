"""Daily car rental pricing: train models on listings and serve quotes from the saved model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import nested_literal, first_match
from tabulon.learning.adaptive_regression import AdaptiveRegression
from tabulon.learning.base import TrainingData, FittedModel, Learner
from tabulon.learning.ensembles import (
    Stacking,
    with_out_of_fold_outputs,
    with_member_outputs,
    with_outputs,
)
from tabulon.learning.layout import to_dense
from tabulon.learning.linear import ElasticNet, Huber, LeastSquares, Tweedie
from tabulon.learning.metrics import class_scores, confusion_counts, regression_scores
from tabulon.learning.preparation import ORDINAL, ONE_HOT, MINMAX, Preprocessor
from tabulon.learning.problems import Problem, TableModel
from tabulon.learning.selection import SearchResult, expand_grid, grid_search
from tabulon.learning.store import is_saved, load_model, save_model
from tabulon.learning.trees import BoostedTrees, DecisionTree, RandomForest, leaf_sizes
from tabulon.operators.cleaning import filter_funnel, passes_all
from tabulon.operators.correlation import correlation_matrix
from tabulon.operators.neighbours import mean_label, nearest_neighbours
from tabulon.operators.requests import validate_requests
from tabulon.operators.reshaping import to_long
from tabulon.operators.sampling import split_random, with_folds
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import (
    collect_bounded,
    map_concurrently,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    spread,
)
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import literal_table, read_table

PRICE = "rental_price_per_day"
NUMERIC_COLUMNS = ["mileage", "engine_power"]
TEXT_COLUMNS = ["model_key", "fuel", "paint_color", "car_type"]
OPTION_COLUMNS = [
    "private_parking_available",
    "has_gps",
    "has_air_conditioning",
    "automatic_car",
    "has_connect",
    "has_speed_regulator",
    "winter_tires",
]
REQUEST_FIELDS = (
    dict.fromkeys(TEXT_COLUMNS, "string")
    | dict.fromkeys(NUMERIC_COLUMNS, "double")
    | dict.fromkeys(OPTION_COLUMNS, "boolean")
)

PRICING_PROBLEM = Problem("price", NUMERIC_COLUMNS, [*TEXT_COLUMNS, *OPTION_COLUMNS])
TEST_SHARE = 0.2
FOLDS = 3
MAX_KNOWN_VALUES = 100_000
MAX_BODY_TYPES = 2_000

# Listings outside these ranges are treated as data entry errors.
CLEANING_RULES = {
    "positive_mileage": "mileage > 0",
    "plausible_mileage": "mileage <= 800000",
    "enough_power": "engine_power > 50",
    "plausible_power": "engine_power < 400",
    "plausible_price": f"{PRICE} < 300",
}

# Regularization hyperparameter grids and the base learners they are applied to.
FOREST_GRID = {"min_leaf": (1, 2, 5), "min_split": (2, 4, 8)}
BOOSTED_GRID = {"min_leaf": (1, 2, 5), "min_gain": (0, 1, 2, 5)}
DEEP_FOREST = RandomForest(trees=10, depth=10, bins=32)
DEEP_BOOSTING = BoostedTrees(rounds=10, depth=6, bins=32)


def read_valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings that pass every cleaning rule, renaming the target column to ``price``."""
    return read_table(
        spark, data_dir, "car_listings", where=passes_all(_cleaning_conditions())
    ).withColumnRenamed(PRICE, "price")


def split_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid listings with a train/test ``split`` column."""
    return spread(
        split_random(
            read_valid_listings(spark, data_dir), "car_id", {"test": TEST_SHARE}
        )
    )


@dataclass(frozen=True)
class PricePredictor:
    """A price model and the allowed values of each categorical field."""

    model: TableModel
    known: dict[str, list[str]]

    def quote(self, requests: DataFrame) -> DataFrame:
        """Score batch or streaming ``(request_id, body)`` requests, giving each an HTTP-like ``status``.

        The status is 422 for a schema violation, 406 for an unknown category, and 200 for a successful prediction.
        """
        unknown_field = first_match(
            [
                (
                    ~F.array_contains(
                        nested_literal(self.known[name], "array<string>"), F.col(name)
                    ),
                    name,
                )
                for name in TEXT_COLUMNS
            ]
        )
        parsed_df = validate_requests(
            requests.select("request_id", "body"), "body", REQUEST_FIELDS
        )
        validated_df = parsed_df.withColumn(
            "unknown_field", F.when(F.isnull("error"), unknown_field)
        )
        status = first_match(
            [(F.isnotnull("error"), 422), (F.isnotnull("unknown_field"), 406)], 200
        )
        return self.model.transform(validated_df).select(
            "request_id",
            status.alias("status"),
            "unknown_field",
            F.when(status == 200, F.bround("prediction", 2)).alias("prediction"),
            F.coalesce(
                "error", F.concat(F.lit("no listing has this "), "unknown_field")
            ).alias("error"),
        )


def car_price_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (2, 4),
    rounds: Sequence[int] = (20, 40),
) -> DataFrame:
    """Tune boosted trees by cross-validation, save the best as ``model``, and score with the reloaded copy.

    Reports the cleaning funnel, each candidate's score, and R-squared compared with a least-squares baseline.
    """
    output = JobOutput(spark, "car_price_train", output_dir)
    listings = materialize(split_listings(spark, data_dir))
    preprocessor, training_data = _prepare_cv_folds(listings, FOLDS)
    candidates = expand_grid(
        BoostedTrees(min_leaf=5, bins=32), depth=depths, rounds=rounds
    )
    search, baseline, known_values, _ = run_concurrently(
        spark,
        lambda: grid_search(candidates, training_data, FOLDS, "r2"),
        lambda: _least_squares_scores(listings),
        lambda: _known_values(listings),
        lambda: output.report("cleaning", car_filter_funnel(spark, data_dir)),
    )
    cv_results = zip(search.candidates, search.scores)
    output.report(
        "settings",
        [
            dict(depth=candidate.depth, rounds=candidate.rounds, mean_r2=score.mean)
            for candidate, score in cv_results
        ],
    )

    save_model(
        spark,
        PricePredictor(TableModel(preprocessor, search.model), known_values),
        output.path("model"),
    )
    best = search.candidates[search.best]
    scored_df = load_model(spark, output.path("model")).model.transform(listings)
    predictions = materialize(
        scored_df.select("car_id", "split", "price", "prediction")
    )
    output.report(
        "r2",
        {
            "boosted_trees": PRICING_PROBLEM.score_by_split(predictions),
            "least_squares": baseline,
        },
    )
    return predictions.withColumns(
        {"depth": F.lit(best.depth), "rounds": F.lit(best.rounds)}
    )


def load_or_train_predictor(
    output: JobOutput, data_dir: str, model_dir: str | None
) -> PricePredictor:
    """Load the model that ``car_price_train`` saved in ``model_dir``, or run that job first if it is None.

    A model already trained in the job's output directory is reused, even if the listings have since changed.
    """
    if model_dir is None and not is_saved(
        output.spark, output.path("training", "model")
    ):
        car_price_train(output.spark, data_dir, output.path("training"))
    return load_model(output.spark, model_dir or output.path("training", "model"))


def car_price_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return a price or error status for each deduplicated car request. Writes failed requests to ``rejects``."""
    output = JobOutput(spark, "car_price_quotes", output_dir)
    requests = (
        read_table(spark, data_dir, "quote_requests")
        .where("service = 'car'")
        .select("request_id", "body")
    )
    quotes = materialize(
        load_or_train_predictor(output, data_dir, model_dir).quote(requests.distinct())
    )
    output.table(
        "rejects", quotes.where("status != 200").select("request_id", "status", "error")
    )
    return quotes.drop("error")


def car_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings removed by each cleaning rule."""
    return filter_funnel(
        read_table(spark, data_dir, "car_listings"), _cleaning_conditions()
    )


def car_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of price, mileage, engine power and options over the valid listings."""
    return correlation_matrix(
        spread(read_valid_listings(spark, data_dir)),
        [*NUMERIC_COLUMNS, *OPTION_COLUMNS, "price"],
    )


def car_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of a least-squares price model, largest effect first."""
    model = PRICING_PROBLEM.fit(
        _train(split_listings(spark, data_dir)), LeastSquares(), MINMAX
    )
    return literal_table(
        spark,
        model.ranked_features(),
        "feature string, coefficient double, importance_rank int",
    )


def car_price_forest_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (2, 6, 10),
    trees: Sequence[int] = (10, 20),
) -> DataFrame:
    """Grid-search random forests, comparing train and validation scores. Writes the best model's ``predictions``."""
    listings = materialize(split_listings(spark, data_dir))
    preprocessor, training_data = _prepare_cv_folds(listings, FOLDS)
    candidates = expand_grid(
        RandomForest(bins=32), depth=sorted(depths), trees=sorted(trees)
    )
    search = grid_search(candidates, training_data, FOLDS, "r2", score_fitted=True)
    scored_df = (
        TableModel(preprocessor, search.model)
        .transform(listings)
        .select("car_id", "split", "price", "prediction")
    )
    predictions = JobOutput(spark, "car_price_forest_grid", output_dir).table(
        "predictions", scored_df
    )
    test_r2 = PRICING_PROBLEM.score_by_split(predictions).get("test")
    rows = [
        (
            candidate.depth,
            candidate.trees,
            score.mean,
            score.fitted_mean,
            i == search.best,
            test_r2 if i == search.best else None,
        )
        for i, (candidate, score) in enumerate(zip(search.candidates, search.scores))
    ]
    return literal_table(
        spark,
        rows,
        "depth int, trees int, mean_r2 double, mean_fit_r2 double, is_best boolean, test_r2 double",
    )


def tune_tree_regularization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest_grid: Mapping[str, Sequence[float]] = FOREST_GRID,
    boosted_grid: Mapping[str, Sequence[float]] = BOOSTED_GRID,
) -> DataFrame:
    """Cross-validate random forests and boosted trees, reporting scores and tree sizes for each candidate.

    Either grid may vary ``depth``, ``min_leaf``, ``min_split`` and ``min_gain``, and ``trees`` or ``rounds``. The best
    candidate of each model type is refitted, and the ``predictions`` of both are written.
    """
    listings = materialize(split_listings(spark, data_dir))
    preprocessor, training_data = _prepare_cv_folds(listings, FOLDS)
    search_spaces = {
        "forest": (DEEP_FOREST, forest_grid),
        "boosted": (DEEP_BOOSTING, boosted_grid),
    }

    def tune(name: str) -> SearchResult:
        learner, param_grid = search_spaces[name]
        candidates = expand_grid(
            learner, **{param: sorted(values) for param, values in param_grid.items()}
        )
        return grid_search(
            candidates,
            training_data,
            FOLDS,
            "r2",
            score_fitted=True,
            inspect=partial(leaf_sizes, spark),
        )

    searches = dict(zip(search_spaces, map_concurrently(spark, tune, search_spaces)))
    scored_df = _predict_by_model(
        preprocessor.transform(listings),
        {name: search.model for name, search in searches.items()},
    )
    predictions = JobOutput(spark, "car_price_overfit_control", output_dir).table(
        "predictions", scored_df
    )
    test_df = predictions.where("split = 'test'").withColumnRenamed("price", "label")
    test_r2 = dict(
        regression_scores(test_df, ["model"]).select("model", "r2").collect()
    )
    rows = []
    for name, search in searches.items():
        for i, (candidate, score) in enumerate(zip(search.candidates, search.scores)):
            tree_leaf_sizes = [
                sizes for fold_trees in score.findings for sizes in fold_trees
            ]
            leaf_stats = (
                (
                    fmean(map(len, tree_leaf_sizes)),
                    round(min(map(min, tree_leaf_sizes))),
                )
                if tree_leaf_sizes
                else (None, None)
            )
            num_trees = candidate.trees if name == "forest" else candidate.rounds
            is_best = i == search.best
            params = (
                name,
                candidate.depth,
                num_trees,
                candidate.min_leaf,
                candidate.min_split,
                candidate.min_gain,
            )
            selection_result = (is_best, test_r2.get(name) if is_best else None)
            rows.append(
                (*params, score.mean, score.fitted_mean, *leaf_stats, *selection_result)
            )
    return literal_table(
        spark,
        rows,
        """model string, depth int, trees int, min_leaf int, min_split int, min_gain double, mean_r2 double,
        mean_fit_r2 double, mean_leaves double, smallest_leaf bigint, is_best boolean, test_r2 double""",
    )


def car_price_overfit_control(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how minimum leaf size, split size and gain affect overfitting in deep forests and boosted trees."""
    cv_results = tune_tree_regularization(spark, data_dir, output_dir)
    return cv_results.drop("depth", "trees").withColumn(
        "min_gain", F.col("min_gain").cast("int")
    )


def car_price_adaptive_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rounds: int = 50
) -> DataFrame:
    """Predict prices with AdaBoost regression (the weighted median of shallow trees). Reports ``scores``."""
    listings = materialize(split_listings(spark, data_dir))
    scored_df = PRICING_PROBLEM.fit(
        _train(listings), AdaptiveRegression(rounds), ORDINAL
    ).transform(listings)
    predictions = materialize(
        scored_df.select("car_id", "split", "price", "tree_predictions", "prediction")
    )
    scores = PRICING_PROBLEM.scores(predictions).drop("adjusted_r2")
    JobOutput(spark, "car_price_adaptive_boosting", output_dir).report("scores", scores)
    return predictions


def car_price_penalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with sparse and robust linear models: lasso, elastic net and Huber."""
    learners = {
        "lasso": ElasticNet(l1_ratio=1.0),
        "elastic_net": ElasticNet(l1_ratio=0.5),
        "huber": Huber(),
    }
    return _fit_and_predict(split_listings(spark, data_dir), learners)


def car_price_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict strictly positive prices with Poisson, Gamma and Tweedie regression."""
    learners = {
        "poisson": Tweedie(power=1.0),
        "gamma": Tweedie(power=2.0),
        "tweedie": Tweedie(power=1.5),
    }
    return _fit_and_predict(
        split_listings(spark, data_dir).where("price > 0"), learners
    )


def car_price_stacking(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Ensemble three price models by stacking (least squares on out-of-fold predictions) and by averaging."""
    base_learners = {
        "ridge": LeastSquares(alpha=1.0),
        "tree": DecisionTree(depth=7, min_leaf=10, bins=32),
        "forest": RandomForest(depth=7, trees=10, min_leaf=5, bins=32),
    }
    listings = materialize(split_listings(spark, data_dir))
    train_df = with_folds(_train(listings), "car_id", folds)
    preprocessor, training_data = PRICING_PROBLEM.prepare(
        train_df, ONE_HOT, fold="fold"
    )
    stacking = Stacking(list(base_learners.values()), LeastSquares(), folds)
    ensemble, fold_models = stacking.fit_with_folds(training_data)
    test_outputs = with_member_outputs(
        preprocessor.transform(listings.where("split = 'test'")), ensemble.members, 0
    )
    outputs = (
        with_out_of_fold_outputs(preprocessor.transform(train_df), fold_models, 0)
        .drop("fold")
        .unionByName(test_outputs)
    )
    return ensemble.combine(outputs).selectExpr(
        "car_id",
        "split",
        "price",
        *(f"member_outputs[{i}] AS {name}" for i, name in enumerate(base_learners)),
        "prediction AS stacked",
        "(member_outputs[0] + member_outputs[1] + member_outputs[2]) / 3 AS averaged",
    )


def car_price_neighbours_approx(
    spark: SparkSession, data_dir: str, k: int = 5, epsilon: float = 0.1
) -> DataFrame:
    """Predict test prices from ``k`` approximate neighbours within ``1 + epsilon`` times the true k-th distance."""
    listings = materialize(split_listings(spark, data_dir))
    preprocessor = PRICING_PROBLEM.preparation(_train(listings), ONE_HOT)
    points = to_dense(preprocessor.transform(listings), preprocessor.width)
    points = points.selectExpr("car_id AS id", "features", "price AS label", "split")
    neighbours = nearest_neighbours(
        points.where("split = 'test'"), _train(points), k, epsilon
    )
    ranked_df = neighbours.select(
        "id",
        "label",
        mean_label().alias("prediction"),
        F.posexplode("neighbours").alias("at", "own"),
    )
    return ranked_df.selectExpr(
        "id AS car_id",
        "at + 1 AS neighbour_rank",
        "own.id AS neighbour_id",
        "own.distance",
        "label AS price",
        "prediction",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baselines a price model must beat: the global mean price and the mean price per make."""
    listings = split_listings(spark, data_dir).selectExpr(
        "split", "model_key", "price AS label"
    )
    make_stats, global_stats = materialize_with_metrics(
        _train(listings)
        .groupBy("model_key")
        .agg(F.sum("label").alias("total"), F.count("*").alias(KEY_COUNT_COLUMN)),
        makes=F.count("model_key"),
        mean=F.sum("total") / F.sum(KEY_COUNT_COLUMN),
    )
    predictions = (
        join_summary(
            listings,
            make_stats.withColumn(
                "make_mean", F.col("total") / F.col(KEY_COUNT_COLUMN)
            ),
            ["model_key"],
            "left",
        )
        .withColumns(
            {
                "mean": F.lit(global_stats["mean"]).cast("double"),
                "makes": F.lit(global_stats["makes"]).cast("int"),
            }
        )
        .selectExpr(
            "split",
            "label",
            "stack(2, 'mean', 0, mean, 'make_mean', makes, coalesce(make_mean, mean)) AS (model, p, prediction)",
        )
    )
    scores = regression_scores(predictions, ["model", "split", "p"], F.col("p"))
    return scores.select("model", "split", "n", "p", "rmse", "r2", "adjusted_r2")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify body types by nearest centroid on power and price; return the full matrix with per-class F1."""
    listings = split_listings(spark, data_dir).dropna(subset="car_type")
    is_train = F.col("split") == "train"
    class_means = listings.groupBy(F.col("car_type").alias("name")).agg(
        *(
            F.avg(F.when(is_train, F.col(feature))).alias(feature)
            for feature in ("engine_power", "price")
        )
    )
    class_rows = [
        row.asDict()
        for row in collect_bounded(class_means, MAX_BODY_TYPES, "body types")
    ]
    centroids = nested_literal(
        [row for row in class_rows if row["price"] is not None],
        f"array<{class_means.schema.simpleString()}>",
    )

    def build_distance_struct(centroid: Column) -> Column:
        power_diff, price_diff = (
            F.col(feature) - centroid[feature] for feature in ("engine_power", "price")
        )
        return F.struct(
            power_diff * power_diff + price_diff * price_diff,
            centroid["name"].alias("name"),
        )

    prediction = F.array_min(F.transform(centroids, build_distance_struct))["name"]
    counts = confusion_counts(
        listings.where(~is_train).select(
            F.col("car_type").alias("label"), prediction.alias("prediction")
        )
    )
    class_names = [row["name"] for row in class_rows]
    class_pairs = literal_table(spark, zip(class_names), "label string").withColumn(
        "prediction", F.explode(nested_literal(class_names, "array<string>"))
    )
    matrix = (
        class_pairs.join(counts, ["label", "prediction"], "left")
        .join(class_scores(counts), "label", "left")
        .fillna(0)
    )
    return matrix.selectExpr(
        "label AS actual", "prediction AS predicted", "weight AS n", "f1 AS actual_f1"
    )


def _cleaning_conditions() -> dict[str, Column]:
    return {name: F.expr(rule) for name, rule in CLEANING_RULES.items()}


def _train(listings: DataFrame) -> DataFrame:
    return listings.where("split = 'train'")


def _prepare_cv_folds(
    listings: DataFrame, folds: int
) -> tuple[Preprocessor, TrainingData]:
    """Assign the training rows to contiguous folds and ordinal-encode them for tree models."""
    return PRICING_PROBLEM.prepare(
        with_folds(_train(listings), "car_id", folds), ORDINAL, fold="fold"
    )


def _least_squares_scores(listings: DataFrame) -> dict[str, float | None]:
    model = PRICING_PROBLEM.fit_in_place(_train(listings), LeastSquares(), ONE_HOT)
    return PRICING_PROBLEM.score_by_split(model.transform(listings))


def _known_values(listings: DataFrame) -> dict[str, list[str]]:
    distinct_values = to_long(listings, TEXT_COLUMNS, "string").dropna().distinct()
    rows = collect_bounded(
        distinct_values, MAX_KNOWN_VALUES, "makes, fuels, colours and body types"
    )
    return {
        name: sorted(row.value for row in rows if row.column_name == name)
        for name in TEXT_COLUMNS
    }


def _fit_and_predict(listings: DataFrame, learners: Mapping[str, Learner]) -> DataFrame:
    preprocessor, training_data = PRICING_PROBLEM.prepare(_train(listings), ONE_HOT)
    models = map_concurrently(
        listings.sparkSession,
        lambda learner: learner.fit(training_data),
        learners.values(),
    )
    return _predict_by_model(
        preprocessor.transform(listings), dict(zip(learners, models))
    )


def _predict_by_model(
    features_df: DataFrame, models: Mapping[str, FittedModel]
) -> DataFrame:
    scored_df = with_outputs(
        features_df, list(models.values()), F.col("prediction"), "predictions"
    )
    model_predictions = F.explode(
        F.map_from_arrays(F.lit(list(models)), "predictions")
    ).alias("model", "prediction")
    return scored_df.select("*", model_predictions).select(
        "model", "car_id", "split", "price", "prediction"
    )
