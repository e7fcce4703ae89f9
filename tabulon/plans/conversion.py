"""Predict newsletter conversion with classifiers for imbalanced data, evaluated by F1 score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import double_array_literal
from tabulon.learning.adaptive import AdaptiveBoosting
from tabulon.learning.base import Learner
from tabulon.learning.ensembles import Bagging, Voting, with_outputs
from tabulon.learning.generative import (
    CategoricalBayes,
    Discriminant,
    LinearDiscriminant,
)
from tabulon.learning.hinge import Hinge
from tabulon.learning.layout import weighted_sum
from tabulon.learning.linear import LinearClassifier, Logistic
from tabulon.learning.metrics import binary_scores, ranking_scores
from tabulon.learning.network import NeuralNet
from tabulon.learning.preparation import (
    ORDINAL,
    ONE_HOT_DROP_FIRST,
    ONE_HOT,
    PreprocessingConfig,
)
from tabulon.learning.problems import Problem, TableModel, as_binary
from tabulon.learning.trees import BoostedTrees, DecisionTree, RandomForest
from tabulon.operators.correlation import correlation_matrix
from tabulon.operators.distributions import class_conditional_distribution, shares
from tabulon.operators.sampling import split_random, with_folds
from tabulon.operators.summaries import apply_per_distinct
from tabulon.runtime import map_concurrently, materialize, run_concurrently, spread
from tabulon.sources.delimited import Dialect, read_csv
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table

CONVERSION_PROBLEM = Problem(
    "converted",
    ["new_user", "total_pages_visited", "age"],
    ["country", "traffic_source"],
    classes=2,
)
PAGES_ONLY_PROBLEM = Problem("converted", ["total_pages_visited"], classes=2)

TEST_SHARE = 0.1
FOLDS = 3

# Exclude older visitors: there are too few to train on and their ages are unreliable.
VALID_VISIT_CONDITION = "age < 56 AND converted IN (0, 1)"

# Heuristic: predict conversion when the page count exceeds this threshold.
PAGE_COUNT_THRESHOLD = 10

VISIT_SCHEMA = "visit_id bigint, country string, age int, new_user int, traffic_source string, total_pages_visited int"
LABELLED_SCHEMA = f"{VISIT_SCHEMA}, converted int"

BASE_COLUMNS = ["visit_id", "split", "converted"]
SCORED_COLUMNS = [*BASE_COLUMNS, "probability", "prediction"]


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all visits. Unlabelled visits have a null ``converted``."""
    return read_table(spark, data_dir, "site_visits")


def split_visits(
    visits: DataFrame, holdout_splits: Sequence[str] = ("test",)
) -> DataFrame:
    """Split valid visits, assigning 10% of each class to each holdout split and the rest to train."""
    return split_random(
        visits.where(VALID_VISIT_CONDITION),
        "visit_id",
        dict.fromkeys(holdout_splits, TEST_SHARE),
        "converted",
    )


def unlabelled(visits: DataFrame) -> DataFrame:
    """Return unlabelled visits as a separate split, without applying the age filter."""
    return visits.where("converted IS NULL").withColumn("split", F.lit("unlabelled"))


def train_rows(visits: DataFrame) -> DataFrame:
    """Return the visits in the training split."""
    return visits.where("split = 'train'")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified train/test split and assign stratified cross-validation folds to training rows."""
    visits = split_visits(read_visits(spark, data_dir)).select(
        "visit_id", "converted", "split"
    )
    train_with_folds = with_folds(train_rows(visits), "visit_id", FOLDS, "converted")
    return train_with_folds.unionByName(
        visits.where("split = 'test'"), allowMissingColumns=True
    )


def conversion_feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and the class-conditional distribution of each feature."""
    visits = read_visits(spark, data_dir).where(VALID_VISIT_CONDITION)
    distributions, class_balance = run_concurrently(
        spark,
        lambda: class_conditional_distribution(
            visits,
            [*CONVERSION_PROBLEM.numbers, *CONVERSION_PROBLEM.categories],
            "converted",
        ),
        lambda: shares(visits, ["converted"]).selectExpr(
            "converted", "n AS class_visits", "share_pct AS class_pct"
        ),
    )
    return distributions.join(class_balance, "converted").selectExpr(
        "column_name AS feature",
        "converted",
        "value AS feature_value",
        "n AS visits",
        "probability",
        "class_visits",
        "class_pct",
    )


def conversion_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric features and the conversion label."""
    return correlation_matrix(
        read_visits(spark, data_dir).where(VALID_VISIT_CONDITION),
        [*CONVERSION_PROBLEM.numbers, "converted"],
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the page-count heuristic, overall and per country."""
    metrics = binary_scores(
        _count_by_segment(spark, data_dir).withColumnRenamed("rule", "prediction"),
        ["segment"],
    )
    return metrics.select(
        "segment", "tp", "fp", "fn", "tn", "accuracy", "balanced_accuracy", "f1"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per segment for the raw and thresholded page count."""
    scored = _count_by_segment(spark, data_dir).unpivot(
        ["segment", "label", "weight"], ["pages", "rule"], "scorer", "score"
    )
    return ranking_scores(scored, "score", ["segment", "scorer"])


def submit_from_csv(
    spark: SparkSession,
    labelled_path: str,
    unlabelled_path: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Fit logistic regression on labelled visits from CSV, then score labelled and unlabelled visits.

    Writes the ``cleaned`` visits and the ``submission``, and reports the metrics and coefficients.
    """
    output = JobOutput(spark, "conversion_train_and_submit", output_dir)
    dialect = Dialect(multiline=multiline)
    cleaned = materialize(
        read_csv(spark, labelled_path, LABELLED_SCHEMA, dialect).where(
            VALID_VISIT_CONDITION
        )
    )
    visits, _ = run_concurrently(
        spark, lambda: split_visits(cleaned), lambda: output.csv("cleaned", cleaned)
    )
    model = CONVERSION_PROBLEM.fit(
        train_rows(visits), Logistic(alpha=0.0, tolerance=1e-7), ONE_HOT_DROP_FIRST
    )
    output.report(
        "coefficients",
        [
            dict(feature=name, coefficient=value)
            for name, value, _ in model.ranked_features()
        ],
    )
    unlabelled_visits = read_csv(
        spark, unlabelled_path, VISIT_SCHEMA, dialect
    ).withColumn("split", F.lit("unlabelled"))
    return _publish_submission(
        output,
        model.transform(
            visits.unionByName(unlabelled_visits, allowMissingColumns=True)
        ),
    )


def conversion_train_and_submit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export visits as CSV, train on the labelled visits and score the unlabelled ones."""
    output = JobOutput(spark, "conversion_train_and_submit", output_dir)
    visits = spread(read_visits(spark, data_dir))
    paths = run_concurrently(
        spark,
        lambda: output.csv("labelled", visits.where("converted IS NOT NULL")),
        lambda: output.csv(
            "unlabelled", visits.where("converted IS NULL").drop("converted")
        ),
    )
    return submit_from_csv(spark, *paths, output.folder, multiline=True)


def fit_baseline(
    visits: DataFrame, split_groups: Sequence[Sequence[str]]
) -> list[TableModel]:
    """Fit one page-count model per group of splits. All use imputation and scaling fitted on the training rows."""
    preprocessor, examples = PAGES_ONLY_PROBLEM.prepare(visits, ONE_HOT, split="split")

    def fit(split_names: Sequence[str]) -> TableModel:
        return TableModel(
            preprocessor,
            Logistic(tolerance=1e-18).fit(
                examples.where(F.col("split").isin(*split_names))
            ),
        )

    return map_concurrently(visits.sparkSession, fit, split_groups)


def conversion_baseline_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the single-feature baseline, refitting on train and test to score unlabelled visits."""
    all_visits = read_visits(spark, data_dir)
    visits = split_visits(all_visits)
    model, refit_model = fit_baseline(visits, [["train"], ["train", "test"]])
    scored = model.transform(visits).unionByName(
        refit_model.transform(unlabelled(all_visits))
    )
    return _publish_submission(
        JobOutput(spark, "conversion_baseline_logistic", output_dir), scored
    )


def conversion_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion with a random forest."""
    return _predict_probabilities(
        spark, data_dir, RandomForest(trees=95, depth=12, min_leaf=10), ORDINAL
    )


def conversion_randomized_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion with a forest that uses random feature subsets but no bootstrap sampling."""
    return _predict_probabilities(
        spark, data_dir, RandomForest(trees=100, min_leaf=10, resample=False), ORDINAL
    )


def conversion_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion with gradient-boosted trees."""
    return _predict_probabilities(
        spark, data_dir, BoostedTrees(rounds=20, depth=4, min_leaf=10), ORDINAL
    )


def conversion_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion with naive Bayes, treating all features as categorical and null as a category."""
    problem = Problem(
        "converted",
        [],
        [*CONVERSION_PROBLEM.numbers, *CONVERSION_PROBLEM.categories],
        classes=2,
    )
    return as_binary(
        _fit_and_score(spark, data_dir, CategoricalBayes(), ORDINAL, problem)
    ).select(SCORED_COLUMNS)


def conversion_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion with a small feed-forward neural network."""
    return _predict_probabilities(spark, data_dir, NeuralNet(), ONE_HOT)


def conversion_discriminant(
    spark: SparkSession, data_dir: str, shrinkage: float = 0.5
) -> DataFrame:
    """Predict conversion probabilities with linear, shrinkage and quadratic discriminant analysis."""
    learners = {
        "p_linear": Discriminant(),
        "p_shrunk": Discriminant(shrinkage=shrinkage),
        "p_quadratic": Discriminant("quadratic", shrinkage),
    }
    scored = _score_with_learners(
        spark, data_dir, list(learners.values()), ONE_HOT_DROP_FIRST
    )
    return scored.select(
        *BASE_COLUMNS,
        *(F.col("scores")[i].alias(name) for i, name in enumerate(learners)),
    )


def conversion_auto_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run linear discriminant analysis with estimated rather than tuned shrinkage, reported per class."""
    visits = split_visits(read_visits(spark, data_dir))
    fitted = CONVERSION_PROBLEM.fit(
        train_rows(visits), Discriminant(shrinkage="auto"), ONE_HOT_DROP_FIRST
    )
    shrinkage_by_class = (
        fitted.model.shrinkages if isinstance(fitted.model, LinearDiscriminant) else {}
    )
    shrinkage_columns = (
        F.lit(shrinkage_by_class.get(label)).cast("double").alias(f"shrinkage_{label}")
        for label in (0, 1)
    )
    return as_binary(fitted.transform(visits)).select(
        *SCORED_COLUMNS, *shrinkage_columns
    )


def conversion_top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = ("total_pages_visited", "country"),
) -> DataFrame:
    """Fit a hinge-loss classifier on ``features`` with median imputation, using labelled visits of any age.

    ``pages`` is the imputed page count. The ``f1`` report compares this model with one trained on all features.
    """
    if unknown := set(features) - {
        *CONVERSION_PROBLEM.numbers,
        *CONVERSION_PROBLEM.categories,
    }:
        raise ValueError(f"unknown features {sorted(unknown)}")
    labelled = read_visits(spark, data_dir).where("converted IN (0, 1)")
    visits = materialize(
        split_random(labelled, "visit_id", {"test": TEST_SHARE}, "converted")
    )
    numeric_columns = [name for name in CONVERSION_PROBLEM.numbers if name in features]
    categorical_columns = [
        name for name in CONVERSION_PROBLEM.categories if name in features
    ]
    subset_model, full_model = map_concurrently(
        spark,
        lambda problem: problem.fit(
            train_rows(visits),
            Hinge(),
            replace(ONE_HOT_DROP_FIRST, number_fill="median"),
        ),
        [
            replace(
                CONVERSION_PROBLEM,
                numbers=numeric_columns,
                categories=categorical_columns,
            ),
            CONVERSION_PROBLEM,
        ],
    )
    f1_scores = map_concurrently(
        spark,
        lambda model: CONVERSION_PROBLEM.score_by_split(model.transform(visits)),
        [subset_model, full_model],
    )
    output = JobOutput(spark, "conversion_top_features", output_dir)
    output.report("f1", dict(zip(["kept_features", "all_features"], f1_scores)))

    fill_values = {
        feature.source: feature.fill for feature in full_model.preparation.numbers
    }
    pages = F.coalesce(
        F.col("total_pages_visited").cast("double"),
        F.lit(fill_values["total_pages_visited"]),
    )
    preprocessed = subset_model.preparation.transform(visits)
    if isinstance(subset_model.model, LinearClassifier):
        score = (
            weighted_sum(
                preprocessed, double_array_literal(subset_model.model.coefficients[1])
            )
            + subset_model.model.intercepts[1]
        )
    else:
        score = F.lit(subset_model.model.shares[1] - subset_model.model.shares[0])
    scored = preprocessed.select(
        *BASE_COLUMNS, pages.alias("pages"), score.alias("score")
    )
    return scored.withColumn("prediction", (F.col("score") > 0).cast("int"))


def conversion_adaptive_boosting(
    spark: SparkSession, data_dir: str, rounds: int = 50
) -> DataFrame:
    """Predict conversion with AdaBoost on decision stumps, with and without per-round undersampling."""
    variants = {
        "plain": AdaptiveBoosting(rounds),
        "undersampled": AdaptiveBoosting(rounds, undersample=True),
    }
    variant_scores = F.explode(
        F.map_from_arrays(F.lit(list(variants)), "scores")
    ).alias("variant", "score")
    scored = _score_with_learners(
        spark, data_dir, list(variants.values()), ONE_HOT
    ).select(*BASE_COLUMNS, variant_scores)
    return scored.select(
        "variant",
        *BASE_COLUMNS,
        "score",
        (F.col("score") > 0.5).cast("int").alias("prediction"),
    )


def conversion_balanced_bagging(
    spark: SparkSession, data_dir: str, trees: int = 10
) -> DataFrame:
    """Predict conversion with bagged trees, each trained on a balanced resample to handle class imbalance."""
    scored = _fit_and_score(
        spark,
        data_dir,
        Bagging(DecisionTree(depth=6, min_leaf=3), trees, balanced=True),
        ORDINAL,
    )
    return scored.selectExpr(
        *BASE_COLUMNS,
        "size(array_remove(votes, 0D)) AS votes",
        "CAST(prediction AS int)",
    )


def conversion_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of four classifiers and their majority vote. A tie predicts no conversion."""
    learners = {
        "logistic": Logistic(),
        "discriminant": Discriminant(),
        "tree": DecisionTree(depth=6, min_leaf=10),
        "forest": RandomForest(min_leaf=5, features_per_split="0.5"),
    }
    vote_exprs = (
        f"CAST(votes[{i}] AS int) AS {name}" for i, name in enumerate(learners)
    )
    scored = _fit_and_score(
        spark, data_dir, Voting(list(learners.values())), ONE_HOT_DROP_FIRST
    )
    return scored.selectExpr(*BASE_COLUMNS, *vote_exprs, "CAST(prediction AS int)")


def _count_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled visits by page count and class, for the ``all`` segment and for each country."""
    visits = read_visits(spark, data_dir).where(
        "converted IN (0, 1) AND total_pages_visited IS NOT NULL"
    )
    counts = visits.groupBy("country", "converted", "total_pages_visited").count()
    return counts.selectExpr(
        "explode(array_compact(array('all', 'country=' || country))) AS segment",
        "converted AS label",
        "count AS weight",
        "total_pages_visited AS pages",
        f"CAST(total_pages_visited > {PAGE_COUNT_THRESHOLD} AS int) AS rule",
    )


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    learner: Learner,
    config: PreprocessingConfig,
    problem: Problem = CONVERSION_PROBLEM,
) -> DataFrame:
    visits = split_visits(read_visits(spark, data_dir))
    return problem.fit(train_rows(visits), learner, config).transform_distinct(visits)


def _predict_probabilities(
    spark: SparkSession, data_dir: str, learner: Learner, config: PreprocessingConfig
) -> DataFrame:
    return as_binary(_fit_and_score(spark, data_dir, learner, config)).select(
        SCORED_COLUMNS
    )


def _score_with_learners(
    spark: SparkSession,
    data_dir: str,
    learners: Sequence[Learner],
    config: PreprocessingConfig,
) -> DataFrame:
    """Return the visits with a ``scores`` array holding each learner's conversion probability."""
    visits = split_visits(read_visits(spark, data_dir))
    ensemble = CONVERSION_PROBLEM.fit(train_rows(visits), Voting(learners), config)

    def score(features: DataFrame) -> DataFrame:
        preprocessed = ensemble.preparation.transform(features)
        return with_outputs(
            preprocessed, ensemble.model.members, F.col("probability")[1], "scores"
        ).drop("features")

    return apply_per_distinct(visits, ensemble.preparation.sources, score)


def _publish_submission(output: JobOutput, scored: DataFrame) -> DataFrame:
    """Write predictions for unlabelled visits, and report F1 and the confusion matrix for labelled visits."""
    predictions = materialize(as_binary(scored).select(SCORED_COLUMNS))
    run_concurrently(
        output.spark,
        lambda: output.csv(
            "submission",
            predictions.where("split = 'unlabelled'").select("visit_id", "prediction"),
        ),
        lambda: output.report("scores", CONVERSION_PROBLEM.scores(predictions)),
    )
    return predictions
