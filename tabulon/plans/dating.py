"""Speed-dating scorecard analysis: demographics, decision drivers, and expected versus actual matches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import first_match
from tabulon.functions.numbers import divide_half_even, parse_number, percent
from tabulon.operators.cleaning import fill_median, fill_numbers
from tabulon.operators.correlation import correlation_matrix, top_correlated_columns
from tabulon.operators.ordering import first_per_entity, with_row_index
from tabulon.operators.profiling import null_counts
from tabulon.operators.quantiles import column_medians
from tabulon.operators.reshaping import drop_columns_containing
from tabulon.runtime import materialize, run_concurrently, spread
from tabulon.sources.delimited import LATIN_1, Dialect, read_csv
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table

RATING_COLUMNS = ["attr", "sinc", "intel", "fun", "amb", "shar"]
BACKGROUND_COLUMNS = ["age", "race", "field_cd"]
MEDIAN_IMPUTED_COLUMNS = [*BACKGROUND_COLUMNS, "match_es"]
CORRELATION_COLUMNS = [
    "gender",
    "is_match",
    "decision",
    *MEDIAN_IMPUTED_COLUMNS,
    *RATING_COLUMNS,
    "attr1_1",
]

# Column name substrings that identify follow-up questions, which have low response rates.
FOLLOW_UP_FRAGMENTS = ["2_", "3_", "4_", "_5"]

SCORECARD_DIALECT = Dialect(encoding=LATIN_1)
SCORECARD_SCHEMA = """
    card_id bigint, iid bigint, pid bigint, wave bigint, gender int, is_match int, decision int,
    age double, race double, field_cd double, career string, income string, expnum double, match_es double,
    attr double, sinc double, intel double, fun double, amb double, shar double,
    attr1_1 double, attr2_1 double, attr3_1 double, attr4_1 double
"""


def dating_survey_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the scorecards: drop unused columns, impute nulls with medians and parse income as a number."""
    scorecards = drop_columns_containing(
        _read_scorecards(spark, data_dir), FOLLOW_UP_FRAGMENTS
    ).drop("career", "expnum")
    return fill_median(scorecards, MEDIAN_IMPUTED_COLUMNS).withColumn(
        "income", parse_number("income", thousands=",")
    )


def dating_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct participants of each gender by age, race code and field of study."""
    scorecards = _read_scorecards(spark, data_dir)
    participants, medians = run_concurrently(
        spark,
        lambda: materialize(
            first_per_entity(
                scorecards, "iid", "card_id", ["gender", *BACKGROUND_COLUMNS]
            )
        ),
        lambda: column_medians(scorecards, BACKGROUND_COLUMNS),
    )
    participants = fill_numbers(participants.dropna(subset="gender"), medians)
    answers = participants.unpivot(
        "gender", BACKGROUND_COLUMNS, "attribute", "answer"
    ).dropna()
    gender_stats = participants.groupBy("gender").agg(
        F.count("*").alias("gender_persons"), F.avg("age").alias("mean_age")
    )
    return (
        answers.groupBy(answers.columns)
        .agg(F.count("*").alias("persons"))
        .join(gender_stats, "gender")
    )


def dating_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates, matches and matched participants, assuming each date has a scorecard from both partners."""
    is_matched = F.expr("is_match = 1 AND match_es IS NOT NULL")
    participant_counts = (
        _read_scorecards(spark, data_dir)
        .groupBy("iid")
        .agg(F.count("*").alias("n"), F.count_if(is_matched).alias("hits"))
    )
    totals = participant_counts.selectExpr(
        "coalesce(sum(n), 0) AS cards",
        "count(*) AS persons",
        "coalesce(sum(hits), 0) AS matched_cards",
        "count_if(hits > 0) AS matched_persons",
    )
    return totals.select(
        "cards",
        divide_half_even(F.col("cards"), F.lit(2)).alias("dates"),
        "persons",
        divide_half_even(F.col("matched_cards"), F.lit(2)).alias("matches"),
        percent(F.col("matched_cards"), F.col("cards")).alias("match_pct"),
        "matched_persons",
        percent(F.col("matched_persons"), F.col("persons")).alias(
            "matched_persons_pct"
        ),
    )


def dating_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute correlations between numeric answers, using pairwise-complete observations."""
    matrix = correlation_matrix(
        spread(fill_median(_read_scorecards(spark, data_dir), MEDIAN_IMPUTED_COLUMNS)),
        CORRELATION_COLUMNS,
    )
    return matrix.select(
        "column_a", "column_b", "pairs", F.abs("correlation").alias("abs_correlation")
    )


def decision_drivers_from_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    k: int = 4,
    multiline: bool = True,
) -> DataFrame:
    """Return the ``k`` partner ratings most strongly correlated with ``decision``, overall and per gender.

    Reads Latin-1 scorecard files, reports their null counts, and writes each segment's ``correlations``.
    """
    output = JobOutput(spark, "dating_decision_drivers", output_dir)
    scorecards = read_csv(
        spark, path, SCORECARD_SCHEMA, replace(SCORECARD_DIALECT, multiline=multiline)
    )
    gender = first_match(
        [(F.col("gender") == 0, "women"), (F.col("gender") == 1, "men")]
    )
    segmented = scorecards.withColumn(
        "segment", F.explode(F.array(F.lit("all"), gender))
    ).dropna(subset="segment")
    matrix = correlation_matrix(segmented, ["decision", *RATING_COLUMNS], ["segment"])
    heat_map = matrix.withColumn(
        "correlation", F.expr("IF(column_a = column_b, 0, abs(correlation))")
    )
    saved_correlations, _ = run_concurrently(
        spark,
        lambda: output.table("correlations", heat_map),
        lambda: output.report("nulls", null_counts(scorecards)),
    )
    top_ratings = top_correlated_columns(saved_correlations, "decision", k, ["segment"])
    return top_ratings.select(
        "segment",
        "strength_rank",
        F.col("column_b").alias("criterion"),
        "strength",
        "pairs",
    )


def dating_decision_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scorecards as Latin-1 CSV and use it to find the ratings most correlated with ``decision``."""
    output = JobOutput(spark, "dating_decision_drivers", output_dir)
    csv_path = output.csv(
        "scorecards", spread(_read_scorecards(spark, data_dir)), SCORECARD_DIALECT
    )
    return decision_drivers_from_csv(spark, csv_path, output.folder)


def expectation_gaps(scorecards: DataFrame) -> DataFrame:
    """Compute expected minus actual matches per participant and expected match count, in two modes.

    ``matched`` uses only the matches of participants who stated an expectation; ``all`` uses every scorecard
    and imputes missing expectations with the median.
    """
    match_counts = scorecards.groupBy("iid", "match_es").agg(
        F.count_if(F.col("is_match") == 1).alias("matches")
    )
    matched_participants = match_counts.where("matches > 0").withColumn(
        "mode", F.lit("matched")
    )
    all_participants = fill_numbers(
        match_counts, column_medians(scorecards, ["match_es"])
    ).withColumn("mode", F.lit("all"))
    return (
        matched_participants.unionByName(all_participants)
        .dropna(subset="match_es")
        .groupBy("mode", "iid", F.col("match_es").alias("expected"))
        .agg(F.sum("matches").alias("matches"))
        .withColumn("gap", F.col("expected") - F.col("matches"))
    )


def dating_expectation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's expected and actual matches, indexed by ascending gap within each mode."""
    return with_row_index(
        expectation_gaps(_read_scorecards(spark, data_dir)),
        ["gap", "iid", "expected"],
        "gap_position",
        ["mode"],
    )


def dating_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how accurately participants predict their match count. Gaps such as 0.5 fall in no bucket."""
    gap = F.col("gap")
    return (
        expectation_gaps(_read_scorecards(spark, data_dir))
        .groupBy("mode")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(gap == 0).alias("spot_on"),
            *(
                F.count_if(F.abs(gap) == abs_error).alias(f"off_by_{abs_error}")
                for abs_error in (1, 2, 3)
            ),
            F.count_if(gap > 3).alias("too_confident"),
            F.count_if(gap < -3).alias("too_modest"),
            *(
                F.max(name).alias(f"max_{name}")
                for name in ("matches", "expected", "gap")
            ),
        )
    )


def _read_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "date_meetings")
