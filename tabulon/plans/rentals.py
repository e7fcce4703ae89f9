"""Late car returns: how common they are, and what a minimum gap between rentals would prevent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import holds, null_where
from tabulon.functions.numbers import percent, percent_label
from tabulon.operators.cleaning import delete_where
from tabulon.operators.distributions import (
    density_curve,
    histogram,
    shares,
    threshold_impact,
)
from tabulon.operators.joins import reference_counts, successor_join
from tabulon.operators.quantiles import quantiles
from tabulon.runtime import materialize, run_concurrently
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table

DELAY = "delay_at_checkout_in_minutes"
PREVIOUS_RENTAL_ID = "previous_ended_rental_id"
GAP = "time_delta_with_previous_rental_in_minutes"

# All values are in minutes. Delays beyond the limit are treated as recording errors; thresholds are candidate gaps.
DELAY_LIMIT = 500
LONG_DELAY = 100
THRESHOLDS = range(10, DELAY_LIMIT, 10)

_ENDED_WITH_NULL_DELAY = f"rental_state = 'ended' AND {DELAY} IS NULL"
_IN_RANGE = f"{DELAY} BETWEEN -{DELAY_LIMIT} AND {DELAY_LIMIT}"
_LATE = f"{DELAY} > 0 AND {DELAY} <= {DELAY_LIMIT}"


def clean_rentals(rentals: DataFrame) -> DataFrame:
    """Drop ended rentals with a null delay, and set the delay to null for canceled rentals."""
    filtered = delete_where(rentals, F.expr(_ENDED_WITH_NULL_DELAY))
    return filtered.withColumn(
        DELAY, null_where(DELAY, F.col("rental_state") == "canceled")
    )


def late_handovers(cleaned: DataFrame) -> DataFrame:
    """Join each late rental to the rentals that directly follow it; a negative ``margin_minutes`` is a conflict."""
    late = (
        cleaned.where(_LATE)
        .where("checkin_type IS NOT NULL")
        .select("rental_id", "checkin_type", DELAY)
    )
    pairs = successor_join(
        late,
        cleaned.dropna(subset=GAP),
        "rental_id",
        PREVIOUS_RENTAL_ID,
        ["rental_id", GAP],
    )
    return pairs.selectExpr(
        "rental_id",
        "next_rental_id",
        "checkin_type",
        f"{DELAY} AS delay_minutes",
        f"next_{GAP} AS time_delta_minutes",
        f"next_{GAP} - {DELAY} AS margin_minutes",
    )


def rental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rentals used as input to the delay reports."""
    return clean_rentals(read_table(spark, data_dir, "car_rentals")).select(
        "rental_id",
        "car_id",
        "checkin_type",
        "rental_state",
        F.col(DELAY).alias("delay_minutes"),
        holds(F.expr(_IN_RANGE)).alias("in_range"),
        PREVIOUS_RENTAL_ID,
        GAP,
    )


def rental_delay_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize checkout delays and conflicts with the next rental per check-in type.

    Writes the ``handovers`` table and reports row counts before and after cleaning.
    """
    output = JobOutput(spark, "rental_delay_analysis", output_dir)
    raw = read_table(spark, data_dir, "car_rentals")
    cleaned = clean_rentals(raw)
    with_checkin_type = cleaned.where("checkin_type IS NOT NULL")
    is_ended = F.col("rental_state") == "ended"
    handovers, medians, _ = run_concurrently(
        spark,
        lambda: output.table("handovers", late_handovers(cleaned)),
        lambda: quantiles(
            with_checkin_type.where(is_ended),
            DELAY,
            {"median_delay": 0.5},
            ["checkin_type"],
        ),
        lambda: output.report(
            "cleaning", {"rows_before": raw.count(), "rows_after": cleaned.count()}
        ),
    )
    delay_stats = with_checkin_type.groupBy("checkin_type").agg(
        F.count("*").alias("rentals"),
        F.count_if(F.expr(_IN_RANGE)).alias("measured"),
        F.count_if(F.expr(_LATE)).alias("late"),
        percent(F.count_if(F.expr(_LATE)), F.count_if(F.expr(_IN_RANGE))).alias(
            "late_pct"
        ),
        F.avg(F.when(is_ended, F.col(DELAY))).alias("mean_delay"),
    )
    is_conflict = F.col("time_delta_minutes") < F.col("delay_minutes")
    conflict_counts = handovers.groupBy("checkin_type").agg(
        F.count("*").alias("handovers"),
        F.count_if(is_conflict).alias("conflicts"),
        F.count_if(is_conflict & (F.col("delay_minutes") > LONG_DELAY)).alias(
            f"conflicts_over_{LONG_DELAY}"
        ),
    )
    joined = delay_stats.join(medians, "checkin_type", "left").join(
        conflict_counts, "checkin_type", "left"
    )
    return joined.fillna(0, conflict_counts.columns[1:])


def rental_threshold_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rentals that each delay threshold would affect, per check-in type."""
    return threshold_impact(
        _read_delays(spark, data_dir, _LATE), DELAY, THRESHOLDS, ["checkin_type"]
    )


def rental_delay_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of checkout delays per check-in type."""
    counts = histogram(
        _read_delays(spark, data_dir, _IN_RANGE),
        DELAY,
        -DELAY_LIMIT,
        DELAY_LIMIT,
        bins,
        ["checkin_type"],
    )
    return counts.withColumnRenamed("n", "rentals")


def rental_margin_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of the next customer's wait time for conflicting handovers, per check-in type."""
    handovers = materialize(
        late_handovers(clean_rentals(read_table(spark, data_dir, "car_rentals")))
    )
    waits = handovers.where("margin_minutes < 0").withColumn(
        "wait", -F.col("margin_minutes")
    )
    return histogram(
        waits, "wait", 0, DELAY_LIMIT, bins, ["checkin_type"]
    ).withColumnRenamed("n", "conflicts")


def rental_delay_density(
    spark: SparkSession, data_dir: str, step: int = 5
) -> DataFrame:
    """Estimate the density of late-return delays per check-in type, evaluated every ``step`` minutes."""
    curve = density_curve(
        _read_delays(spark, data_dir, _LATE),
        DELAY,
        range(0, DELAY_LIMIT + 1, step),
        ["checkin_type"],
    )
    return curve.select(
        "checkin_type",
        F.col("point").cast("int").alias("minutes"),
        "bandwidth",
        "density",
    )


def rental_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each rental state per check-in type, to compare cancellation rates."""
    rentals = clean_rentals(read_table(spark, data_dir, "car_rentals")).dropna(
        subset=["checkin_type", "rental_state"]
    )
    return shares(rentals, ["rental_state"], within=["checkin_type"]).select(
        "checkin_type",
        "rental_state",
        F.col("n").alias("rentals"),
        F.col("group_n").alias("type_rentals"),
        "share_pct",
        percent_label(F.col("n"), F.col("group_n")).alias("share_label"),
    )


def rental_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: count previous-rental references that resolve, dangle or were broken by cleaning."""
    raw = read_table(spark, data_dir, "car_rentals")
    parents = raw.select(
        "rental_id", holds(F.expr(_ENDED_WITH_NULL_DELAY)).alias("removed")
    )
    references = reference_counts(
        clean_rentals(raw), PREVIOUS_RENTAL_ID, parents, "rental_id"
    )
    predicates = {
        "rentals": "true",
        "with_previous": "target IS NOT NULL",
        "resolved": "NOT removed",
        "dangling": "target IS NOT NULL AND removed IS NOT FALSE",
        "lost_by_cleaning": "removed",
    }
    return references.agg(
        *(
            F.coalesce(
                F.sum(F.when(F.expr(predicate), F.col("references"))), F.lit(0)
            ).alias(name)
            for name, predicate in predicates.items()
        )
    )


def _read_delays(spark: SparkSession, data_dir: str, delay_filter: str) -> DataFrame:
    """Read the non-canceled rentals that have a check-in type and match the SQL predicate ``delay_filter``."""
    rentals = read_table(
        spark,
        data_dir,
        "car_rentals",
        where=F.expr(f"{delay_filter} AND checkin_type IS NOT NULL"),
    )
    return rentals.where("rental_state IS DISTINCT FROM 'canceled'")
