import pytest
from pyspark.sql import functions as F

from tabulon import runtime
from tabulon.operators.joins import (
    lookup_join,
    reference_counts,
    geocode_places,
    successor_join,
)
from tabulon.operators.summaries import (
    KEY_COUNT_COLUMN,
    join_summary,
    apply_per_distinct,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


def test_lookup_join_ignores_duplicate_and_null_lookup_keys(spark):
    df = make_df(spark, zip(["a", "b", None]), "k string")
    lookup_df = make_df(spark, [("a", 1), ("a", 1), (None, 2)], "k string, v int")
    assert collect_sorted_rows(lookup_join(df, lookup_df, "k")) == [
        ("a", 1),
        ("b", None),
        (None, None),
    ]
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "k", drop_unresolved=True)
    ) == [("a", 1)]


def test_geocode_places_uses_top_ranked_candidate(spark):
    places_df = make_df(spark, zip(["1 paris", "2 lyon"]), "name string")
    gazetteer_df = make_df(
        spark,
        [("1 paris", 2, 9.0), ("1 paris", 1, 4.0), ("2 lyon", 1, 5.0)],
        "name string, rank int, lat double",
    )
    assert collect_sorted_rows(
        geocode_places(places_df, gazetteer_df, "name", "rank", "PARIS")
    ) == [("1 paris", 4.0), ("2 lyon", None)]


def test_successors_and_dangling_references(spark):
    df = make_df(
        spark, [(1, None), (2, 1), (3, 1), (4, 9), (5, 5)], "id int, previous int"
    )
    assert collect_sorted_rows(
        successor_join(df.select("id"), df, "id", "previous", ["id"])
    ) == [(1, 2), (1, 3), (5, 5)]
    assert collect_sorted_rows(
        reference_counts(df, "previous", df.select("id"), "id")
    ) == [
        (1, 2, 1),
        (5, 1, 5),
        (9, 1, None),
        (None, 1, None),
    ]


def test_apply_per_distinct_matches_direct_transform(spark):
    df = make_df(
        spark, enumerate([1.0, 1.0, None, None, 0.0, -0.0]), "id int, x double"
    )

    def transform(input_df):
        return input_df.withColumn("y", F.coalesce(F.col("x") + 1, F.lit(-1.0)))

    assert_same_rows(apply_per_distinct(df, ["x"], transform), transform(df))


@pytest.mark.parametrize("join", ["lookup", "successor"])
def test_skewed_partition_is_split_when_broadcast_is_disabled(spark, setting, join):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", 32)
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS k"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS k", "id * 2 AS v")
    joined_df = (
        lookup_join(facts_df, lookup_df, "k")
        if join == "lookup"
        else successor_join(lookup_df, facts_df, "k", "k", ["id"])
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_join_is_salted_when_summary_is_too_large_to_broadcast(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_VALUES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    facts_df = spark.range(400_000).selectExpr(
        "id", "IF(id % 4 = 0, id % 1000, 7) AS k"
    )
    summary_df = facts_df.groupBy("k").agg(
        F.count("*").alias(KEY_COUNT_COLUMN), F.count("*").alias("n")
    )
    joined_df = join_summary(facts_df, summary_df, ["k"])
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 150_000
    )
    assert_same_rows(
        joined_df.groupBy("k", "n").count().toDF(*summary_df.columns), summary_df
    )


def test_null_join_keys_are_spread_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    facts_df = spark.range(8_000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS k")
    joined_df = lookup_join(
        facts_df, spark.range(8_000).selectExpr("nullif(id, 0) AS k", "id AS v"), "k"
    )
    assert joined_df.where("v = id").count() == 4_000
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).agg(F.count(F.struct("v")))
            )
        )
        < 2_000
    )
