import numpy as np
import pandas as pd
import pytest

from tabulon.plans import exploration, pickups, pickups_sql, rentals
from tests.support import (
    assert_kmeans_converged,
    brute_force_dbscan,
    brute_force_silhouette,
    collect_sorted_rows,
    run_sql,
    to_pandas,
)

POSITION = ["lat", "lon"]
CENTRE = ["centre_lat", "centre_lon"]


@pytest.fixture(scope="module")
def used(tables):
    return to_pandas(run_sql(tables, pickups_sql.PICKUP_INGEST), "pickup_id")


def test_ingest_quarantines_malformed_records_and_is_idempotent(spark, tmp_path):
    # The malformed records are synthetic test data.
    lines = [
        "1,4/1/2014 0:11:00,1.5,2.5,B",
        "2,4/31/2014 0:11:00,1,2,B",
        "3,4/1/2014 0:11:00,north,2,B",
        "4,4/1/2014",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x-raw-data-apr14.csv").write_text(
        "\n".join(["id,Date/Time,Lat,Lon,Base", *lines])
    )
    for _ in range(2):
        ingested_df = pickups.ingest_pickup_files(
            spark, str(tmp_path / "in"), str(tmp_path)
        )
    assert collect_sorted_rows(ingested_df.drop("pickup_time")) == [(1, 1, 0, 1.5, 2.5)]
    quarantined = pd.read_parquet(tmp_path / "quarantine")
    assert list(quarantined.reason) == ["no valid time", "no position", "no position"]
    assert quarantined.source_file.str.endswith("apr14.csv").all()


def test_kmeans_zones_per_time_slot(spark, tables, used, tmp_path):
    zones = to_pandas(
        pickups.pickup_hot_zones_kmeans(spark, tables, str(tmp_path)), "zone"
    ).groupby(pickups.SLOT_KEYS)
    saved_labels = (
        pd.read_parquet(tmp_path / "zoned_pickups").set_index("pickup_id").zone
    )
    for slot, rows in used.groupby(pickups.SLOT_KEYS):
        slot_zones = zones.get_group(slot)
        labels, cost = assert_kmeans_converged(
            rows[POSITION].values, slot_zones[CENTRE].values, slot_zones.pickups
        )
        assert len(slot_zones) == min(
            6, len(rows[POSITION].drop_duplicates())
        ) and slot_zones.cost.sum() == pytest.approx(cost)
        assert list(saved_labels[rows.pickup_id]) == list(labels)
    assert len(list((tmp_path / "zoned_pickups").glob("weekday=*"))) == 7


def test_kmeans_zones_across_all_time_slots(spark, tables, used):
    actual = to_pandas(pickups.pickup_kmeans(spark, tables), "pickup_id")
    zones = actual.groupby("zone")
    labels, _ = assert_kmeans_converged(
        used[POSITION].values, zones[CENTRE].first().values, zones.size()
    )
    assert len(zones) == 6 and list(actual.zone) == list(labels)


def test_elbow_curve(spark, tables, used):
    curve = to_pandas(pickups.pickup_elbow_curve(spark, tables), "k", "zone")
    for _, zones in curve.groupby("k"):
        assert zones.wcss.values == pytest.approx(
            assert_kmeans_converged(
                used[POSITION].values, zones[CENTRE].values, zones.pickups
            )[1]
        )
    assert len(curve) == 55 and curve.wcss.is_monotonic_decreasing
    np.testing.assert_allclose(curve[CENTRE].iloc[0], used[POSITION].mean(), rtol=1e-12)


def test_silhouette_curve(spark, tables, used):
    points = used[POSITION].values
    curve = to_pandas(pickups.pickup_silhouette_curve(spark, tables), "k", "zone")
    for _, zones in curve.groupby("k"):
        labels, _ = assert_kmeans_converged(points, zones[CENTRE].values, zones.pickups)
        sample_indices = np.lexsort(
            (np.linalg.norm(points - zones[CENTRE].values[labels], axis=1), labels)
        )[:: len(points) // 1000]
        assert zones.silhouette.values == pytest.approx(
            brute_force_silhouette(points, labels, sample_indices), abs=0.015
        )
    assert len(curve) == 25


def test_dbscan_zones_and_summary_per_time_slot(spark, tables, used):
    expected, expected_summary = [], []
    for slot, rows in used.groupby(pickups.SLOT_KEYS):
        assignments = brute_force_dbscan(
            rows.pickup_id.values, rows[POSITION].values, 0.01, 15
        )
        sizes = pd.Series(
            [cluster for *_, cluster in assignments if cluster >= 0]
        ).value_counts()
        expected += assignments
        expected_summary.append(
            (
                *slot,
                len(assignments),
                len(sizes),
                max(sizes, default=0),
                len(assignments) - sizes.sum(),
            )
        )
    assert collect_sorted_rows(
        pickups.pickup_hot_zones_dbscan(spark, tables).drop(*pickups.SLOT_KEYS)
    ) == sorted(expected)
    assert (
        collect_sorted_rows(
            pickups.pickup_cluster_summary(spark, tables).drop(
                "slot_label", "noise_pct"
            )
        )
        == expected_summary
    )


def test_dbscan_zones_across_all_time_slots(spark, tables, used):
    assert collect_sorted_rows(
        pickups.pickup_dbscan(spark, tables)
    ) == brute_force_dbscan(used.pickup_id.values, used[POSITION].values, 0.003, 500)


def test_approximate_distinct_counts(spark, tables):
    exact_counts = run_sql(
        tables, "SELECT count(DISTINCT COLUMNS(*)) FROM ride_pickups"
    ).to_pylist()[0]
    approx_counts_df = exploration.describe_table_approx(spark, tables).select(
        "column_name", "distinct_count"
    )
    assert dict(collect_sorted_rows(approx_counts_df)) == pytest.approx(
        exact_counts, rel=0.05
    )


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (pickups.pickup_slot_counts, "StringContains(file_name,raw-data)", "base"),
        (
            rentals.rental_threshold_dashboard,
            "GreaterThan(delay_at_checkout_in_minutes,0.0)",
            "car_id",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, tables, capsys, job, pushed, unread
):
    job(spark, tables).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed in plan and unread not in plan
