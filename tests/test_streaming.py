import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from tabulon.plans import conversion, pickups
from tabulon.sources.outputs import JobOutput
from tabulon.streaming import jobs
from tabulon.streaming.inbox import FileStreamSource, drain
from tabulon.streaming.upsert import UpsertTable
from tests.support import make_df, collect_sorted_rows, store


def make_forecast_fetch(fetch_id, day, *readings):
    body = (
        json.dumps({"list": [{"dt_txt": time, "pop": pop} for time, pop in readings]})
        if readings
        else '{"list": ['
    )
    return fetch_id, "forecast", "A", "", dt.datetime(2023, 2, day), 200, body


def test_late_fetches_do_not_overwrite_newer_rows_and_failed_batch_is_replayed(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    source = FileStreamSource(spark, str(tmp_path / "in"), jobs.FETCH_SCHEMA)
    output = JobOutput(spark, "merge", str(tmp_path))
    store(
        tmp_path / "in",
        "first",
        [
            make_forecast_fetch(1, 5, ("t1", 0.1), ("t2", 0.2), ("t2", 0.25)),
            make_forecast_fetch(2, 9),
        ],
        source.schema,
    )
    drain(jobs.upsert_forecasts(source, output))

    store(
        tmp_path / "in",
        "second",
        [
            make_forecast_fetch(3, 4, ("t2", 0.9), ("t3", 0.3)),
            make_forecast_fetch(4, 6, ("t1", None)),
            make_forecast_fetch(5, 9),
        ],
        source.schema,
    )
    original_merge = UpsertTable.merge

    def merge_then_fail(table, updates_df):
        original_merge(table, updates_df)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge", merge_then_fail)
        drain(jobs.upsert_forecasts(source, output))
    drain(jobs.upsert_forecasts(source, output))

    readings = (
        jobs.get_readings_table(output).read().select("dt_txt", "fetch_id", "pop")
    )
    assert collect_sorted_rows(readings) == [
        ("t1", 4, None),
        ("t2", 1, 0.25),
        ("t3", 3, 0.3),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(output.path("quarantine")).select("fetch_id")
    ) == [(2,), (5,)]


def test_merge_rewrites_only_affected_partitions_and_is_resumable(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(
        spark, str(tmp_path / "t"), "k int, version int", ["k"], ["version"], "k % 2"
    )
    table.merge(make_df(spark, [(1, 1), (2, 1), (3, 1)], table.schema))
    unaffected_files = list((tmp_path / "t" / "part=0").iterdir())
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "finish_merge", lambda _: None)
        table.merge(make_df(spark, [(1, 2)], table.schema))
    assert collect_sorted_rows(table.read().drop("part")) == [(1, 1), (2, 1), (3, 1)]
    table.finish_merge()
    assert collect_sorted_rows(table.read().drop("part")) == [(1, 2), (2, 1), (3, 1)]
    assert list((tmp_path / "t" / "part=0").iterdir()) == unaffected_files


def test_interrupted_backfill_processes_each_file_exactly_once(
    spark, tmp_path, monkeypatch
):
    rows = [
        ("raw-data-apr14.csv", i, "4/3/2014 22:00:00", 1.0, 2.0, "B") for i in range(8)
    ]
    data_dir = store(
        tmp_path, "ride_pickups", rows, f"file_name string, {pickups.LINE_SCHEMA}"
    )
    output_dir = tmp_path / "out"

    def drain_then_fail(writer):
        drain(writer)
        raise OSError("stopped between two runs")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tabulon.streaming.inbox.drain", drain_then_fail)
        jobs.stream_pickup_slot_counts(spark, data_dir, str(output_dir))
    assert spark.read.parquet(str(output_dir / "demand")).first().pickups == 4
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.stream_pickup_slot_counts(spark, data_dir, str(output_dir))
        ) == [(3, 22, "Th22", 8, 1.0, 2.0)]
    assert len(list((output_dir / "checkpoint" / "commits").glob("[0-9]*"))) == 4


def test_state_partition_count_is_configurable(spark, tmp_path):
    row = ("raw-data-apr14.csv", 1, "4/3/2014 22:00:00", 1.0, 2.0, "B")
    data_dir = store(
        tmp_path, "ride_pickups", [row], f"file_name string, {pickups.LINE_SCHEMA}"
    )
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.stream_pickup_slot_counts(
        spark, data_dir, str(tmp_path / "out"), state_partitions=3
    )
    assert (
        len(list((tmp_path / "out" / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_restart_reuses_model_despite_new_training_data(spark, tmp_path):
    visits = [(i, "A", 30, 0, "Ads", i, int(i > 10)) for i in range(20)] + [
        (99, "A", 30, 0, "Ads", 15, None)
    ]
    output_dir = str(tmp_path / "out")
    schema = conversion.LABELLED_SCHEMA
    (first_prediction,) = collect_sorted_rows(
        jobs.stream_conversion_scoring(
            spark, store(tmp_path, "site_visits", visits, schema), output_dir
        )
    )
    updated_data_dir = store(
        tmp_path,
        "site_visits",
        visits + [(i, "A", 30, 0, "Ads", 15, 0) for i in range(100, 200)],
        schema,
    )
    store(tmp_path / "out" / "inbox", "late", [(300, *visits[-1][1:])], schema)
    assert collect_sorted_rows(
        jobs.stream_conversion_scoring(spark, updated_data_dir, output_dir)
    ) == [first_prediction, (300, *first_prediction[1:])]
