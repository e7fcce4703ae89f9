"""Streaming job definitions.

Each job has two functions: one builds a configured writer from a file source, which the caller can start with
any trigger, and the other backfills the job from a stored table and returns its output.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabulon.learning.problems import TableModel, as_binary
from tabulon.learning.store import is_saved, load_model, save_model
from tabulon.plans import cars, conversion, pickups, travel
from tabulon.runtime import cached, run_concurrently, session_settings, spread
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table
from tabulon.streaming.inbox import FileStreamSource, backfill
from tabulon.streaming.upsert import UpsertTable

REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, service string, body string"
)
FETCH_SCHEMA = """
    fetch_id bigint, kind string, place string, url string, fetched_at timestamp_ntz, http_status int, body string
"""
READING_SCHEMA = """
    fetch_id bigint, list_position int, place string, fetched_at timestamp_ntz,
    dt_txt string, pop double, feels_like double
"""
DEMAND_SCHEMA = "weekday int, hour int, slot_label string, pickups bigint, mean_lat double, mean_lon double"

# Partition readings by forecast date, so that a batch of new forecasts does not rewrite historical partitions.
READING_DAY_EXPR = (
    "coalesce(string(try_to_date(left(dt_txt, 10), 'yyyy-MM-dd')), 'undated')"
)

# Deduplication state for request ids is unbounded, so keep it in RocksDB rather than on the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def quote_requests(
    source: FileStreamSource, predictor: cars.PricePredictor, output: JobOutput
) -> DataStreamWriter:
    """Deduplicate car requests by id and append one price quote per request to ``answers``.

    There is no watermark, since duplicates may arrive arbitrarily late. Run it with ``ROCKSDB_STATE_STORE_CONF``.
    """
    quotes = predictor.quote(
        source.stream().where("service = 'car'").dropDuplicates(["request_id"])
    )
    return (
        _build_checkpointed_writer(quotes, output)
        .format("parquet")
        .option("path", output.path("answers"))
    )


def stream_car_price_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Quote car prices as requests arrive, exactly once per request despite redelivery and restarts.

    Restarts reuse the first run's model and ``state_partitions``, so size the latter for all future requests.
    """
    output = JobOutput(spark, "stream_car_price_quotes", output_dir)
    predictor = cars.load_or_train_predictor(output, data_dir, model_dir)
    source = FileStreamSource(spark, output.path("inbox"), REQUEST_SCHEMA)
    with session_settings(spark, ROCKSDB_STATE_STORE_CONF), _override_state_partitions(
        spark, state_partitions
    ):
        backfill(
            read_table(spark, data_dir, "quote_requests"),
            source,
            lambda src: quote_requests(src, predictor, output),
        )
    return output.read("answers", "request_id bigint, status int, prediction double")


def score_visits(
    source: FileStreamSource, model: TableModel, output: JobOutput
) -> DataStreamWriter:
    """Append the conversion probability of each unlabelled visit to ``scores``."""
    scored_df = as_binary(model.transform(conversion.unlabelled(source.stream())))
    writer = _build_checkpointed_writer(
        scored_df.select("visit_id", "probability", "prediction"), output
    )
    return writer.format("parquet").option("path", output.path("scores"))


def stream_conversion_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming unlabelled visits with a saved model, by default the refitted baseline.

    The baseline is trained and saved under ``output_dir`` on the first run and reused on every restart.
    """
    output = JobOutput(spark, "stream_conversion_scoring", output_dir)
    visits = conversion.read_visits(spark, data_dir)
    if model_dir is None:
        model_dir = output.path("model")
        if not is_saved(spark, model_dir):
            save_model(
                spark,
                *conversion.fit_baseline(
                    conversion.split_visits(visits), [["train", "test"]]
                ),
                model_dir,
            )
    source = FileStreamSource(spark, output.path("inbox"), conversion.LABELLED_SCHEMA)
    backfill(
        visits,
        source,
        lambda src: score_visits(src, load_model(spark, model_dir), output),
    )
    return output.read("scores", "visit_id bigint, probability double, prediction int")


def count_pickups(source: FileStreamSource, output: JobOutput) -> DataStreamWriter:
    """Overwrite ``demand`` after each micro-batch. State is one row per weekday and hour, so late data is kept."""
    valid_df = pickups.select_valid_pickups(
        pickups.validate_lines(source.stream().where(pickups.is_pickup_file()))
    )

    def write_batch(demand_df: DataFrame, _: int) -> None:
        output.table("demand", demand_df)

    return (
        _build_checkpointed_writer(pickups.aggregate_slot_demand(valid_df), output)
        .outputMode("complete")
        .foreachBatch(write_batch)
    )


def stream_pickup_slot_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally aggregate pickup demand by weekday and hour as CSV files arrive."""
    output = JobOutput(spark, "stream_pickup_slot_counts", output_dir)
    source = FileStreamSource(
        spark, output.path("inbox"), f"file_name string, {pickups.LINE_SCHEMA}", "csv"
    )
    with _override_state_partitions(spark, state_partitions):
        backfill(
            spread(read_table(spark, data_dir, "ride_pickups")),
            source,
            lambda src: count_pickups(src, output),
        )
    return output.read("demand", DEMAND_SCHEMA)


def get_readings_table(output: JobOutput) -> UpsertTable:
    """Return the ``readings`` table, which holds the most recently fetched reading for each place and time."""
    order_by = ["fetched_at", "fetch_id", "list_position"]
    return UpsertTable(
        output.spark,
        output.path("readings"),
        READING_SCHEMA,
        ["place", "dt_txt"],
        order_by,
        READING_DAY_EXPR,
    )


def upsert_forecasts(source: FileStreamSource, output: JobOutput) -> DataStreamWriter:
    """Upsert each micro-batch of forecasts into ``readings`` and write malformed responses to ``quarantine``."""
    table = get_readings_table(output)
    table.finish_merge()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: table.merge(
                    travel.readings(batch_df).drop("rain_3h").dropna(subset="dt_txt")
                ),
                lambda: output.table(
                    f"quarantine/batch={batch_id}",
                    travel.filter_malformed_forecasts(batch_df),
                ),
            )

    forecasts = travel.parse_forecasts(
        travel.filter_successful_fetches(source.stream(), "forecast")
    )
    return _build_checkpointed_writer(forecasts, output).foreachBatch(upsert_batch)


def stream_forecast_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest forecast reading per destination and time, even when responses arrive out of order."""
    output = JobOutput(spark, "stream_forecast_upsert", output_dir)
    source = FileStreamSource(spark, output.path("inbox"), FETCH_SCHEMA)
    backfill(
        read_table(spark, data_dir, "travel_fetches"),
        source,
        lambda src: upsert_forecasts(src, output),
    )
    return (
        get_readings_table(output)
        .read()
        .select("place", "dt_txt", "fetch_id", "pop", "feels_like")
    )


def _override_state_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily set the number of state partitions to ``num_partitions``.

    Falls back to the session's setting, then to one per core, since every partition commits in every micro-batch.
    """
    conf = {
        "spark.sql.shuffle.partitions": str(
            num_partitions or spark.sparkContext.defaultParallelism
        )
    }
    return session_settings(spark, conf, overrule=num_partitions is not None)


def _build_checkpointed_writer(df: DataFrame, output: JobOutput) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", output.path("checkpoint"))
