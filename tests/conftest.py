"""Fixtures for the shared SparkSession and the job tests' input tables."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tabulon.runtime import build_session
from tests.support import get_physical_plan

# Non-nullable columns, in addition to each table's first column.
NON_NULL_COLUMNS = {
    "ride_pickups": ["file_name"],
    "travel_fetches": ["fetched_at", "kind", "place", "url"],
    "date_meetings": ["iid", "wave"],
    "store_weeks": ["store"],
    "site_visits": [],
    "text_messages": ["v1"],
    "word_forms": ["lemma", "is_stop"],
    "word_vectors": ["vector"],
    "car_listings": [],
    "car_rentals": ["car_id"],
    "property_deeds": ["code_departement", "date_mutation"],
    "address_points": [],
    "quote_requests": ["received_at", "service"],
    "embeddings": [],
}
# Tables that may have duplicate keys, but only as exact duplicate rows.
TABLES_WITH_DUPLICATES = ("address_points", "quote_requests")


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the job tests start from",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Thousands of tiny jobs run fastest with a fixed-size heap and C1-only JIT compilation.
        "spark.driver.extraJavaOptions": (
            "-Xms3g -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_tables(request) -> Path:
    """Return the test data directory for the selected scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], request.config.getoption("scale"))


@pytest.fixture(scope="session")
def tables(stored_tables, tmp_path_factory) -> str:
    """Write shuffled copies of the stored tables with injected nulls and duplicates, and return their directory."""
    data_dir = tmp_path_factory.mktemp("data")
    rng = np.random.default_rng(0)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(stored_tables / f"{name}.parquet")
        if name in TABLES_WITH_DUPLICATES:
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        for i, field in enumerate(table.schema):
            if i and field.name not in non_null_columns:
                with_nulls = pc.if_else(
                    rng.random(len(table)) < 0.01, pa.scalar(None, field.type), table[i]
                )
                table = table.set_column(i, field.name, with_nulls)
        if not name.startswith("word_"):
            duplicates = table.take(
                rng.choice(len(table), len(table) // 50, replace=False)
            )
            if name not in TABLES_WITH_DUPLICATES:
                duplicates = duplicates.set_column(
                    0, table.schema[0], pc.add(duplicates[0], 10**9)
                )
            table = pa.concat_tables([table, duplicates])
        pq.write_table(
            table.take(rng.permutation(len(table))), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def setting(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing, so that small shuffles span multiple partitions as large ones would."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(autouse=True)
def scalable_plans(monkeypatch):
    """Fail any test that calls ``checkpoint`` or ``toArrow`` on a DataFrame whose physical plan cannot scale."""

    def with_plan_check(action):
        def wrapper(df):
            plan = get_physical_plan(df)
            assert not re.search(
                r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
            ), plan
            assert not re.search(
                r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
            ), plan
            return action(df)

        return wrapper

    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
