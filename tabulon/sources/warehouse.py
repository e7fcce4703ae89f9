"""Load and query warehouse tables through the Spark catalog or JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tabulon.functions.columns import quote_identifier


@dataclass(frozen=True)
class CatalogWarehouse:
    """A Spark catalog database of Parquet tables stored under ``location``. No database server is required."""

    spark: SparkSession
    database: str
    location: str

    def table_name(self, table: str) -> str:
        """Return the table identifier to use in SQL."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating the database if it does not exist."""
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION '{location}'"
        )
        path = os.path.join(self.location, table)
        df.write.saveAsTable(
            self.table_name(table), format="parquet", mode="overwrite", path=path
        )

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query against the loaded tables."""
        return self.spark.sql(sql)


@dataclass(frozen=True)
class JdbcWarehouse:
    """An existing SQL database. ``options`` (credentials, partitioning, etc.) are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table_name(self, table: str) -> str:
        """Return the table identifier to use in SQL."""
        return table

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        df.write.jdbc(self.url, table, mode="overwrite", properties=dict(self.options))

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.options)
        )


Warehouse = CatalogWarehouse | JdbcWarehouse


def overwrite_and_verify(warehouse: Warehouse, table: str, df: DataFrame) -> int:
    """Overwrite a table, verify that its row count matches ``df``, and return the count."""
    warehouse.replace_table(table, df)
    loaded_count = warehouse.query(
        f"SELECT COUNT(*) AS n FROM {warehouse.table_name(table)}"
    ).first()[0]
    expected_count = df.count()
    if loaded_count != expected_count:
        raise RuntimeError(
            f"{table} has {loaded_count} rows after loading {expected_count}"
        )
    return loaded_count
