"""A persistent log of model runs."""

from __future__ import annotations

import os
import time
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.learning.base import TrainingData, Learner
from tabulon.learning.metrics import compute_scores
from tabulon.operators.ordering import desc_nulls_last, with_row_index
from tabulon.runtime import map_concurrently
from tabulon.sources import files
from tabulon.sources.tables import literal_table

_RUN_SCHEMA = "settings string, train_rows bigint, test_rows bigint, f1_train double, f1_test double, seconds double"


@dataclass(frozen=True)
class ExperimentLog:
    """A Parquet table of runs, partitioned by model so that each run is committed independently."""

    spark: SparkSession
    folder: str

    def run_missing(
        self, learners: Mapping[str, Learner], examples: TrainingData
    ) -> list[str]:
        """Fit the models with no logged run on the train ``split``, log each run, and return their names."""
        missing_names = [
            name
            for name in learners
            if not files.is_committed(self.spark, self._partition(name))
        ]
        train = examples.where(F.col("split") == "train")

        def fit_and_log(name: str) -> None:
            start_time = time.perf_counter()
            scored_df = learners[name].fit(train).transform(examples.rows)
            scores = {
                row.split: row
                for row in compute_scores(
                    examples.classes, scored_df, ["split"]
                ).collect()
            }
            score_rows = [scores.get("train"), scores.get("test")]
            counts = [row.n if row else 0 for row in score_rows]
            f1_scores = [row and round(row.f1, 4) for row in score_rows]
            entry = (
                repr(learners[name]),
                *counts,
                *f1_scores,
                time.perf_counter() - start_time,
            )
            literal_table(self.spark, [entry], _RUN_SCHEMA).write.parquet(
                self._partition(name), mode="overwrite"
            )

        map_concurrently(self.spark, fit_and_log, missing_names)
        return missing_names

    def ranking(self) -> DataFrame:
        """Return all logged runs with their ``model_rank``, ranked by descending test F1 and then by name."""
        runs_df = self.spark.read.schema(f"{_RUN_SCHEMA}, model string").parquet(
            self.folder
        )
        ranked_df = with_row_index(
            runs_df, [desc_nulls_last("f1_test"), "model"], "model_rank"
        )
        return ranked_df.select(
            "model",
            *runs_df.columns[:-1],
            F.expr("CAST(model_rank + 1 AS int) AS model_rank"),
        )

    def _partition(self, name: str) -> str:
        return os.path.join(self.folder, f"model={quote(name, safe='')}")
