from pyspark.sql import functions as F

from tabulon.sources import delimited
from tabulon.sources.delimited import read_csv_inferred
from tabulon.sources.outputs import JobOutput
from tests.support import assert_same_rows


def test_large_partition_is_split_into_files_read_by_separate_tasks(
    spark, monkeypatch, setting, tmp_path
):
    monkeypatch.setattr(delimited, "_MOST_CELLS_PER_FILE", 2_000)
    setting("spark.sql.files.maxPartitionBytes", "16k")
    source_df = spark.range(4_500, numPartitions=1).selectExpr(
        "id", r"concat('line\n', id) AS text"
    )
    csv_df = read_csv_inferred(
        spark, JobOutput(spark, "compare", str(tmp_path)).csv("input", source_df)
    )
    partition_counts = csv_df.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(num_rows for _, num_rows in partition_counts) == [
        500,
        1_000,
        1_000,
        1_000,
        1_000,
    ]
    assert_same_rows(csv_df, source_df)
