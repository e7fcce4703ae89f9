import zipfile
from types import SimpleNamespace

import pytest

from tabulon.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize_for_join,
    materialize,
    get_shared_dir,
)
from tabulon.sources.archives import (
    CORRUPT_RECORD_COLUMN,
    read_zipped_csv,
    write_zipped_csv,
)
from tabulon.sources.delimited import (
    LATIN_1,
    Dialect,
    read_csv,
    read_csv_inferred,
    read_matching_csv,
)
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import literal_table, read_table
from tabulon.sources.warehouse import CatalogWarehouse, overwrite_and_verify
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    report,
    collect_sorted_rows,
    store,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    'say "hi"',
    "back\\",
    '\\"',
    "a,b|c",
    "one\ntwo",
    "one\r\ntwo",
    "#",
    "NA",
    "é★",
]


@pytest.fixture
def awkward(spark):
    return make_df(
        spark,
        [(str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        "id string, text string",
    ).repartition(3)


def test_csv_round_trip_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        JobOutput(spark, "job", str(tmp_path)).csv("out", awkward)
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), awkward.schema), awkward)


def test_latin_1_file_with_blank_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'v1,v2,,\r\nham,"café, ""x""\ny",more,\r\n'.encode("latin-1")
    )
    df = read_csv(spark, str(tmp_path), dialect=Dialect(encoding=LATIN_1))
    assert df.first().asDict() == {
        "v1": "ham",
        "v2": 'café, "x"\ny',
        "Unnamed: 2": "more",
        "Unnamed: 3": None,
    }


def test_schema_inference_ignores_missing_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "i,x.y,flag,mixed,text,none\n1,1,True,true,7,NA\nNA,2.5,False,True,x,\n3,null,,,N/A,NaN\n"
    )
    df = read_csv_inferred(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (1, 1.0, True, "true", "7", None),
        (3, *[None] * 5),
        (None, 2.5, False, "True", "x", None),
    ]


def test_read_matching_csv_filters_by_file_name(spark, tmp_path):
    for value, file_name in enumerate(
        ["raw-[apr]14.csv", "14.csv.raw", "raw-15.csv", "RAW-14.csv"]
    ):
        (tmp_path / file_name).write_text(f"x\n{value}\n")
    assert collect_sorted_rows(
        read_matching_csv(spark, str(tmp_path), ["raw", "14.csv"], "x int").select("x")
    ) == [(0,), (1,)]
    assert read_matching_csv(spark, str(tmp_path), ["absent"], "x int").count() == 0


def test_zip_round_trip(spark, awkward, tmp_path):
    write_zipped_csv(awkward, str(tmp_path / "zips"), "|")
    archives = list((tmp_path / "zips").glob("*.zip"))
    assert len(archives) == 3 and all(
        zipfile.ZipFile(path).testzip() is None for path in archives
    )
    unzipped_df = read_zipped_csv(
        spark, str(tmp_path / "zips"), awkward.columns, Dialect("|")
    )
    assert_same_rows(unzipped_df.drop(CORRUPT_RECORD_COLUMN), awkward)


def test_external_archives_are_read_by_column_name(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("one.txt", "b|a|c\n06|1,5|x\ntoo|short\n")
        archive.writestr("folder/two.txt", "a|b\n|2A\n")
        archive.writestr("folder/", "")
    actual = collect_sorted_rows(
        read_zipped_csv(spark, str(tmp_path), ["a", "b"], Dialect("|"))
    )
    assert actual == [
        ("1,5", "06", None),
        (None, "2A", None),
        (None, None, "too|short"),
    ]


def test_read_table_converts_nan_to_null(spark, tmp_path):
    data_dir = store(tmp_path, "t", [(float("nan"),), (1.0,)], "x double")
    assert collect_sorted_rows(read_table(spark, data_dir, "t")) == [(1.0,), (None,)]


def test_literal_table_preserves_exact_values(spark):
    rows = [(2**62, 0.1 + 0.2, 'é"\n', [1]), (None, None, None, None)]
    assert (
        collect_sorted_rows(
            literal_table(spark, rows, "a bigint, b double, c string, d array<int>")
        )
        == rows
    )


def test_warehouse_overwrites_table_even_after_catalog_entry_is_dropped(
    spark, tmp_path
):
    warehouse = CatalogWarehouse(spark, "replaced", str(tmp_path))
    assert overwrite_and_verify(warehouse, "t", spark.range(5)) == 5
    spark.sql("DROP TABLE replaced.t")
    assert overwrite_and_verify(warehouse, "t", spark.range(3)) == 3
    assert overwrite_and_verify(warehouse, "t", spark.range(2)) == 2


def test_job_output_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    output = JobOutput(spark, "job", str(tmp_path))
    assert [
        output.table("t", spark.range(num_rows)).count() for num_rows in (3, 2)
    ] == [3, 2]
    output.report("figures", spark.range(1))
    with pytest.raises(FileExistsError):
        output.table("notes.txt", spark.range(1))
    assert (
        report(tmp_path, "figures") == [{"id": 0}] and (tmp_path / "notes.txt").exists()
    )


def test_checkpoints_use_shared_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        get_shared_dir(spark).removeprefix("file://")
        in spark.sparkContext.getCheckpointDir()
    )


def test_fallback_checkpoint_dir_is_used_only_in_local_mode():
    checkpoint_dirs = []

    def make_fake_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))
    assert [get_shared_dir(make_fake_session("local[2]"))] == checkpoint_dirs


def test_collect_and_broadcast_size_limits(spark, setting):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = [
        get_physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(9), num_rows), "id")
        )
        for num_rows in (9, 10**9)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_string_length_counts_toward_broadcast_limit(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("tabulon.runtime.BROADCAST_VALUES", 100)
    right_dfs = (
        materialize_for_join(
            spark.range(9).selectExpr("id", f"repeat('x', {length}) AS text")
        )
        for length in (1, 1_000)
    )
    assert [
        "Broadcast" in get_physical_plan(spark.range(9).join(right_df, "id"))
        for right_df in right_dfs
    ] == [True, False]
