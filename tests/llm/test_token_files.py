from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tabulon.llm.token_files import TokenFiles, write_token_files
from tabulon.llm.tokens import Vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "# the end id # inside",
    generate_text("cc", 20_000, 0),
    *(generate_text("aa", n, n) for n in range(120)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", 2)


@pytest.fixture(scope="module")
def expected(vocabulary):
    encodings = vocabulary.tokenizer().encode_batch(
        [text or "" for text in TEXTS], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    write_token_files(
        documents(spark, TEXTS),
        str(output_dir),
        vocabulary,
        sequence_length=16,
        tokens_per_file=3_000,
    )
    return output_dir


def read_token_documents(spark, files):
    return [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in collect_sorted_rows(files.documents(spark))
    ]


def test_documents_round_trip_in_order(spark, written, expected):
    files = TokenFiles.open(spark, str(written))
    offsets = accumulate(map(len, expected), initial=0)
    assert len(files.names) > 3 and read_token_documents(spark, files) == list(
        zip(range(len(TEXTS)), offsets, expected)
    )


def test_files_are_standard_arrow_ipc_with_fixed_length_sequences(written, expected):
    table = pa.concat_tables(
        pa.ipc.open_file(path).read_all() for path in sorted(written.glob("*.arrow"))
    )
    assert table.schema.types[:2] == [
        pa.list_(pa.uint16(), 16),
        pa.list_(pa.bool_(), 16),
    ]
    ids, mask = (np.array(table[name].to_pylist()) for name in ("input_ids", "mask"))
    assert (
        ids[mask].tolist() == np.concatenate(expected).tolist() and not ids[~mask].any()
    )


def test_random_access_is_zero_copy(spark, written, expected):
    files = TokenFiles.open(spark, str(written))
    allocated_before = pa.total_allocated_bytes()
    sequences = [files[i] for i in reversed(range(len(files)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert pa.concat_arrays(
        [ids.filter(mask) for ids, mask in reversed(sequences)]
    ).to_pylist() == sum(expected, [])
    with pytest.raises(IndexError):
        files[len(files)]


@pytest.mark.usefixtures("many_partitions")
def test_handles_null_keys_duplicate_keys_and_large_ids(spark, tmp_path):
    docs_df = make_df(
        spark,
        [(5, "b"), (-(2**62), ""), (5, "a"), (None, "c"), (5, "a")],
        "doc_id bigint, text string",
    )
    files = write_token_files(
        docs_df, str(tmp_path), Vocabulary.load("byte_bpe_50k.json", 70_000)
    )
    assert sorted(read_token_documents(spark, files), key=lambda row: row[1]) == [
        (None, 0, [66, 70_000]),
        (-(2**62), 2, [70_000]),
        (5, 3, [64, 70_000]),
        (5, 5, [64, 70_000]),
        (5, 7, [65, 70_000]),
    ]


def test_handles_empty_input_and_rejects_non_empty_output_dir(
    spark, vocabulary, written, tmp_path
):
    files = write_token_files(documents(spark, []), str(tmp_path / "none"), vocabulary)
    assert len(files) == 0 and read_token_documents(spark, files) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(written), vocabulary)
