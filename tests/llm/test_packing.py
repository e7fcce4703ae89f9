import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm.packing import (
    OpenWindows,
    assemble_sequences,
    pack_best_fit,
    split_into_windows,
)
from tabulon.llm.tokens import Vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows, to_pandas


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", 1)


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_place_selects_best_fit_window(case):
    capacity, lengths = case
    windows = OpenWindows(capacity)
    used_by_window = {}
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_by_window.values() if used + length <= capacity),
            default=0,
        )
        window, offset = windows.place(length)
        assert offset == best_fit_offset == used_by_window.get(window, 0)
        used_by_window[window] = offset + length


def test_place_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        OpenWindows(8).place(9)


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 127,
        generate_text("aa", 30_000, 0),
        *(generate_text("bb", n % 14, n) for n in range(300)),
    ]
    packed_df = pack_best_fit(
        split_into_windows(documents(spark, texts), vocabulary, 64), 3, 64
    )
    pieces = to_pandas(packed_df, "doc_id", "start")
    sequences = to_pandas(assemble_sequences(packed_df, 64, pad_id=9)).set_index(
        "sequence_id"
    )
    ids_by_sequence = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids in sequences.ids.items()
    }

    tokenizer = vocabulary.tokenizer()
    for (_, group), text in zip(pieces.groupby("doc_id"), texts, strict=True):
        ids = np.concatenate(
            [
                ids_by_sequence[p.sequence_id][p.offset : p.offset + p.length]
                for p in group.itertuples()
            ]
        )
        assert ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        assert list(group.start) == list(range(0, len(ids), 64)) and set(
            group.doc_tokens
        ) == {len(ids)}
    for sequence_id, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == [0, *group.length.cumsum()[:-1]]
        assert list(group.length) == list(sequences.lengths[sequence_id])
        assert ids_by_sequence[sequence_id][group.length.sum() :].tolist() == [9] * (
            64 - group.length.sum()
        )
    assert pieces.length.sum() / (64 * len(ids_by_sequence)) > 0.99


def test_packs_longest_pieces_first_and_breaks_ties_by_key(spark):
    lengths = [3, 6, 2, 7, 6, 4]
    pieces_df = make_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        "doc_id int, start int, length int",
    )
    packed_df = pack_best_fit(with_conflicting_columns(pieces_df), 1, 10)
    placements = [
        row[1:]
        for row in collect_sorted_rows(
            packed_df.select("doc_id", "sequence_id", "offset")
        )
    ]
    assert placements == [(0, 7), (1, 0), (1, 6), (0, 0), (2, 0), (2, 6)]
    assert_same_rows(
        pack_best_fit(pieces_df.repartition(4), 2, 10), pack_best_fit(pieces_df, 2, 10)
    )


def test_handles_duplicate_rows_null_keys_and_empty_input(spark, vocabulary):
    docs_df = make_df(
        spark, [(1, "a b"), (1, "a b"), (None, None)], "doc_id bigint, text string"
    )
    packed_df = pack_best_fit(split_into_windows(docs_df, vocabulary), 1)
    assert collect_sorted_rows(packed_df.select("doc_id", "length", "offset")) == [
        (1, 3, 0),
        (1, 3, 3),
        (None, 1, 6),
    ]
    assert (
        assemble_sequences(
            pack_best_fit(split_into_windows(docs_df.limit(0), vocabulary), 1)
        ).count()
        == 0
    )
