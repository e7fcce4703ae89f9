import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm.scanning import Words, text_slices, word_count
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

TEXTS_STRATEGY = st.lists(
    st.text(st.sampled_from("abAB1é \t\n\x0b\x00. 中"), max_size=30),
    min_size=1,
    max_size=6,
)


def to_word_lists(words: Words) -> list[list[str]]:
    text_bytes = words.text.values.tobytes()
    all_words = [
        text_bytes[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [
        all_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    expected = [
        [word.decode() for word in text.encode().lower().split()] for text in texts
    ]
    assert (
        to_word_lists(Words.between_spaces(pa.array(["skipped", *texts])[1:]))
        == expected
    )


def test_splits_words_on_unicode_punctuation():
    assert to_word_lists(
        Words.of_letters(pa.array(["«Été»—l’an,2 X。かな", "", "?"]))
    ) == [
        ["été", "l", "an", "2", "x", "かな"],
        [],
        [],
    ]


def test_hashes_are_equal_iff_words_are_equal():
    words = [
        "a" * length + suffix for length in range(1, 80) for suffix in ("", "b", "\x00")
    ]
    forward_hashes, reversed_hashes = Words.between_spaces(
        pa.array([" ".join(words), "\n".join(reversed(words))])
    ).hashes()
    assert len(set(forward_hashes)) == len(words) and list(forward_hashes) == list(
        reversed_hashes[::-1]
    )


def test_slicing_does_not_split_texts():
    batches = list(text_slices(pa.array(["aa", None, "b" * 50, "c", "d"]), 10))
    assert [batch.to_pylist() for _, batch in batches] == [
        ["aa", ""],
        ["b" * 50],
        ["c", "d"],
    ]


def test_word_count(spark):
    actual = collect_sorted_rows(
        documents(spark, EDGE_CASE_TEXTS).select("doc_id", word_count("text"))
    )
    assert actual == [
        (doc_id, len(re.findall(r"[^ \t-\r]+", text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
