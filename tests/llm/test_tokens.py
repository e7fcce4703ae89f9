import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm import tokens
from tabulon.llm.tokens import Encoder, Vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"aZéÉ×ßΣ1.,'!\n\t\r\x0b\x1c\x85\xa0́  　中€",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def encoder_and_tokenizer(name: str):
    vocabulary = Vocabulary.load(name, 7)
    return Encoder(vocabulary), vocabulary.tokenizer()


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    assert encoder.works_by_word
    assert_matches_reference_tokenizer(encoder, tokenizer, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_word_cache_eviction_does_not_change_output(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    for seed in range(3):
        assert_matches_reference_tokenizer(
            *encoder_and_tokenizer(name),
            [generate_text("cc", 200, seed), *EDGE_CASE_TEXTS[1:]]
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json", 7).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(definition), 7)
    encoder = Encoder(vocabulary)
    assert not encoder.works_by_word
    assert_matches_reference_tokenizer(
        encoder, vocabulary.tokenizer(), EDGE_CASE_TEXTS[1:]
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = Encoder(Vocabulary.load("byte_bpe_50k.json", 7, special_as_text=True))
    assert 50256 not in encoder.encode(pa.array(["a <|endoftext|> b"])).values
