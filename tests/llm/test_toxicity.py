import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm.segments import maximal_segments
from tabulon.llm.toxicity import Calibration
from tabulon.llm.toxicity_training import fit_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

# Synthetic stand-ins for insults: four frequent words and many rare words that share a stem.
TOXIC_WORDS = ["grok", "blarg", "zürp", "vexil"] * 6 + [
    f"snar{suffix}" for suffix in "abcdefghijklmnopqrstuvwx"
]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = generate_text("cc", num_words, seed).split()
    for _ in range(4):
        words.insert(rng.randrange(num_words), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def score_toxicity(spark, model, texts):
    scored_df = (
        documents(spark, texts).withColumn("found", model.assess()).orderBy("doc_id")
    )
    return [row.found for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with 300 near-duplicates of one toxic text, whose benign words must not be learned as toxic."""
    duplicated_text = f"{make_toxic_text(0)} picnic meadow basket lemonade"
    toxic_texts = [
        *(make_toxic_text(seed) for seed in range(1, 60)),
        *(replace_words(duplicated_text, 1, seed) for seed in range(300)),
    ]
    texts = [
        *toxic_texts,
        *(generate_text("cc", 120, seed) for seed in range(100, 600)),
        None,
        "",
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(None, 1), (0, None), (1, 1), (10**6, 0)]
    return fit_toxicity(
        documents(spark, texts),
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA)),
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    def find_segments(start, end):
        spans = [
            (sum(scores[a:b]), a - b, -a, b)
            for a in range(start, end)
            for b in range(a + 1, end + 1)
        ]
        best_score, _, neg_start, stop = max(spans, default=(0, 0, 0, 0))
        return (
            [
                *find_segments(start, -neg_start),
                (-neg_start, stop - 1, best_score),
                *find_segments(stop, end),
            ]
            if best_score > 0
            else []
        )

    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    increasing_prefix_pairs = [
        pair for pair in pairwise(accumulate(scores, initial=0)) if pair[1] > pair[0]
    ]
    actual = [
        (positive_indices[first], positive_indices[last], score)
        for first, last, score in maximal_segments(increasing_prefix_pairs)
    ]
    assert actual == find_segments(0, len(scores))


def test_passage_surprisal_decreases_with_text_length():
    surprisal = Calibration(0.01, 0.05).surprise(
        np.array([8.0, 8.0, 8.0, 5_000.0]), np.array([10, 1_000, 10**6, 10])
    )
    assert surprisal[:3] == pytest.approx(
        [*-np.log(1 - np.exp(-np.array([0.1, 10]) * np.exp(-8))), 0]
    )
    assert surprisal[3] == pytest.approx(5_000 - np.log(0.1))


def test_classifies_held_out_texts(spark, model):
    toxic_texts = [make_toxic_text(seed) for seed in range(1_000, 1_100)]
    clean_texts = [
        generate_text("cc", 5 * seed, 2_000 + seed) for seed in range(1, 200)
    ]
    predictions = score_toxicity(
        spark,
        model,
        [
            *toxic_texts,
            *clean_texts,
            "picnic meadow basket lemonade " * 9,
            "SNARXX, snaryy! Snarzz",
        ],
    )
    assert [prediction.toxic for prediction in predictions] == [True] * 100 + [
        False
    ] * 200 + [True]
    assert all(
        0 <= prediction.score <= 1 and prediction.toxic == (prediction.score >= 0.5)
        for prediction in predictions
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zürp, blarg é grok vexil", "vexil GROK blarg zürp"]
    text = " ".join(
        [
            generate_text("cc", 100_000, 1),
            passages[0],
            generate_text("cc", 100_000, 2),
            passages[1],
        ]
    )
    _, prediction = score_toxicity(spark, model, ["é grok", text])
    assert (
        prediction.toxic
        and [text[passage.start : passage.end] for passage in prediction.passages]
        == passages
    )
    assert all(passage.p_value < 0.05 for passage in prediction.passages)


def test_edge_case_texts_get_minimum_score(spark, model):
    predictions = score_toxicity(spark, model, EDGE_CASE_TEXTS)
    assert len({prediction.score for prediction in predictions}) == 1 and not any(
        prediction.toxic or prediction.passages for prediction in predictions
    )
    assert score_toxicity(spark, model, []) == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    texts = [make_toxic_text(1), make_toxic_text(2), None]
    degenerate_model = fit_toxicity(
        documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert not any(
        prediction.toxic
        for prediction in score_toxicity(spark, degenerate_model, texts)
    )
