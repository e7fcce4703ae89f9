import pytest

from tabulon.llm.language import fit_languages
from tests.llm.texts import (
    LANGUAGES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = "text string, lang string"
LABELLED_TEXTS = [
    (generate_text(lang, 150, seed), lang) for lang in LANGUAGES for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "dd"),
        (" ", "dd"),
        ("unlabelled", None),
        *LABELLED_TEXTS[:1] * 50,
    ]
    return fit_languages(
        with_conflicting_columns(
            make_df(spark, LABELLED_TEXTS + edge_case_rows, SCHEMA)
        )
    )


def detect_languages(spark, model, texts, **options):
    predictions_df = documents(spark, texts).select(
        "doc_id", model.identify(**options).alias("found")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df.select("doc_id", "found.*"))
    ]


def test_identifies_held_out_texts_of_any_length_and_case(spark, model):
    cases = [
        (generate_text(lang, num_words, 99), lang)
        for lang in LANGUAGES
        for num_words in (8, 40, 600, 200_000)
    ]
    cases += [(text.upper(), lang) for text, lang in cases[1::4]]
    predictions = detect_languages(spark, model, [text for text, _ in cases])
    assert set(model.dictionaries) == set(LANGUAGES)
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for _, lang in cases
    ]
    assert all(0 < margin < 1 for _, margin, _ in predictions)


def test_prediction_uses_full_text(spark, model):
    assert (
        detect_languages(
            spark,
            model,
            [f"{generate_text('aa', 3_000, 1)} {generate_text('bb', 9_000, 1)}"],
        )[0][0]
        == "bb"
    )


def test_low_margin_predictions_are_rejected_but_keep_label(spark, model):
    texts = [
        f"{generate_text('aa', 900, 1)} {generate_text('cc', 850, 1)}",
        "中文字" * 9,
        generate_text("aa", 900, 1),
    ]
    bilingual, unknown_language, monolingual = detect_languages(spark, model, texts)
    assert bilingual[0] in ("aa", "cc") and unknown_language[0] in LANGUAGES
    assert (bilingual[2], unknown_language[2], monolingual[2]) == (True, True, False)


def test_rejects_evenly_mixed_bilingual_texts(spark, model):
    texts = [
        f"{generate_text('aa', 900, seed)} {generate_text('cc', 850, seed)}"
        for seed in range(100, 120)
    ]
    assert all(rejected for _, _, rejected in detect_languages(spark, model, texts))


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        detect_languages(spark, model, [None, "", " \n", "12 + 3 €"])
        == [("und", 0.0, True)] * 4
    )
    assert detect_languages(spark, model, []) == []


def test_handles_single_language_and_empty_training_sets(spark):
    single_language_model, empty_model = (
        fit_languages(make_df(spark, rows, SCHEMA))
        for rows in (LABELLED_TEXTS[:30], [])
    )
    assert detect_languages(
        spark, single_language_model, [generate_text("aa", 90, 99)]
    )[0][::2] == ("aa", False)
    assert detect_languages(spark, empty_model, [generate_text("aa", 90, 99)]) == [
        ("und", 0.0, True)
    ]


def test_sampling_is_independent_of_row_order_duplicates_and_partitioning(spark):
    training_dfs = make_df(spark, LABELLED_TEXTS, SCHEMA), make_df(
        spark, LABELLED_TEXTS[::-1] * 2, SCHEMA
    ).repartition(5)
    first_model, second_model = (
        fit_languages(df, texts_per_language=7) for df in training_dfs
    )
    assert first_model == second_model
