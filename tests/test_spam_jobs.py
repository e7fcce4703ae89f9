import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tabulon.learning.encoders import OnnxEncoder, embed_text
from tabulon.learning.staged import StagedTraining
from tabulon.operators.text import (
    build_vocabulary,
    encode_sequences,
    lemmatize,
    pad_sequences,
)
from tabulon.plans import messages, spam
from tests.support import (
    f1,
    make_df,
    logistic_probabilities,
    report,
    collect_sorted_rows,
    run_sql,
    store,
    to_pandas,
)

MESSAGE_SCHEMA = "message_id bigint, v1 string, v2 string, unnamed_2 string, unnamed_3 string, unnamed_4 string"


def test_text_pipeline_handles_stop_words_ties_and_padding(spark):
    word_forms = [
        ("was", "be", False),
        ("be", "be", True),
        ("made", "make", True),
        ("cats", "cat", False),
    ]
    texts = make_df(
        spark,
        [(2, "ant  cats"), (1, "was zoo made ant zoo cat"), (3, "was"), (4, None)],
        "id int, text string",
    )
    tokens = lemmatize(
        texts,
        "id",
        "text",
        make_df(spark, word_forms, "word string, lemma string, is_stop boolean"),
    )
    vocabulary = build_vocabulary(tokens, "id", 3)
    assert collect_sorted_rows(vocabulary) == [(1, "zoo", 2, 1), (2, "ant", 2, 2)]
    padded_df = pad_sequences(encode_sequences(tokens, "id", vocabulary), "token_ids")
    assert collect_sorted_rows(padded_df) == [
        (1, [1, 2, 1]),
        (2, [2, 0, 0]),
        (3, [0, 0, 0]),
        (4, [0, 0, 0]),
    ]


def test_ingest_preserves_latin_1_characters(spark, tmp_path):
    # The messages are synthetic test data.
    data_dir = store(
        tmp_path,
        "text_messages",
        [(1, "Spam", ' "é"\\\n★', "NA", "", "x,")],
        MESSAGE_SCHEMA,
    )
    assert collect_sorted_rows(messages.message_ingest(spark, data_dir)) == [
        (1, "Spam", 0, ' "é"\\\n? NA  x,')
    ]


def test_detector_identifies_spam_in_test_split(spark, tables, tmp_path):
    predictions = to_pandas(spam.spam_detector(spark, tables, str(tmp_path)))
    test = predictions[predictions.split == "test"]
    assert (
        len(predictions) == len(run_sql(tables, "FROM text_messages"))
        and f1(test.label, test.prediction) > 0.8
    )
    assert [
        entry["share"] * entry["weight"] for entry in report(tmp_path, "classes")
    ] == pytest.approx([0.5, 0.5])
    losses = {entry["split"]: entry["log_loss"] for entry in report(tmp_path, "losses")}
    assert losses["test"] == pytest.approx(
        -np.log(1 - abs(test.label - test.probability)).mean()
    )


def test_learning_curve(spark, tables):
    curve = to_pandas(spam.spam_resumed_training(spark, tables), "epoch")
    train = curve[curve.split == "train"]
    validation = curve[curve.split == "validation"]
    assert list(train.epoch) == list(validation.epoch) == list(range(1, 61))
    assert (
        train.log_loss.iloc[-1] < min(0.5, train.log_loss.iloc[0])
        and validation.accuracy.iloc[-1] > 0.85
    )


def test_resumed_training_matches_uninterrupted_run(spark, tmp_path):
    rows = [
        ([0], 0, "train"),
        ([1, 2], 1, "train"),
        ([], 0, "train"),
        ([1], 1, "validation"),
    ]
    df = make_df(spark, rows, "present array<int>, label int, split string")
    uninterrupted = StagedTraining(str(tmp_path / "unbroken"), [6]).run(df, 3)

    training = StagedTraining(str(tmp_path / "stopped"), [2, 4, 6])
    assert training.run(df, 3, until=4).epoch == 4
    (tmp_path / "stopped" / "epoch-6").mkdir()
    (tmp_path / "stopped" / "epoch-6" / "model.json").write_text(
        '{"type": "a save that was cut sh'
    )
    training.run(df, 3)
    assert training.latest(spark).curve == uninterrupted.curve
    assert [row.prediction for row in uninterrupted.transform(df).collect()] == [
        0,
        1,
        0,
        1,
    ]


def test_embedding_classifier_minimizes_class_balanced_loss(spark, tables):
    predictions = to_pandas(spam.embedding_classifier(spark, tables), "vec_id").merge(
        to_pandas(run_sql(tables, "FROM embeddings"))
    )
    train = predictions[predictions.split == "train"]
    assert list(train.index) == list(range(7 * len(predictions) // 10))

    # Oversample each row in proportion to the other class's size to balance the classes exactly.
    class_counts = np.bincount(train.target)
    oversampled_idx = np.repeat(
        train.index, class_counts[1 - train.target] // np.gcd(*class_counts)
    )
    y = train.target.values[oversampled_idx]
    optimal_probs = logistic_probabilities(
        np.stack(train.embedding).astype(float)[oversampled_idx],
        y,
        np.full(len(y), True),
        alpha=1e-3,
    )
    actual_loss, optimal_loss = (
        -np.log(1 - abs(y - p)).mean()
        for p in (train.probability.values[oversampled_idx], optimal_probs)
    )
    assert actual_loss < optimal_loss + 0.01


def test_encoder_detector_with_word_vectors(spark, tmp_path):
    # The messages and vectors are synthetic test data.
    texts = [
        ("spam", "WIN a prize!"),
        ("ham", "lunch?"),
        ("ham", "see you at lunch"),
        ("ham", None),
    ] * 10
    data_dir = store(
        tmp_path,
        "text_messages",
        [(i, *row, None, None, None) for i, row in enumerate(texts)],
        MESSAGE_SCHEMA,
    )
    store(
        tmp_path,
        "vectors",
        [("win", [1, 0]), ("prize", [3, 0]), ("lunch", [0, 1])],
        "word string, vector array<float>",
    )
    predictions = to_pandas(
        spam.spam_encoder_detector(
            spark, data_dir, f"{data_dir}/vectors.parquet", str(tmp_path / "out")
        )
    )
    assert (
        len(predictions) == 40 and (predictions.prediction == predictions.label).all()
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "embeddings"))
    )[0] == (0, 1, [2, 0])
    assert len(list((tmp_path / "out" / "stages").iterdir())) == 3

    store(
        tmp_path,
        "other",
        [("win", [0, 1]), ("lunch", [1, 0])],
        "word string, vector array<float>",
    )
    with pytest.raises(ValueError, match="holds stages of"):
        spam.spam_encoder_detector(
            spark, data_dir, f"{data_dir}/other.parquet", str(tmp_path / "out")
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "embeddings"))
    )[0] == (0, 1, [2, 0])


def test_out_of_vocabulary_words_use_unk_vector_regardless_of_corpus(spark, tmp_path):
    # The messages and vectors are synthetic test data.
    store(
        tmp_path,
        "word_vectors",
        [("win", [4, 0]), ("[UNK]", [0, 2])],
        "word string, vector array<float>",
    )
    for num_extra_messages in (0, 50):
        texts = ["Win qwzx", *["qwzx qwzx"] * num_extra_messages]
        rows = [(i, "ham", text, None, None, None) for i, text in enumerate(texts)]
        data_dir = store(tmp_path, "text_messages", rows, MESSAGE_SCHEMA)
        assert collect_sorted_rows(spam.message_embeddings(spark, data_dir))[0] == (
            0,
            0,
            [2, 1],
        )


def test_stored_word_vectors_are_predictive_of_spam(spark, tables):
    test = to_pandas(spam.spam_encoder_detector(spark, tables).where("split = 'test'"))
    assert f1(test.label, test.prediction) > 0.7


def test_learns_rare_word_in_large_vocabulary(spark, tmp_path):
    # Synthetic messages: 25,000 words occur in both classes, each more often than the word that indicates spam.
    filler_text = " ".join(f"w{i}" for i in range(25_000))
    texts = [("ham", filler_text), ("spam", filler_text)] * 5 + [
        ("ham", ""),
        ("spam", "zzz"),
    ] * 5
    store(
        tmp_path,
        "word_forms",
        [("the", "the", True)],
        "word string, lemma string, is_stop boolean",
    )
    data_dir = store(
        tmp_path,
        "text_messages",
        [(i, *row, *[None] * 3) for i, row in enumerate(texts)],
        MESSAGE_SCHEMA,
    )
    predictions = to_pandas(
        spam.spam_detector(spark, data_dir).where("split != 'train'")
    )
    assert (predictions.prediction == predictions.label).all()
    curve = spam.spam_resumed_training(spark, data_dir).where(
        "split = 'validation' AND epoch = 60"
    )
    assert curve.first().accuracy == 1


def identity_onnx_model() -> bytes:
    """Return an ONNX model, in protobuf wire format, that outputs each token's ID as its hidden state."""

    def encode_field(field_number: int, *parts: bytes | int) -> bytes:
        if isinstance(parts[0], int):
            return bytes([field_number << 3, parts[0]])
        return bytes([field_number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    def encode_int64_tensor(field_number: int, name: bytes) -> bytes:
        return encode_field(
            field_number,
            encode_field(1, name),
            encode_field(2, encode_field(1, encode_field(1, 7))),
        )

    node = encode_field(
        1,
        encode_field(1, b"input_ids"),
        encode_field(1, b"axes"),
        encode_field(2, b"states"),
        encode_field(4, b"Unsqueeze"),
    )
    axes = encode_field(
        5,
        encode_field(1, 1),
        encode_field(2, 7),
        encode_field(7, 2),
        encode_field(8, b"axes"),
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"g"),
        axes,
        encode_int64_tensor(11, b"input_ids"),
        encode_int64_tensor(12, b"states"),
    )
    return encode_field(1, 8) + graph + encode_field(8, encode_field(2, 13))


def test_onnx_encoder_does_not_truncate_long_texts(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "b": 2, "c": 3}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(identity_onnx_model())
    encoder = OnnxEncoder(
        str(tmp_path / "model.onnx"),
        str(tmp_path / "tokenizer.json"),
        width=1,
        window=4,
    )
    texts = make_df(
        spark, zip(["b", "a " * 9 + "c " * 9, None]), "text string"
    ).coalesce(1)
    assert texts.select(embed_text("text", encoder)).collect() == [
        ([2.0],),
        ([2.0],),
        ([0.0],),
    ]
