"""Text message preprocessing: ingestion, lemmatization, sequence encoding and training splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import holds, seeded_hash
from tabulon.functions.strings import clean_text, concat_fields
from tabulon.operators.sampling import (
    balanced_weights,
    class_sizes,
    downsample_majority,
    value_for_stratum,
    split_ordered,
    with_batches,
)
from tabulon.operators.text import (
    build_vocabulary,
    encode_sequences,
    collect_tokens,
    lemmatize,
    pad_sequences,
)
from tabulon.runtime import run_concurrently, spread
from tabulon.sources.delimited import LATIN_1, Dialect, read_csv
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table

KEY = "message_id"
VOCABULARY_SIZE = 3000

# Text containing unquoted commas overflows into these columns, which have blank names in the CSV header.
OVERFLOW_COLUMNS = ["unnamed_2", "unnamed_3", "unnamed_4"]
MESSAGE_DIALECT = Dialect(encoding=LATIN_1, keep_empty_text=False)


def assemble_messages(
    raw: DataFrame, overflow_columns: Sequence[str] = OVERFLOW_COLUMNS
) -> DataFrame:
    """Concatenate each message's text with its overflow columns and add a ``label`` (1 for spam)."""
    return raw.select(
        F.col(KEY).cast("bigint"),
        F.col("v1").alias("category"),
        holds(F.col("v1") == "spam").cast("int").alias("label"),
        concat_fields(["v2", *overflow_columns], null_as="").alias("message"),
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled messages from the ``text_messages`` table."""
    return assemble_messages(read_table(spark, data_dir, "text_messages"))


def read_message_files(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read messages from Latin-1 CSV files, including any text that overflowed into unnamed columns."""
    raw = read_csv(spark, path, dialect=replace(MESSAGE_DIALECT, multiline=multiline))
    return assemble_messages(
        raw, [name for name in raw.columns if name.startswith("Unnamed: ")]
    )


def tokenize(
    messages: DataFrame, data_dir: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the tokens of each message's ``clean_text``, lemmatized using the ``word_forms`` lexicon."""
    cleaned = spread(messages).withColumn("clean_text", clean_text("message"))
    return lemmatize(
        cleaned,
        KEY,
        "clean_text",
        read_table(messages.sparkSession, data_dir, "word_forms"),
        keep_columns,
    )


def split_train_validation_test(messages: DataFrame) -> DataFrame:
    """Split messages in file order into 70% train, 15% validation and the remainder test."""
    return split_ordered(messages, KEY, {"train": 0.7, "validation": 0.15}, "test")


def downsample_train_split(messages: DataFrame) -> DataFrame:
    """Downsample the train split to equal class sizes, leaving the other splits unchanged."""
    balanced = downsample_majority(
        messages.where("split = 'train'"), KEY, "label", [0, 1]
    )
    return balanced.unionByName(messages.where("split != 'train'"))


def downsampled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the first 70% of messages into a balanced train split and use the last 30% for validation."""
    return downsample_train_split(
        split_ordered(read_messages(spark, data_dir), KEY, {"train": 0.7}, "validation")
    )


def message_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the messages as Latin-1 CSV, then read them back with overflow columns merged into the text."""
    # Spark rejects duplicate column names on write, so each blank header has a different length.
    blank_headers = {
        name: " " * width for width, name in enumerate(OVERFLOW_COLUMNS, 1)
    }
    raw = spread(read_table(spark, data_dir, "text_messages")).withColumnsRenamed(
        blank_headers
    )
    return read_message_files(
        spark,
        JobOutput(spark, "message_ingest", output_dir).csv(
            "files", raw, MESSAGE_DIALECT
        ),
    )


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's cleaned text and its lemmas, excluding stop words."""
    tokens = tokenize(read_messages(spark, data_dir), data_dir, ["clean_text"])
    return collect_tokens(tokens, KEY, "lemma", "kept", ["clean_text"]).selectExpr(
        KEY,
        "clean_text",
        "array_join(kept, ' ') AS lemmas",
        "size(kept) AS lemma_count",
    )


def message_vocabulary(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build a vocabulary of the most frequent lemmas, with deterministic IDs."""
    vocabulary = build_vocabulary(
        tokenize(read_messages(spark, data_dir), data_dir), KEY, size
    )
    return vocabulary.withColumnRenamed("texts", "messages")


def message_sequences(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Encode messages as padded sequences of token IDs, dropping those with no in-vocabulary lemma."""
    tokens = tokenize(read_messages(spark, data_dir), data_dir, ["label"])
    encoded = encode_sequences(
        tokens, KEY, build_vocabulary(tokens, KEY, size), ["label"]
    )
    sequences = encoded.select(
        KEY, "label", F.size("token_ids").alias("token_count"), "token_ids"
    )
    return pad_sequences(sequences.where("token_count > 0"), "token_ids")


def message_training_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 64, seed: int = 0
) -> DataFrame:
    """Assign each message a split, class weight and batch. Train rows are shuffled; other splits keep file order."""
    labels = read_messages(spark, data_dir).select(KEY, "label")
    messages, class_counts = run_concurrently(
        spark,
        lambda: split_train_validation_test(labels),
        lambda: class_sizes(labels, "label"),
    )
    weighted = messages.withColumns(
        {
            "class_weight": value_for_stratum(
                "label", balanced_weights(class_counts)
            ).cast("double"),
            "lot": F.when(F.col("split") == "train", seeded_hash(KEY, seed)),
        }
    )
    return with_batches(weighted, ["lot", KEY], batch_size, ["split"]).drop("lot")


def message_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message splits and labels after downsampling the majority class in the train split."""
    return downsampled_messages(spark, data_dir).select(KEY, "split", "label")
