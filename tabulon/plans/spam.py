"""Spam detection using hashed lemma features or embeddings from a frozen encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import finite_or_null
from tabulon.learning.base import TrainingData
from tabulon.learning.encoders import TextEncoder, WordVectorEncoder, embed_text
from tabulon.learning.linear import Logistic
from tabulon.learning.metrics import binary_scores, probability_scores
from tabulon.learning.problems import as_binary
from tabulon.learning.staged import CURVE_SCHEMA, SigmoidUnit, StagedTraining
from tabulon.learning.store import save_model
from tabulon.learning.words import WORD_FEATURES, fit_word_classifier, word_indices
from tabulon.operators.sampling import balanced_weights, class_sizes, split_ordered
from tabulon.operators.text import collect_tokens
from tabulon.plans.messages import (
    KEY,
    downsampled_messages,
    read_messages,
    split_train_validation_test,
    tokenize,
    downsample_train_split,
)
from tabulon.runtime import (
    materialize,
    materialize_with_count,
    run_concurrently,
    spread,
    choose_num_partitions,
)
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import literal_table, read_table

SCORED_COLUMNS = [KEY, "split", "label", "probability", "prediction"]


def spam_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = WORD_FEATURES,
) -> DataFrame:
    """Predict each message's spam probability with a class-weighted classifier trained on lemmas.

    All lemmas are hashed to ``width`` features. Saves the ``model`` and reports the class distribution and
    weights, the loss per split and the confusion matrices.
    """
    output = JobOutput(spark, "spam_detector", output_dir)
    tokens = tokenize(
        split_train_validation_test(read_messages(spark, data_dir)),
        data_dir,
        ["split", "label"],
    )
    messages = materialize(
        collect_tokens(tokens, KEY, "lemma", "words", ["split", "label"])
    )
    train = messages.where("split = 'train'")
    counts = class_sizes(train, "label")
    weights = balanced_weights(counts)
    output.report(
        "classes",
        [
            dict(label=label, share=n / sum(counts.values()), weight=weights[label])
            for label, n in sorted(counts.items())
        ],
    )
    model = fit_word_classifier(train, weights, width=width)
    save_model(spark, model, output.path("model"))
    return _report_predictions(output, model.transform(messages))


def spam_resumed_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = WORD_FEATURES,
) -> DataFrame:
    """Train a spam model, checkpointing every 20 epochs, and return its learning curve.

    All lemmas are hashed to ``width`` features. Reusing the ``output_dir`` of an interrupted run resumes
    training from its latest checkpoint.
    """
    tokens = tokenize(
        downsampled_messages(spark, data_dir), data_dir, ["split", "label"]
    )
    messages = collect_tokens(tokens, KEY, "lemma", "words", ["split", "label"])
    examples = messages.select(
        "split", "label", word_indices("words", width).alias("present")
    )
    lexicon_hash = (
        read_table(spark, data_dir, "word_forms")
        .selectExpr("bit_xor(xxhash64(*))")
        .first()[0]
    )
    checkpoint_dir = JobOutput(spark, "spam_resumed_training", output_dir).path(
        "stages"
    )
    trainer = StagedTraining(
        checkpoint_dir, inputs=f"the hashed lemmas of lexicon {lexicon_hash}"
    )
    return literal_table(
        spark, _train_in_stages(trainer, examples, width).curve, CURVE_SCHEMA
    )


def message_embeddings(
    spark: SparkSession,
    data_dir: str,
    encoder: TextEncoder | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode each full message as one pooled vector with a frozen encoder and write the ``embeddings`` table.

    ``encoder`` is an encoder instance, such as an ``OnnxEncoder``, or the path to a Parquet table of word
    vectors. It defaults to the ``word_vectors`` table.
    """
    embeddings = spread(read_messages(spark, data_dir)).select(
        KEY,
        "label",
        embed_text("message", _resolve_encoder(spark, data_dir, encoder)).alias(
            "embedding"
        ),
    )
    return JobOutput(spark, "message_embeddings", output_dir).table(
        "embeddings", embeddings
    )


def spam_encoder_detector(
    spark: SparkSession,
    data_dir: str,
    encoder: TextEncoder | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each message's spam probability with a sigmoid unit trained on a frozen encoder's embeddings.

    Messages are encoded once. The model is trained on class-balanced rows and checkpointed between stages.
    If ``output_dir`` contains checkpoints from a different encoder, the job fails before overwriting anything.
    """
    output = JobOutput(spark, "spam_encoder_detector", output_dir)
    encoder = _resolve_encoder(spark, data_dir, encoder)
    trainer = StagedTraining(
        output.path("stages"),
        rate=0.2,
        alpha=1e-4,
        inputs=f"encoder {encoder.fingerprint}",
    )
    trainer.resumed(spark, encoder.width)
    embeddings = message_embeddings(spark, data_dir, encoder, output.folder)
    messages = split_train_validation_test(
        embeddings.withColumnRenamed("embedding", "features")
    )
    examples = downsample_train_split(messages.where("split != 'test'"))
    model = _train_in_stages(trainer, examples, encoder.width)
    output.report("learning_curve", literal_table(spark, model.curve, CURVE_SCHEMA))
    return _report_predictions(output, model.transform(messages))


def embedding_classifier(
    spark: SparkSession, data_dir: str, positive_label: int = 0, width: int = 64
) -> DataFrame:
    """Fit a class-weighted one-vs-rest logistic regression on stored embeddings and return its predictions."""
    is_valid = (F.size("embedding") == width) & F.forall(
        "embedding", lambda value: finite_or_null(value).isNotNull()
    )
    valid_embeddings = read_table(spark, data_dir, "embeddings").where(
        F.isnotnull("label") & is_valid
    )
    vectors = split_ordered(valid_embeddings, "vec_id", {"train": 0.7}, "test").select(
        "vec_id",
        "split",
        (F.col("label") == positive_label).cast("int").alias("target"),
        F.col("embedding").cast("array<double>").alias("features"),
    )
    train = vectors.where("split = 'train'").selectExpr(
        "features", "CAST(target AS double) AS label"
    )
    model = Logistic(alpha=0.0, balanced=True, tolerance=1e-3).fit(
        TrainingData.merged(train, [0] * width, 2)
    )
    return as_binary(model.transform(vectors)).drop("features")


def _resolve_encoder(
    spark: SparkSession, data_dir: str, encoder: TextEncoder | str | None
) -> TextEncoder:
    if encoder is None:
        return WordVectorEncoder.from_table(read_table(spark, data_dir, "word_vectors"))
    return (
        WordVectorEncoder.from_table(spark.read.parquet(encoder))
        if isinstance(encoder, str)
        else encoder
    )


def _train_in_stages(trainer: StagedTraining, df: DataFrame, width: int) -> SigmoidUnit:
    """Run each training stage independently, restoring state only from the previous stage's checkpoint."""
    materialized, row_count = materialize_with_count(df)
    coalesced = materialized.coalesce(
        choose_num_partitions(df.sparkSession, row_count, 5_000, 100_000)
    )
    for epoch in trainer.stages:
        trainer.run(coalesced, width, until=epoch)
    return trainer.latest(df.sparkSession)


def _report_predictions(output: JobOutput, scored: DataFrame) -> DataFrame:
    predictions = materialize(as_binary(scored).select(SCORED_COLUMNS))
    run_concurrently(
        output.spark,
        lambda: output.report("losses", probability_scores(predictions, ["split"])),
        lambda: output.report("confusion", binary_scores(predictions, ["split"])),
    )
    return predictions
