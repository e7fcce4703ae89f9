"""Text preprocessing: lemmatization, vocabulary building and token id encoding.

A lexicon has the columns ``word``, ``lemma`` and ``is_stop``. A token table has one row per token: the
document key, the token's ``position`` and its ``lemma``, which is null for dropped tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column
from tabulon.operators.ordering import desc_nulls_last, page
from tabulon.runtime import materialize_for_join, materialize_with_metrics


def lemmatize(
    df: DataFrame,
    key: str,
    text_col: str,
    lexicon: DataFrame,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize and lemmatize space-separated text, returning a token table.

    A token missing from the lexicon is its own lemma; a token is dropped if it or its lemma is a stop word.
    Every document has a row at position 0, and ``keep_cols`` are populated only on that row.
    """
    stop_lemmas = lexicon.where("is_stop").selectExpr(
        "word AS lemma", "true AS lemma_is_stop"
    )
    lemma_lookup = lexicon.join(stop_lemmas, "lemma", "left").selectExpr(
        "word AS _word", "lemma AS _lemma", "is_stop OR lemma_is_stop AS _dropped"
    )
    tokens = df.select(
        "*",
        F.posexplode_outer(F.split(column(text_col), " ")).alias("position", "_word"),
    ).select(
        column(key),
        "position",
        "_word",
        *(F.when(F.col("position") == 0, column(c)).alias(c) for c in keep_cols),
    )
    lemma = F.expr("IF(_word = '' OR _dropped, NULL, coalesce(_lemma, _word))")
    return (
        tokens.join(materialize_for_join(lemma_lookup), "_word", "left")
        .withColumn("lemma", lemma)
        .drop(*lemma_lookup.columns)
    )


def collect_tokens(
    tokens: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each document's non-null ``value_col`` values into the array ``output_col``, in token order."""
    entries = F.collect_list(
        F.when(column(value_col).isNotNull(), F.struct("position", column(value_col)))
    )
    passthrough_aggs = (
        F.first(column(c), ignorenulls=True).alias(c) for c in keep_cols
    )
    return tokens.groupBy(column(key)).agg(
        *passthrough_aggs, F.sort_array(entries)[value_col].alias(output_col)
    )


def build_vocabulary(tokens: DataFrame, key: str, vocab_size: int) -> DataFrame:
    """Assign the most frequent lemmas a ``token_id`` from 1 to ``vocab_size - 1``; 0 is reserved for padding.

    Ties are broken by first occurrence (key, then position), so ids do not depend on row order.
    """
    term_counts = (
        tokens.where("lemma IS NOT NULL")
        .groupBy("lemma", column(key))
        .agg(F.count("*").alias("n"), F.min("position").alias("position"))
    )
    lemma_stats = term_counts.groupBy("lemma").agg(
        F.sum("n").alias("occurrences"),
        F.count("*").alias("texts"),
        F.min(column(key)).alias("first_text"),
        F.min_by("position", column(key)).alias("first_position"),
    )
    top_lemmas = page(
        lemma_stats,
        [desc_nulls_last("occurrences"), "first_text", "first_position"],
        vocab_size - 1,
    )
    return top_lemmas.selectExpr(
        "CAST(position + 1 AS int) AS token_id", "lemma", "occurrences", "texts"
    )


def encode_sequences(
    tokens: DataFrame, key: str, vocabulary: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with its ``token_ids``. Out-of-vocabulary lemmas are dropped."""
    encoded_df = tokens.join(
        materialize_for_join(vocabulary.select("lemma", "token_id")), "lemma", "left"
    )
    return collect_tokens(encoded_df, key, "token_id", "token_ids", keep_cols)


def pad_sequences(
    df: DataFrame, array_col: str, length: int | None = None
) -> DataFrame:
    """Right-pad arrays with zeros to ``length`` (by default the maximum length). Arrays are never truncated."""
    if length is None:
        df, metrics = materialize_with_metrics(
            df, longest=F.max(F.size(column(array_col)))
        )
        length = metrics["longest"] or 0
    return df.withColumn(
        array_col,
        F.concat(
            column(array_col),
            F.array_repeat(F.lit(0), length - F.size(column(array_col))),
        ),
    )
