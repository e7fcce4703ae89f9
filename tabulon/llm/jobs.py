"""Jobs that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.flow import Source
from tabulon.llm.jaccard import jaccard_join
from tabulon.llm.language import fit_languages
from tabulon.llm.mixing import mix_sources
from tabulon.llm.packing import pack_best_fit, split_into_windows, shard_count
from tabulon.llm.token_files import write_token_files
from tabulon.llm.tokens import ID_BYTES, Vocabulary
from tabulon.llm.toxicity_training import fit_toxicity
from tabulon.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from tabulon.llm.vector_search import VectorSearch
from tabulon.runtime import make_unique_path, spread
from tabulon.sources.tables import read_table

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3, 1, 2, 3, ... to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from dictionary training.

    ``score`` is the margin over the second-best language, and ``rejected`` flags margins too low to be reliable.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_languages(docs.where(~F.col("held_out")))
    predictions = spread(docs.select("doc_id", "held_out", "text")).withColumn(
        "found", model.identify()
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.margin AS score",
        "found.rejected",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the toxicity and toxic passages of every document, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predictions = spread(docs.select("doc_id", "text")).withColumns(
        {"held_out": held_out, "found": model.assess()}
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.toxic) AS predicted",
        "found.passages",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have at least 80% Jaccard similarity."""
    return jaccard_join(read_table(spark, data_dir, "documents")).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling 1, 2, 3."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), cycling_weights)
    with_targets = mix.documents.join(
        F.broadcast(mix.sources), F.col("sources")[0].eqNullSafe(F.col("source"))
    )
    return with_targets.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return the position of each document chunk in 2048-token sequences, with a checksum of its token ids.

    The ``ids`` themselves are shuffled and returned only if ``with_ids`` is set.
    """
    chunks = split_into_windows(
        spread(docs.select("doc_id", "text")),
        Vocabulary.load("word_bpe_49k.json", 1, tokenizer_dir),
    )
    passthrough_cols = ["ids"] if with_ids else []
    with_checksums = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *passthrough_cols,
    )
    return pack_best_fit(with_checksums, shard_count(docs.count()))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of every chunk."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Arrow token files, then read back each document's offset, length and checksum."""
    token_files = write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir or make_unique_path(spark, "tokens"),
        Vocabulary.load("byte_bpe_50k.json", 2, tokenizer_dir),
    )
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("bigint")
    summary_cols = n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    return token_files.documents(spark).select("doc_id", "start", *summary_cols)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorSearch().nearest(vectors, vectors.where(F.col("vec_id") % every == 0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's reputation in the link graph."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
