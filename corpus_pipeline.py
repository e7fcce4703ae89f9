"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Empty input is
supported by every stage and produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import columns
from tabulon.llm.jaccard import jaccard_join
from tabulon.llm.jobs import cycling_weights, packing_layout
from tabulon.llm.language import fit_languages
from tabulon.llm.mixing import mix_sources
from tabulon.llm.packing import assemble_sequences
from tabulon.llm.toxicity_training import fit_toxicity
from tabulon.operators.ordering import top_per_group
from tabulon.runtime import spread
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters.

    The language model is trained on the ``lang`` column; if it is entirely null, no language is recognized.
    """
    return spread(docs).where(~fit_languages(docs).identify()["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return spread(docs).where(~model.assess()["toxic"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each near-duplicate cluster.

    Null and blank texts never match other documents and are kept. Rows with a null ``doc_id`` are dropped.
    """
    canonical_docs = jaccard_join(docs).components().where("doc_id = component_id")
    return _replicate_documents(
        docs, canonical_docs.select("doc_id", F.lit(1).alias("copies"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights that cycle through 1, 2, 3.

    A null source is treated as a separate source. Rows with no words or a null ``doc_id`` are dropped. When rows
    share a ``doc_id``, their copy counts are summed and the first row ordered by text is replicated.
    """
    sampled = mix_sources(
        docs.where(F.col("doc_id").isNotNull()), cycling_weights
    ).documents.where("copies > 0")
    return _replicate_documents(
        docs, sampled.groupBy("doc_id").agg(F.sum("copies").alias("copies"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks with token ``ids`` and positions in 2048-token sequences.

    A null or empty text produces a single chunk containing the end token ID.
    """
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output_dir`` and reading it back for the next.

    Returns the chunks with their positions. The assembled, padded sequences are also written, as ``sequences``.
    """
    output = JobOutput(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    output.table("sequences", assemble_sequences(docs))
    return docs


def _replicate_documents(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Select one row per ``doc_id`` in ``counts`` and replicate it ``copies`` times."""
    joined = docs.select("doc_id", F.struct(*columns(docs.columns)).alias("row")).join(
        counts, "doc_id"
    )
    deduplicated = top_per_group(
        joined,
        ["doc_id"],
        [F.col("row.text"), F.col("row.source"), F.col("row.lang")],
        1,
    )
    return deduplicated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
