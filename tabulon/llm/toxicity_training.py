"""Train the toxicity model on a bounded sample of labelled documents.

Spark counts the sample's words by label and fold. Each fold is also held out in turn, to detect spurious scores
and to produce the out-of-fold passage scores that calibrate the lexicon trained on the full sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, nested_literal
from tabulon.llm.arrays import RaggedArray, hash_sequences, run_start_mask, splitmix64
from tabulon.llm.scanning import SLICE_BYTES, Words, map_texts, text_slices
from tabulon.llm.shingles import shingle_sets
from tabulon.llm.toxicity import (
    STEM_BYTES,
    Calibration,
    Lexicon,
    LogOdds,
    ToxicityModel,
)
from tabulon.runtime import materialize, materialize_with_count, choose_num_partitions

_FOLDS = 4
# A view is a training split: view v holds out fold v, and the last view is the full sample.
_VIEWS = range(_FOLDS + 1)
# A term's score is its log-odds minus _CAUTION standard errors, and must reach _LEAST_LOG_ODDS to enter the lexicon.
_CAUTION, _LEAST_LOG_ODDS = 1.0, 1.0
_SCORE_BAND, _SIGHTINGS_TO_REFUTE = 0.25, 10
_MIN_HASHES = 3
# With few labels the logistic fit stays near this prior intercept and slope, which flag a text at about p <= 0.001.
_PRIOR_CURVE = np.array([-4.0, 2.0])
_PRIOR_PRECISION = 0.2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_size: int = 20_000,
    prior_count: float = 3.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit the model on the documents matching a deterministic sample of at most ``sample_size`` rows of ``labels``.

    ``prior_count`` is the Dirichlet prior: a pseudocount for each term, split between the toxic and clean classes
    in proportion to their size. Null keys and labels are ignored, a key with both labels is toxic, and duplicates
    and near-duplicates with the same label count once. If either class is missing, the model flags nothing as toxic.
    """
    sample = _sample_and_deduplicate(docs, labels, key, text, label, sample_size)
    *fold_lexicons, lexicon = _fit_lexicons(sample, prior_count)
    return ToxicityModel(
        lexicon, _calibrate(_held_out_passages(sample, fold_lexicons), significance)
    )


def _sample_and_deduplicate(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, size: int
) -> DataFrame:
    """Sample ``text``, ``toxic`` and ``fold``, keeping the lowest id among texts that share a label and a MinHash."""
    label_df = labels.select(
        column(key).alias("key"),
        (column(label).cast("int") > 0).cast("int").alias("toxic"),
    )
    sampled = (
        label_df.dropna()
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("key"))
        .limit(size)
    )
    texts = docs.select(
        column(key).alias("key"), column(text).cast("string").alias("text")
    )
    labelled = texts.join(F.broadcast(sampled), "key").select(
        "text", "toxic", F.xxhash64("text", "toxic").alias("id")
    )
    sample, row_count = materialize_with_count(labelled.dropDuplicates(["id"]))
    sample = sample.coalesce(
        choose_num_partitions(docs.sparkSession, row_count, 1_000, 10_000)
    )

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        return RaggedArray.of_rows(
            [shingles[:_MIN_HASHES] for shingles in shingle_sets(texts)], np.uint64
        ).to_longs()

    hashes = map_texts("text", "array<bigint>", lambda: compute_min_hashes)
    buckets = (
        sample.withColumn("hash", F.explode(hashes))
        .groupBy("toxic", "hash")
        .agg(F.collect_list("id").alias("ids"))
    )
    duplicate_ids = F.broadcast(
        buckets.selectExpr("explode(array_remove(ids, array_min(ids))) AS id")
    )
    return materialize(
        sample.join(duplicate_ids, "id", "left_anti").withColumn(
            "fold", F.pmod("id", F.lit(_FOLDS))
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each word's document frequency per slice and ``cell``, which encodes the fold and the label."""
    for batch in batches:
        cell_by_row = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for rows, texts in text_slices(batch["text"], 2 * SLICE_BYTES):
            tokens = Words.of_letters(texts)
            words = tokens.hashes()
            stems = np.column_stack(
                [tokens.hashes(length).values for length in STEM_BYTES]
            )
            row_idx = words.row_numbers
            cells = cell_by_row[rows][row_idx]
            group_keys = hash_sequences(
                [words.values, splitmix64(cells.astype(np.uint64))]
            )
            order = np.argsort(group_keys, kind="stable")
            order = order[run_start_mask(group_keys[order], row_idx[order])]
            starts = np.flatnonzero(run_start_mask(group_keys[order]))
            first_idx = order[starts]
            yield pa.record_batch(
                {
                    "word": words.values[first_idx].view(np.int64),
                    "stems": RaggedArray(
                        stems[first_idx].ravel(),
                        len(STEM_BYTES) * np.arange(len(starts) + 1),
                    ).to_longs(),
                    "cell": cells[first_idx],
                    "texts": np.diff(starts, append=len(order)),
                }
            )


def _fit_lexicons(sample: DataFrame, prior_count: float) -> list[Lexicon]:
    """Fit one lexicon per view. Stems are counted by distinct words, so one frequent word cannot make a stem toxic."""

    def doc_frequency(view: int, toxic: int) -> Column:
        cells = [2 * fold + toxic for fold in range(_FOLDS) if fold != view]
        return F.sum(F.when(F.col("cell").isin(cells), F.col("texts")).otherwise(0))

    def count_by_view(count_fn: Callable[[int, int], Column]) -> Column:
        return F.array(
            *(F.array(count_fn(view, 0), count_fn(view, 1)) for view in _VIEWS)
        ).alias("counts")

    partial_counts = sample.mapInArrow(
        _count_words, "word bigint, stems array<bigint>, cell bigint, texts bigint"
    )
    words = materialize(
        partial_counts.groupBy(F.col("word").alias("term"), "stems").agg(
            count_by_view(doc_frequency)
        )
    )
    total_counts = count_by_view(
        lambda view, toxic: F.sum(F.col("counts")[view][toxic])
    )
    distinct_counts = count_by_view(
        lambda view, toxic: F.count_if(F.col("counts")[view][toxic] > 0)
    )
    stems = (
        words.withColumn("term", F.explode(F.array_distinct("stems")))
        .groupBy("term")
        .agg(distinct_counts)
    )
    word_totals, stem_totals = np.nan_to_num(
        np.array(words.agg(total_counts, distinct_counts).first(), float)
    )
    terms = _select_toxic_terms(words, word_totals, prior_count), _select_toxic_terms(
        stems, stem_totals, prior_count
    )

    lexicons = []
    for view, (clean, toxic) in zip(_VIEWS, word_totals):
        view_words, view_stems = (
            table.filter(pc.field("view") == view) for table in terms
        )
        other_toxic = 1 - view_words["toxic"].to_numpy().sum() / (toxic + prior_count)
        other_clean = 1 - view_words["clean"].to_numpy().sum() / (clean + prior_count)
        background = min(math.log(other_toxic / other_clean), -1e-3)
        lexicons.append(
            Lexicon(
                _to_sorted_log_odds(view_words),
                _to_sorted_log_odds(view_stems),
                background,
            )
        )
    return lexicons


def _select_toxic_terms(
    terms: DataFrame, totals: np.ndarray, prior_count: float
) -> pa.Table:
    """Return the toxic terms of each view, with their counts and scores.

    With many rare terms, some occur only in toxic texts by chance. To remove these false positives, scores are
    binned, and a bin is dropped if its terms are not also toxic in the held-out folds.
    """
    toxic_rates = [
        toxic / (clean + toxic) if clean and toxic else None
        for clean, toxic in totals.tolist()
    ]
    total = F.col("counts")[_FOLDS]
    views = terms.where(total[1] > 1).select(
        "term", total.alias("whole"), F.posexplode("counts").alias("view", "own")
    )
    exprs = [
        "own[0] AS clean",
        "own[1] AS toxic",
        "whole[0] - own[0] AS new_clean",
        "whole[1] - own[1] AS new_toxic",
    ]
    term_counts = views.selectExpr("term", "view", *exprs)
    toxic_rate = nested_literal(toxic_rates, "array<double>")[F.col("view")]
    scored = term_counts.withColumn(
        "score", _log_odds_lower_bound(toxic_rate, prior_count)
    )
    candidates = scored.where(
        (F.col("score") >= _LEAST_LOG_ODDS) & (F.col("toxic") > 1)
    ).toArrow()

    bins = (candidates["score"].to_numpy() / _SCORE_BAND).astype(int)
    clean, toxic = (
        np.bincount(bins, candidates[name].to_numpy())
        for name in ("new_clean", "new_toxic")
    )
    total_clean, total_toxic = totals[_FOLDS]
    is_spurious = toxic * total_clean < math.exp(_LEAST_LOG_ODDS) * clean * total_toxic
    return candidates.filter(
        ~(is_spurious & (clean + toxic >= _SIGHTINGS_TO_REFUTE))[bins]
    )


def _log_odds_lower_bound(toxic_rate: Column, prior_count: float) -> Column:
    toxic = F.col("toxic") + prior_count * toxic_rate
    clean = F.col("clean") + prior_count * (1 - toxic_rate)
    return (
        F.log(toxic / toxic_rate)
        - F.log(clean / (1 - toxic_rate))
        - _CAUTION * F.sqrt(1 / toxic + 1 / clean)
    )


def _to_sorted_log_odds(terms: pa.Table) -> LogOdds:
    hashes = terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return LogOdds(hashes[order], terms["score"].to_numpy()[order])


def _held_out_passages(sample: DataFrame, lexicons: Sequence[Lexicon]) -> pa.Table:
    """Return each text's label, token count and passage scores, using the lexicon trained without its fold."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for rows, texts in text_slices(fold_batch["text"]):
                    words = Words.of_letters(texts)
                    scores = [[] for _ in texts]
                    for passage in lexicon.passages(words):
                        scores[passage.row].append(passage.log_odds)
                    features = {
                        "tokens": np.diff(words.offsets),
                        "scores": pa.array(scores, pa.list_(pa.float64())),
                    }
                    yield pa.record_batch(
                        {
                            "id": fold_batch["id"][rows],
                            "toxic": fold_batch["toxic"][rows],
                            **features,
                        }
                    )

    return (
        sample.mapInArrow(
            score, "id bigint, toxic int, tokens bigint, scores array<double>"
        )
        .toArrow()
        .sort_by("id")
    )


def _calibrate(texts: pa.Table, significance: float) -> Calibration:
    """Estimate K from the passage scores of clean texts, then fit the logistic curve to the evidence of all texts."""
    toxic = texts["toxic"].to_numpy() == 1
    tokens = texts["tokens"].to_numpy()
    score_lists = texts["scores"].combine_chunks()
    rows = score_lists.value_parent_indices().to_numpy()
    scores = score_lists.flatten().to_numpy()
    clean_scores = scores[~toxic[rows]]
    cutoff = np.median(clean_scores) if len(clean_scores) else _LEAST_LOG_ODDS
    model = Calibration(
        (np.sum(clean_scores >= cutoff) + 1)
        * math.exp(cutoff)
        / (tokens[~toxic].sum() + 1),
        significance,
    )

    evidence = np.bincount(rows, model.surprise(scores, tokens[rows]), len(texts))
    features = np.column_stack([np.ones(len(texts)), np.log1p(evidence)])
    # Bounding the Hessian with p (1 - p) <= 1/4 prevents overshooting, even if the classes are perfectly separable.
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_PRECISION * np.eye(2)
    )
    coefs = _PRIOR_CURVE
    for _ in range(1_000):
        residuals = toxic - replace(
            model, intercept=coefs[0], slope=coefs[1]
        ).probability(evidence)
        coefs = coefs + inv_hessian_bound @ (
            residuals @ features - _PRIOR_PRECISION * (coefs - _PRIOR_CURVE)
        )
    return replace(model, intercept=min(coefs[0], -0.1), slope=max(coefs[1], 0.1))
