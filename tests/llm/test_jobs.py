"""Integration tests for the jobs and the pipeline, using the stored tables with randomly injected nulls."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabulon.llm import jobs, jobs_sql
from tabulon.llm.tokens import Vocabulary
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, f1, collect_sorted_rows, run_sql, to_pandas


@pytest.fixture(scope="module")
def corpus(stored_tables, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    for name in ("documents", "labels", "pages", "embeddings"):
        table = pq.read_table(stored_tables / f"{name}.parquet")
        for i, field in list(enumerate(table.schema))[1:]:
            column_with_nulls = pc.if_else(
                rng.random(len(table)) < 0.01, pa.scalar(None, field.type), table[i]
            )
            table = table.set_column(i, field.name, column_with_nulls)
        pq.write_table(
            table.take(rng.permutation(len(table))), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_corpus_table(corpus: str, table_name: str):
    return to_pandas(run_sql(corpus, f"FROM {table_name} ORDER BY 1"))


def encode_with_reference_tokenizer(
    texts, tokenizer_file: str, end_id: int
) -> list[np.ndarray]:
    encodings = (
        Vocabulary.load(tokenizer_file, end_id)
        .tokenizer()
        .encode_batch(list(texts.fillna("")), add_special_tokens=False)
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


def test_language_accuracy_on_held_out_documents(spark, corpus):
    predictions = to_pandas(jobs.document_languages(spark, corpus)).merge(
        read_corpus_table(corpus, "documents")
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].dropna(subset=["text", "lang"])
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98 and set(
        predictions.lang_pred[predictions.text.isna()]
    ) == {"und"}


def test_toxicity_f1_on_held_out_documents(spark, corpus):
    predictions = to_pandas(jobs.document_toxicity(spark, corpus))
    held_out = (
        predictions[predictions.held_out]
        .merge(read_corpus_table(corpus, "labels"))
        .dropna(subset="toxic")
    )
    assert (
        len(predictions) == len(read_corpus_table(corpus, "documents"))
        and f1(held_out.toxic, held_out.predicted) > 0.8
    )


def test_near_duplicate_groups_match_sql(spark, corpus):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, corpus),
        run_sql(corpus, jobs_sql.NEAR_DUPLICATE_GROUPS),
    )


def test_url_rule_verdicts_match_sql(spark, corpus):
    verdicts_df = jobs.url_verdicts(spark, corpus)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_matches_df, run_sql(corpus, jobs_sql.URL_RULE_MATCHES))


def test_source_mix_meets_targets_within_tolerance(spark, corpus):
    mix = to_pandas(jobs.source_mix(spark, corpus))
    sources = mix.groupby("source", dropna=False).agg(
        size=("size", "sum"),
        longest=("size", "max"),
        target=("target", "first"),
        taken=("taken", "sum"),
    )
    target_per_weight = (sources.target / np.resize([1, 2, 3], len(sources)))[
        sources.target < 3 * sources["size"]
    ]
    assert (
        sources.target.sum() == pytest.approx(mix["size"].sum())
        and np.ptp(target_per_weight) < 1e-6
    )
    assert (abs(sources.taken - sources.target) <= sources.longest / 2 + 1).all()
    assert (mix.taken <= 3 * mix["size"]).all()


def test_packed_pieces_contain_each_token_exactly_once(spark, corpus):
    docs = read_corpus_table(corpus, "documents")
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in zip(
            docs.doc_id,
            encode_with_reference_tokenizer(docs.text, "word_bpe_49k.json", 1),
        )
        for start in range(0, len(ids), 2048)
    ]
    actual = collect_sorted_rows(jobs.packed_pieces(spark, corpus))
    assert [row[:5] for row in actual] == expected
    assert sum(row[2] for row in actual) > 0.99 * 2048 * len({row[5] for row in actual})


def test_token_export_preserves_all_tokens_in_order(spark, corpus):
    docs = read_corpus_table(corpus, "documents")
    ids = encode_with_reference_tokenizer(docs.text, "byte_bpe_50k.json", 2)
    offsets = np.cumsum([0, *map(len, ids)])
    expected = zip(docs.doc_id, offsets, map(len, ids), map(zlib.crc32, ids))
    assert collect_sorted_rows(jobs.token_export(spark, corpus)) == list(expected)


def test_embedding_neighbours_meet_recall_target(spark, corpus):
    approximate = jobs.embedding_neighbours(spark, corpus)
    exact = run_sql(corpus, jobs_sql.EXACT_NEIGHBOURS)
    pairs = [
        {
            (query_id, neighbour_id)
            for query_id, _, neighbour_id, _ in collect_sorted_rows(result)
        }
        for result in (approximate, exact)
    ]
    assert len(pairs[0]) == len(pairs[1]) and len(pairs[0] & pairs[1]) >= 0.9 * len(
        pairs[1]
    )


def test_pipeline_applies_every_stage(spark, corpus, tmp_path):
    pieces = to_pandas(corpus_pipeline.run(spark, corpus, str(tmp_path)))
    docs = read_corpus_table(corpus, "documents")
    labels = read_corpus_table(corpus, "labels")
    stage_outputs = [
        pq.read_table(tmp_path / name).to_pandas() for name, _ in corpus_pipeline.STAGES
    ]
    language_filtered, non_toxic, deduplicated, mixed, _ = stage_outputs
    assert all(
        list(output) == list(docs)
        for output in (language_filtered, non_toxic, deduplicated, mixed)
    )
    assert (
        language_filtered.text.notna().all()
        and len(language_filtered) > 0.98 * docs.text.count()
    )
    retention_by_label = (
        language_filtered.assign(kept=language_filtered.doc_id.isin(non_toxic.doc_id))
        .merge(labels)
        .groupby("toxic")
        .kept.mean()
    )
    assert retention_by_label[0] > 0.97 and retention_by_label[1] < 0.2

    (tmp_path / "polite").mkdir()
    non_toxic.to_parquet(tmp_path / "polite" / "documents.parquet")
    groups = run_sql(str(tmp_path / "polite"), jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert sorted(deduplicated.doc_id) == sorted(
        set(groups["component_id"].to_pylist())
    )
    assert (
        set(mixed.doc_id) < set(deduplicated.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert sorted(pieces.doc_id[pieces.start == 0]) == sorted(mixed.doc_id)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    sample_df = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 30")
    blank_text_df = sample_df.selectExpr(
        "IF(doc_id = 0, NULL, -doc_id) AS doc_id",
        "IF(doc_id % 2 = 0, '', NULL) AS text",
    )
    long_text_df = sample_df.where("doc_id = 1").selectExpr(
        "99L AS doc_id", "repeat(text, 500) AS text", "lang", "source"
    )
    docs_df = (
        sample_df.union(sample_df)
        .unionByName(blank_text_df, allowMissingColumns=True)
        .unionByName(long_text_df, allowMissingColumns=True)
    )
    result_df = stage(spark, with_conflicting_columns(docs_df), corpus)
    doc_ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df.select("doc_id"))]
    assert doc_ids and (
        name == "packing"
        or result_df.columns == with_conflicting_columns(docs_df).columns
    )
    assert name != "near_duplicates" or len(doc_ids) == len(set(doc_ids))
    assert stage(spark, docs_df.limit(0), corpus).count() == 0


def test_pipeline_writes_all_tokens_to_padded_sequences(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    pieces = to_pandas(
        corpus_pipeline.run(spark, corpus, str(tmp_path)), "doc_id", "start"
    )
    expected = encode_with_reference_tokenizer(
        read_corpus_table(corpus, "documents").text, "word_bpe_49k.json", 1
    )
    assert [b"".join(doc_pieces.ids) for _, doc_pieces in pieces.groupby("doc_id")] == [
        ids.tobytes() for ids in expected
    ]
    sequences = pq.read_table(tmp_path / "sequences").to_pandas()
    pieces_by_sequence = pieces.sort_values("offset").groupby("sequence_id")
    padded = {
        sequence_id: b"".join(sequence_pieces.ids).ljust(4 * 2048, b"\0")
        for sequence_id, sequence_pieces in pieces_by_sequence
    }
    assert dict(zip(sequences.sequence_id, sequences.ids)) == padded
