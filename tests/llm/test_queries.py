"""Tests for the named queries and corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib

import pandas as pd

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, write_corpus
from wagelens.llm import queries
from wagelens.llm.tables import read_table
from wagelens.operators.concurrency import run_concurrently
from wagelens.sources.tables import save_table

PER_DOCUMENT_JOBS = [
    queries.shard_documents,
    queries.encode_documents,
    queries.score_documents,
    queries.group_near_duplicates,
    queries.identify_languages,
    queries.score_toxicity,
    queries.report_licenses,
]
OTHER_JOBS = [queries.nearest_embeddings, queries.pack_documents, corpus_pipeline.run]


def count_output_rows(spark, data_dir, jobs):
    return run_concurrently(
        spark, *[lambda job=job: len(job(spark, data_dir).collect()) for job in jobs]
    )


def join_with_table(df, data_dir, table_name):
    return df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


def test_per_document_jobs_preserve_row_count_on_edge_cases(spark, odd_dir):
    counts = count_output_rows(spark, odd_dir, PER_DOCUMENT_JOBS + OTHER_JOBS)
    assert counts[: len(PER_DOCUMENT_JOBS)] == [len(make_edge_case_rows())] * len(
        PER_DOCUMENT_JOBS
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    assert set(
        count_output_rows(
            spark, write_corpus(tmp_path, [], []), PER_DOCUMENT_JOBS + OTHER_JOBS
        )
    ) == {0}


def test_sharding_and_encoding_report_correct_sizes_and_checksums(
    spark, small_dir, byte_tokenizer
):
    joined_df = queries.shard_documents(spark, small_dir).join(
        queries.encode_documents(spark, small_dir), "doc_id"
    )
    for row in join_with_table(joined_df, small_dir, "documents").itertuples():
        text_bytes = row.text.encode()
        token_ids = byte_tokenizer.encode(row.text).ids
        assert (row.size, row.text_crc32, row.n_tokens) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            len(token_ids),
        )
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, token_ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text_bytes).hexdigest()


def test_language_and_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    languages = join_with_table(
        queries.identify_languages(spark, sample_dir), sample_dir, "documents"
    )
    assert (languages.lang == languages.lang_pred)[languages.held_out].mean() > 0.98
    toxicity = join_with_table(
        queries.score_toxicity(spark, sample_dir), sample_dir, "labels"
    )
    assert (toxicity.toxic == toxicity.predicted)[toxicity.held_out].mean() > 0.95
    expected_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in toxicity.doc_id
    ]
    assert toxicity.held_out.tolist() == expected_held_out


def test_license_report_counts_watchlist_phrases_inside_stronger_matches(
    spark, tmp_path
):
    text = "x CC BY-NC-SA. Under the MIT License; apache license version 20"
    [row] = queries.report_licenses(
        spark, write_corpus(tmp_path, [(1, text)], [])
    ).collect()
    assert row[:-1] == (
        1,
        13,
        2,
        1,
        5,
        "cc-by-nc,mit",
        "apache,cc-by-nc,cc-by-nc-sa,mit",
    )


def test_pipeline_applies_each_stage_and_retains_clean_documents(
    spark, sample_dir, tmp_path
):
    docs_df = read_table(spark, sample_dir, "documents")
    tables = [docs_df.toPandas()]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = save_table(stage(spark, docs_df, sample_dir), str(tmp_path), name)
        tables.append(docs_df.toPandas())
    source, non_toxic, language_filtered, deduplicated, packed = tables
    assert all(
        list(table) == list(source)
        for table in (non_toxic, language_filtered, deduplicated)
    )

    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.15
    assert len(language_filtered) > 0.99 * len(non_toxic)
    assert (
        deduplicated.text.is_unique
        and len(deduplicated) > 0.98 * language_filtered.text.nunique()
    )
    token_counts = packed.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert sorted(token_counts.index) == sorted(deduplicated.doc_id)
    assert token_counts.length.equals(token_counts.doc_tokens)
