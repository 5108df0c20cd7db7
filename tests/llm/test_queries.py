"""Test the predefined corpus queries and the pipeline against the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kithgraph.llm import queries
from kithgraph.plans.scratch import materialize
from tests.brute_force import area_under_curve
from tests.builders import rows
from tests.compare import assert_same_table
from tests.llm.corpus import make_empty_documents, make_edge_case_documents
from tests.llm.test_embedding_dedup import expected_links
from tests.llm.test_mixing import assert_matches_reference_mix
from tests.llm.test_pii import seed_spans
from tests.llm.test_simhash import expected_rows


def column_by_id(spark, data_dir, column, table_name="documents"):
    return dict(rows(queries.read_table(spark, data_dir, table_name), "doc_id", column))


def assert_matches_sql(result, statement, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        assert_same_table(result.toArrow(), pa.table(connection.sql(statement)))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.spelling_groups, queries.SPELLING_GROUPS_SQL),
    ],
    ids=["repeated_passages", "exact_duplicate_groups", "spelling_groups"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(
        query(spark, data_dir), statement, documents=queries.read_table(spark, data_dir)
    )


def test_prefix_report_matches_reference_sql(spark, data_dir, tmp_path):
    # Use only three distinct synthetic texts so that many conversations share turns.
    synthetic_text = F.repeat(F.lit("so "), F.length("text") % 3)
    conversations = queries.read_table(spark, data_dir, "conversations").withColumn(
        "text", synthetic_text
    )
    conversations.write.parquet(f"{tmp_path}/conversations.parquet")
    result = queries.prefix_report(spark, str(tmp_path))
    assert_matches_sql(result, queries.PREFIX_REPORT_SQL, conversations=conversations)


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = column_by_id(spark, data_dir, "lang")
    result = rows(queries.document_languages(spark, data_dir))
    assert [row[:2] for row in result] == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in true_labels
    ]
    assert (
        fmean(
            lang == true_labels[doc_id]
            for doc_id, held_out, lang, _ in result
            if held_out
        )
        >= 0.97
    )


def test_toxicity_scores_generalize_without_label_leakage(spark, data_dir, tmp_path):
    true_labels = column_by_id(spark, data_dir, "toxic", "labels")
    result = rows(queries.toxicity_scores(spark, data_dir))
    toxic, clean = (
        [row[2] for row in result if row[1] and true_labels.get(row[0]) == label]
        for label in (1, 0)
    )
    assert (
        area_under_curve(toxic, clean) >= 0.8
        and fmean(score >= 0.5 for score in clean) <= 0.02
    )
    assert fmean(score >= 0.5 for score in toxic) >= 0.65

    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = queries.read_table(spark, data_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == result


def test_personal_data_reports_all_seed_spans(spark, data_dir):
    texts = column_by_id(spark, data_dir, "text")
    for doc_id, *counts, digest, reported_spans, n_discovered in rows(
        queries.personal_data(spark, data_dir)
    ):
        seeds = seed_spans(texts.pop(doc_id))
        formatted = [":".join(map(str, span)) for span in seeds]
        assert counts == [
            sum(span[0] == kind for span in seeds)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(formatted).encode()).hexdigest()
        assert set(formatted) <= set(
            reported_spans.split(",")
        ) and reported_spans.count(":") == 2 * (len(seeds) + n_discovered)
    assert not texts


def test_license_notices(spark, data_dir):
    texts = column_by_id(spark, data_dir, "text")
    licenses = dict(
        rows(queries.license_notices(spark, data_dir), "doc_id", "licenses")
    )
    assert licenses.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert "MIT" in licenses[doc_id] or "Released under the MIT License" not in text
        assert (
            not licenses[doc_id]
            or "license" in text.lower()
            or "reserved" in text.lower()
            or "CC BY" in text
        )


def test_source_mix(spark, data_dir):
    documents = rows(queries.read_table(spark, data_dir), "doc_id", "text", "source")
    assert_matches_reference_mix(queries.source_mix(spark, data_dir), documents)


def test_source_mix_is_sorted_in_training_order(spark, small_data_dir):
    result = [
        (row.first_position, row.doc_id)
        for row in queries.source_mix(spark, small_data_dir).collect()
    ]
    sampled, excluded = (
        [row for row in result if (row[0] is None) == is_excluded]
        for is_excluded in (False, True)
    )
    assert sampled and excluded and result == sorted(sampled) + sorted(excluded)


def test_packed_sequences_cover_every_document_once(spark, small_data_dir):
    covered, token_counts = Counter(), {}
    for doc_id, start, length, checksum, doc_tokens, _, offset in rows(
        queries.packed_sequences(spark, small_data_dir)
    ):
        assert (start, offset, length.bit_count()) == (
            covered[doc_id],
            0,
            1,
        ) and length <= 2_048
        assert length > 1 or checksum == zlib.crc32(bytes([1, 0, 0, 0]))
        covered[doc_id], token_counts[doc_id] = start + length, doc_tokens
    assert (
        covered == token_counts
        and token_counts.keys() == column_by_id(spark, small_data_dir, "lang").keys()
    )


def test_near_duplicate_groups(spark, small_data_dir):
    expected = sorted(
        expected_rows(column_by_id(spark, small_data_dir, "text").items())
    )
    formatted = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert rows(queries.near_duplicate_groups(spark, small_data_dir)) == formatted


def test_nearest_vectors(spark, data_dir):
    embedding_rows = rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*embedding_rows))
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    exact = {
        (ids[row], hit)
        for row in np.flatnonzero(ids % 20 == 0)
        for hit in ids[np.argsort(-scores[row])[:20]]
    }
    result = queries.nearest_vectors(spark, data_dir)
    actual = rows(result, "query_id", "vec_id")
    assert len(actual) == len(exact) and len(exact.intersection(actual)) >= 0.95 * len(
        exact
    )
    recall = pytest.approx(len(exact.intersection(actual)) / len(exact), abs=0.01)
    assert rows(result.select("recall", "restarted").distinct()) == [(recall, False)]


def test_near_duplicate_embeddings(spark, data_dir, tmp_path):
    originals = queries.read_table(spark, data_dir, "embeddings")
    # Add synthetic copies with increasing numbers of zeroed components, so that some remain near-duplicates.
    masked = F.transform(
        "embedding",
        lambda value, i: F.when(i < F.col("vec_id") % 16, 0).otherwise(value),
    )
    embeddings = originals.union(
        originals.withColumn("embedding", masked).withColumn(
            "vec_id", -1 - F.col("vec_id")
        )
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, vectors, labels = zip(*rows(embeddings, "vec_id", "embedding", "label"))
    result = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert rows(result) == expected_links(ids, np.array(vectors), labels, 0.93)
    assert 0.6 < fmean(is_kept for *_, is_kept in rows(result)) < 0.9
    assert_matches_sql(
        result, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL, embeddings=embeddings
    )


def test_each_pipeline_stage_transforms_its_input(spark, data_dir):
    documents = queries.read_table(spark, data_dir)
    # Add synthetic rows: texts without letters, and near-duplicates that differ only in case.
    synthetic_text = F.when(F.col("doc_id") < 3, "1 + 1").otherwise(
        F.translate("text", "aeiou", "AEIOU")
    )
    synthetic_docs = documents.filter("doc_id < 9").withColumns(
        {"doc_id": -1 - F.col("doc_id"), "text": synthetic_text}
    )
    stage_dfs = [documents.union(synthetic_docs)]
    for _, apply in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(apply(spark, stage_dfs[-1], data_dir)))
    raw, filtered, exact_deduped, near_deduped, mixed = (
        rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert len(filtered) >= 0.98 * len(raw) and max(Counter(mixed).values()) <= 3
    assert len(exact_deduped) == len(
        {b"".join(text.encode().split()) for _, text in filtered}
    )

    files = sorted(stage_dfs[4].inputFiles())
    in_training_order = [
        row.doc_id for path in files for row in spark.read.parquet(path).collect()
    ]
    bucket = [
        doc_id
        for _, doc_id in rows(
            stage_dfs[5].filter("length = 4"), "sequence_id", "doc_id"
        )
    ]
    assert bucket == [doc_id for doc_id in in_training_order if doc_id in bucket]
    assert rows(stage_dfs[5].filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_each_pipeline_stage_handles_edge_case_rows(spark, apply):
    documents = materialize(make_edge_case_documents(spark))
    result = apply(spark, documents, "unused")
    if apply is corpus_pipeline.pack_sequences:
        assert rows(result.filter("start = 0"), "doc_id") == rows(documents, "doc_id")
    else:
        assert set() < set(rows(result)) < set(rows(documents))


def test_language_filter_warns_and_keeps_texts_when_labels_are_missing(spark):
    documents = make_edge_case_documents(spark).withColumn(
        "lang", F.lit(None).cast("string")
    )
    with pytest.warns(UserWarning, match="no language"):
        filtered = corpus_pipeline.keep_known_languages(spark, documents, "unused")
    assert rows(filtered) == [
        row for row in rows(documents) if any(map(str.isalpha, row[1] or ""))
    ]


def test_pipeline_packs_raw_token_ids(spark, small_data_dir):
    packed = corpus_pipeline.pack_sequences(
        spark, queries.read_table(spark, small_data_dir), small_data_dir
    )
    chunks = rows(packed, "doc_id", "start", "ids")
    expected = rows(
        queries.packed_sequences(spark, small_data_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert [
        (doc_id, start, len(ids) / 4, zlib.crc32(ids)) for doc_id, start, ids in chunks
    ] == expected


@pytest.mark.filterwarnings("ignore:no language")
def test_pipeline_handles_empty_input(spark, tmp_path):
    make_empty_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
