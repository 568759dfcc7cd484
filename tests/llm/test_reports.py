"""Tests for the reports and the pipeline on the supplied corpus."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cratemart.llm import bpe, queries
from cratemart.llm.frames import read_table
from cratemart.llm.pii_rules import rule_spans
from cratemart.sqlspec import has_sql, get_sql
from tests.llm.support import expected_near_duplicates, secrets_in
from tests.support import assert_same, query_arrow, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(datasets):
    return datasets["sf0.01"]


@pytest.fixture(scope="module")
def texts(folder):
    documents = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.mark.parametrize("name", [name for name in queries.REPORTS if has_sql(name)])
def test_report_matches_sql(spark, folder, name):
    assert_same(
        queries.REPORTS[name](spark, folder), query_arrow(folder, get_sql(name))
    )


def test_near_duplicates_match_brute_force(spark, folder, texts):
    assert collect_sorted_rows(
        queries.near_duplicate_report(spark, folder)
    ) == expected_near_duplicates(texts.items(), 0.85)


def test_encode_decode_round_trip_preserves_text(spark, folder, texts):
    decoded_df = queries.token_report(spark, folder).select("doc_id", "decoded_sha256")
    digests = {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in texts.items()
    }
    assert dict(decoded_df.collect()) == digests


@pytest.mark.parametrize(
    ("report", "scan"),
    [
        (queries.secret_report, secrets_in),
        (
            queries.personal_data_report,
            lambda text: [s.values() for s in rule_spans(text)],
        ),
    ],
    ids=["secrets", "personal data"],
)
def test_span_report_counts_and_digests_match_rules(spark, folder, texts, report, scan):
    report_df = report(spark, folder)
    for doc_id, *counts, digest, reported_spans in report_df.collect():
        spans = [":".join(map(str, span)) for span in scan(texts[doc_id])]
        kinds = [f"n_{span.split(':')[0]}" for span in spans]
        assert counts == [kinds.count(column) for column in report_df.columns[1:-2]]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(reported_spans.split(","))


def test_detected_licenses_match_declared_licenses(spark, folder, texts):
    detected = dict(
        queries.license_report(spark, folder).select("doc_id", "licenses").collect()
    )
    for name, phrase in (
        ("MIT", "under the MIT License"),
        ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ):
        expected_ids = {n for n, text in texts.items() if phrase in text}
        assert (
            expected_ids
            == {n for n, licenses in detected.items() if name in licenses}
            != set()
        )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, datasets):
    report_df = queries.toxicity_report(spark, datasets["sf0.1"]).where("held_out")
    labelled = report_df.join(
        read_table(spark, datasets["sf0.1"], "labels"), "doc_id"
    ).toPandas()
    true_positives = (labelled.predicted & labelled.toxic).sum()
    assert true_positives > 0.85 * max(labelled.predicted.sum(), labelled.toxic.sum())


def test_pipeline_encodes_documents_that_pass_all_stages(spark, folder, texts):
    def collect_ids(report, condition):
        return {row.doc_id for row in report(spark, folder).where(condition).collect()}

    toxic_ids = collect_ids(queries.toxicity_report, "predicted = 1")
    contaminated_ids = collect_ids(queries.contamination_report, "contaminated")
    groups = expected_near_duplicates(
        [row for row in texts.items() if row[0] not in toxic_ids], 0.8
    )
    expected_ids = {
        doc_id for doc_id, *_, is_kept in groups if is_kept
    } - contaminated_ids
    assert toxic_ids and contaminated_ids and len(expected_ids) > len(texts) / 2

    encoded_df = corpus_pipeline.run(spark, folder)
    decoded_df = encoded_df.select(
        "doc_id", bpe.decode("ids", bpe.Vocabulary.load()).cast("string")
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(expected_ids)
    ]
