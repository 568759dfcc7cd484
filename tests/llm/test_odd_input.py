"""Tests for edge-case rows and tables across all operators and pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from cratemart.llm.queries import REPORTS
from cratemart.sources.literal import create_literal_df
from tests.llm.support import generate_text

ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, generate_text(0, 50)),
    (5, generate_text(5, 120_000)),
]
ROWS += [(6, generate_text(6, 50))] * 2

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row hash salt kept score spans ids words node size chunk count text_hash rules".split()


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd rows", "no rows"])
def corpus(request, spark, tmp_path_factory):
    """Write a test corpus and return its directory and input rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = create_literal_df(spark, request.param, "doc_id bigint, text string")
    tables = {
        "documents": docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(None).cast("string"))
        ),
        "labels": docs.select("doc_id", F.when(F.col("doc_id") > 2, 0).alias("toxic")),
        "benchmark": docs.where("doc_id < 5").toDF("item_id", "text"),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir), request.param


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_document(spark, corpus, name):
    corpus_dir, rows = corpus
    expected = set(rows) if name == "contamination_report" else rows
    actual = REPORTS[name](spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in expected
    )
    assert all(None not in tuple(row) for row in actual if row.doc_id is not None)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_preserves_edge_case_rows_and_schema(spark, corpus, name, stage):
    corpus_dir, rows = corpus
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = stage(spark, docs, corpus_dir)
    duplicates = Counter([2, 6] if name == "exact_dedup" else [])
    assert (
        Counter(row.doc_id for row in result.collect())
        == Counter(n for n, _ in rows) - duplicates
    )
    assert name == STAGES[-1][0] or result.dtypes == docs.dtypes
