"""Per-document reports that apply each corpus operator to the tables in a data directory.

Reports contain counts and SHA-256 digests instead of texts and token IDs, so results can be
compared across runs or systems without moving the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.llm import bpe, pii_rules
from cratemart.llm.decontamination import find_benchmark_overlap
from cratemart.llm.exact_dedup import collapse_whitespace, find_exact_duplicates
from cratemart.llm.frames import read_table
from cratemart.llm.licenses import find_licenses
from cratemart.llm.near_dedup import find_near_duplicates
from cratemart.llm.pii import find_pii, fit_pii, build_weakly_labelled_examples
from cratemart.llm.secret_scan import GENERIC_RULES, find_secrets
from cratemart.llm.substring_dedup import remove_repeated_passages
from cratemart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, and decode it again."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document and count the matches of each generic rule."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in GENERIC_RULES]
    return _span_report(
        detections, kinds, F.filter("spans", lambda span: span["kind"].isin(kinds))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in every document, and count what the exact rules find."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_pii(docs, fit_pii(build_weakly_labelled_examples(docs)))
    kinds = [rule.kind for rule in pii_rules.RULES]
    return _span_report(
        detections, kinds, F.filter("spans", lambda span: span["by_rule"])
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in `data_dir`, holding out a quarter for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once and summarise the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_benchmark_overlap(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's confirmed licenses and their spans, and count unconfirmed matches."""
    detections = find_licenses(read_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "stated", F.filter("matches", lambda match: match["confirmed"])
    ).select(
        "doc_id",
        F.size("stated").cast("long").alias("n_statements"),
        F.array_join(F.sort_array(F.array_distinct("stated.license")), ",").alias(
            "licenses"
        ),
        _format_spans(F.col("stated"), "license", "start", "end").alias("spans"),
        (F.size("matches") - F.size("stated")).cast("long").alias("n_doubtful"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are identical after whitespace normalization."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


REPORTS = {
    report.__name__: report
    for report in (
        exact_duplicate_report,
        near_duplicate_report,
        repeated_passage_report,
        contamination_report,
        toxicity_report,
        personal_data_report,
        secret_report,
        license_report,
        token_report,
    )
}


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _format_spans(spans: Column, *fields: str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(entries, ",")


def _span_report(
    detections: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    """Return per-kind counts and a digest of `base_spans`, plus all spans formatted as text."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_format_spans(F.col("base"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )
