"""Detect credentials with a trigram inverted index, using only Spark SQL.

Each rule's regex is converted to a Boolean query over trigrams. The postings of those trigrams
are intersected per document, and the regex runs only on the resulting candidates. A rule with no
required trigram runs on every document.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import (
    select_id_and_text,
    evaluate_once,
    prefix_sums,
    split_by_bitmap_filter,
)
from cratemart.llm.trigrams import MATCH_ALL, TrigramQuery, trigram_query
from cratemart.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping; those whose capturing `group` has fewer than
    `min_chars` characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"(?<!\w)(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{50,})"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"(?<!\w)AIza[\w-]{35}"),
    SecretRule("stripe", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)(?<!\w)authorization: bearer [\w.~+/=-]{16,}"),
    SecretRule("url_login", r"(?<!\w)[a-z]{2,12}://[^\s/:@]{1,100}:[^\s/@]{3,200}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def trigram_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build postings of `trigram` (three bytes of lowercased text) and `doc_key` (the row hash).

    A full index can be stored and reused with any rules. For a single scan, pass `trigrams` to
    index only those the rules need.
    """
    rows = select_id_and_text(docs, id_col, text_col)
    rows = rows.select(_doc_key(), F.lower("text").cast("binary").alias("bytes"))
    positions = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    )
    trigram = F.substring("bytes", F.col("place"), F.lit(3)).alias("trigram")
    postings = rows.withColumn("place", positions).select(trigram, "doc_key")
    return (
        postings if trigrams is None else _filter_postings(postings, trigrams)
    ).distinct()


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan documents for credentials, using a precomputed `trigram_index` if provided.

    Returns one row per input row with `doc_id` and `spans` (`kind`, `start`, `end`). Each span
    covers the full match in zero-based code points, end exclusive. Spans are sorted by start, then
    by rule, and spans from different rules may overlap. IDs may be null or duplicated.
    """
    if not rules:
        raise ValueError("there is no rule to scan for")
    rows = select_id_and_text(docs, id_col, text_col)
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if indexed_queries:
        trigrams = frozenset().union(
            *(query.trigrams for query in indexed_queries.values())
        )
        postings = (
            trigram_index(rows, trigrams)
            if index is None
            else _filter_postings(index, trigrams)
        )
        candidates = materialize(find_candidate_rules(postings, indexed_queries))
        keys = candidates.select("doc_key")
        candidate_rows, other_rows = split_by_bitmap_filter(
            rows.select("*", _doc_key()), F.col("doc_key"), keys
        )
        rows = candidate_rows.join(candidates, "doc_key", "left")
        rows = rows.unionByName(other_rows, allowMissingColumns=True)

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = F.lit(True)
        if rule_id in indexed_queries:
            is_candidate = F.coalesce(F.array_contains("rules", rule_id), F.lit(False))
        has_match = is_candidate & F.col("text").rlike(rule.pattern)
        return F.when(
            has_match, _find_rule_spans(F.col("text"), rule_id, rule)
        ).otherwise(F.array())

    matches = F.sort_array(
        F.concat(*(apply_rule(*id_and_rule) for id_and_rule in enumerate(rules)))
    )
    fields = ("kind", "start", "end")
    spans = F.transform(
        matches, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return rows.select("doc_id", spans.alias("spans"))


def find_candidate_rules(
    postings: DataFrame, queries: dict[int, TrigramQuery]
) -> DataFrame:
    """Return each `doc_key` that satisfies any query, with the matching rule IDs as `rules`."""
    doc_trigrams = F.collect_set(F.col("trigram").cast("string")).alias("held")
    matched_ids = (
        F.when(_query_predicate(query), rule_id) for rule_id, query in queries.items()
    )
    rules = F.array_compact(F.array(*matched_ids)).alias("rules")
    return (
        postings.groupBy("doc_key")
        .agg(doc_trigrams)
        .select("doc_key", rules)
        .where("size(rules) > 0")
    )


def _doc_key() -> Column:
    """Hash a row's ID and text. Collisions only add candidates and don't affect the results."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


def _filter_postings(index: DataFrame, trigrams: Collection[str]) -> DataFrame:
    return index.where(F.col("trigram").cast("string").isin(sorted(trigrams)))


def _query_predicate(term: TrigramQuery | str) -> Column:
    if isinstance(term, str):
        return F.array_contains("held", term)
    return reduce(
        operator.and_ if term.needs_all else operator.or_,
        map(_query_predicate, term.terms),
    )


def _find_rule_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's match spans, computing offsets from prefix sums of match and gap lengths."""

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part).cast("long"))

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(
            F.slice(F.split(text, rule.pattern), 1, F.size(match_lengths))
        )
        secret_lengths = get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        )
        end_offsets = prefix_sums(
            F.zip_with(gap_lengths, match_lengths, lambda gap, size: gap + size)
        )
        zipped = F.arrays_zip(end_offsets, match_lengths, secret_lengths)
        return zipped.cast("array<struct<end: long, size: long, secret: long>>")

    matches = evaluate_once(
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)), locate_matches
    )
    return F.transform(
        F.filter(matches, lambda match: match["secret"] >= rule.min_chars),
        lambda match: F.struct(
            (match["end"] - match["size"]).alias("start"),
            F.lit(rule_id).alias("rule"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
