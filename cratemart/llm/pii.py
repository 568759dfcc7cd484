"""Finding personal data with a semi-Markov conditional random field, on top of exact rules.

The rules find what has one certain form. The field finds the rest by the shape, check digit and
context of whole spans: numbers in local notation, spelled-out addresses, names behind a title, and
entities that stand so close together that a pattern swallows both.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import (
    fetch_sample,
    select_id_and_text,
    sample_rows,
    sanitize_text,
)
from cratemart.llm.pii_rules import rule_spans
from cratemart.llm.semi_markov import SegmentModel, fit_segments
from cratemart.llm.tokens import apply_text_udf

_SPAN_DDL = "kind: string, start: long, end: long"
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_DETECTED_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"by_rule": pa.bool_()}))
_EXAMPLE_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_PASSAGE_CHARS = 160

# Templates for synthetic training examples when no annotations exist. Angle brackets mark the
# entity; # is a digit, and {w} and {W} are lowercase and capitalised words from the corpus.
PII_FORMATS = {
    "email": (
        "<{w}@{w}.com>",
        "<{w}.{w}##@{w}.{w}.org>",
        "<{w} at {w} dot com>",
        "<{w} [at] {w} [dot] org>",
        "<{w}.{w} (at) {w} (dot) net>",
    ),
    "ip": ("<1##.1##.#.##>", "<##.1##.##.1##>", "<1##.##.1##.#>"),
    "card": (
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "card <################>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<(###) ###-####>",
        "<###-###-####>",
        "tel. <0### ### ####>",
    ),
    "national_id": ("<###-##-####>", "SSN <#########>"),
    "person": ("Mr. <{W} {W}>", "Ms. <{W} {W}>", "Dr. <{W} {W}>", "name is <{W} {W}>"),
    "address": ("<### {W} Street>", "<## {W} Avenue>", "<#### {W} {W} Road>"),
}

# Templates for hard negatives that resemble PII: dates, times, amounts, versions and titles.
HARD_NEGATIVE_FORMATS = (
    "20##-0#-1#",
    "##/##/19##",
    "1#:##:##",
    "$#,###.##",
    "### ###",
    "version #.##.#",
    "pp. ###-###",
    "ISBN 978-#-###-#####-#",
    "order #########",
    "{W} {W}",
    "## {W} {W}",
)


def build_weakly_labelled_examples(
    docs: DataFrame,
    max_passages: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build training examples for `fit_pii` from an unannotated corpus.

    One passage from each of up to `max_passages` documents is labelled by the rules. Passages with
    no digit or `@` get a synthetic value from `PII_FORMATS` or `HARD_NEGATIVE_FORMATS` inserted
    between words.
    """
    keyed_docs = select_id_and_text(docs, id_col, text_col).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    first_cue_pos = F.regexp_instr("text", F.lit("[0-9@]"))
    start = F.greatest(first_cue_pos - _PASSAGE_CHARS // 3, F.lit(1))
    passages = keyed_docs.select(
        "key", F.substr("text", start, F.lit(_PASSAGE_CHARS)).alias("text")
    )
    example = apply_text_udf(
        lambda texts: pa.array(map(_make_example, texts.to_pylist()), _EXAMPLE_TYPE),
        f"text string, spans array<struct<{_SPAN_DDL}>>",
        F.col("text"),
    )
    return (
        sample_rows(passages, "key", max_passages)
        .select(example.alias("e"))
        .select("e.*")
    )


def fit_pii(examples: DataFrame, max_bytes: int = 1 << 20) -> SegmentModel:
    """Fit a model on up to `max_bytes` of examples with `text` and `spans` (kind, start, end).

    The model only detects kinds seen in the examples; with no labelled spans it detects nothing.
    """
    valid_spans = F.filter(
        F.coalesce("spans", F.array()),
        lambda span: span["kind"].isNotNull() & (span["start"] < span["end"]),
    )
    cleaned = examples.select(
        sanitize_text("text").alias("text"), valid_spans.alias("spans")
    )
    sample = fetch_sample(cleaned, max_bytes)
    return fit_segments(sample["text"], sample["spans"].to_pylist())


def find_pii(
    docs: DataFrame, model: SegmentModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per input row with `doc_id` and `spans` (`kind`, `start`, `end`, `by_rule`).

    Offsets are zero-based code points, end exclusive, and spans are sorted by start. The result
    includes all rule spans, plus model spans not contained in a rule span. Empty texts have no
    spans. IDs may be null or duplicated. Requires no shuffle.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        model_spans = model.spans(texts).to_pylist()
        return pa.array(
            map(_merge_spans, map(rule_spans, texts.to_pylist()), model_spans),
            _DETECTED_SPANS_TYPE,
        )

    spans = apply_text_udf(
        detect_spans,
        f"array<struct<{_SPAN_DDL}, by_rule: boolean>>",
        sanitize_text(text_col),
    )
    return docs.select(F.col(id_col).alias("doc_id"), spans.alias("spans"))


def _merge_spans(certain: list[dict], learned: list[dict]) -> list[dict]:
    tagged_spans = [s | {"by_rule": True} for s in certain] + [
        s | {"by_rule": False} for s in learned
    ]
    spans, max_end = [], 0
    for span in sorted(tagged_spans, key=lambda span: span["start"]):
        if span["by_rule"] or span["end"] > max_end:
            spans.append(span)
            max_end = max(max_end, span["end"])
    return spans


def _make_example(passage: str) -> dict:
    words = re.findall(r"\b[a-z]{3,}\b", passage.lower())
    if not words or re.search("[0-9@]", passage):
        return {"text": passage, "spans": rule_spans(passage)}
    rng = random.Random(passage)
    templates = [
        (kind, template)
        for kind, formats in PII_FORMATS.items()
        for template in formats
    ]
    kind, template = rng.choice(
        templates + [(None, template) for template in HARD_NEGATIVE_FORMATS]
    )
    replacements = {
        "#": "0123456789",
        "{w}": words,
        "{W}": [word.title() for word in words],
    }
    rendered = re.sub(
        r"#|\{[wW]\}", lambda match: rng.choice(replacements[match[0]]), template
    )

    offset = rng.choice([0, *(match.end() for match in re.finditer(r"\s", passage))])
    suffix = rng.choice([" ", " ", " ", ", ", ". ", "\n", ".\n"]) + passage[offset:]
    text = passage[:offset] + re.sub("[<>]", "", rendered) + suffix
    span = {
        "kind": kind,
        "start": offset + rendered.find("<"),
        "end": offset + rendered.find(">") - 1,
    }
    return {"text": text, "spans": [span] if kind else []}
