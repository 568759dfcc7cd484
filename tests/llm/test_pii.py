"""The personal data tagger. All names, addresses and numbers are made up here."""

import math
import random
import re

import numpy as np
import pytest

from cratemart.llm.pii import find_pii, fit_pii, build_weakly_labelled_examples
from cratemart.llm.pii_rules import RULES, rule_spans
from cratemart.llm.semi_markov import viterbi_decode, compute_expectations
from cratemart.sources.literal import create_literal_df
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

# Unoptimised reference versions of the rule patterns.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 40)) for n in range(1500)]
    return fit_pii(
        build_weakly_labelled_examples(
            create_literal_df(spark, rows, "doc_id bigint, text string")
        )
    )


def enumerate_labellings(scores, start=0):
    yield ()
    for segment in scores:
        if segment[0] >= start:
            yield from (
                (segment, *rest) for rest in enumerate_labellings(scores, segment[1])
            )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    segments = [
        (a, b, k) for a in range(6) for b in range(a + 1, min(a + 4, 7)) for k in (0, 1)
    ]
    scores = dict(zip(segments, rng.normal(-1, 2, 99)))
    transitions = rng.normal(0, 2, (2, 2))

    def get_transitions(path):
        return [(a[2], b[2]) for a, b in zip(path, path[1:]) if a[1] == b[0]]

    weights = {
        path: math.exp(
            sum(map(scores.get, path))
            + sum(transitions[p] for p in get_transitions(path))
        )
        for path in enumerate_labellings(scores)
    }
    assert tuple(viterbi_decode(scores, transitions)) == max(weights, key=weights.get)

    potentials = np.zeros((6, 3, 1, 2))
    total = sum(weights.values())
    for (a, b, kind), score in scores.items():
        potentials[a, b - a - 1, 0, kind] = math.exp(score)
    marginals, transition_counts = compute_expectations(potentials, np.exp(transitions))
    for a, b, kind in segments:
        expected = (
            sum(weight for path, weight in weights.items() if (a, b, kind) in path)
            / total
        )
        assert marginals[a, b - a - 1, 0, kind] == pytest.approx(expected)
    expected = sum(
        weight * get_transitions(path).count((0, 1)) for path, weight in weights.items()
    )
    assert transition_counts[0, 1] == pytest.approx(expected / total)


def test_rules_match_reference_patterns():
    rng = random.Random(10)
    fragments = ["a", "@", ".", "b.c", "_", "+", "1", "255", "0.", "-", " ", "("]
    fragments += ["4111 1111 ", "x@y.z"]
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(3000)):
        expected = [
            {"kind": rule.kind, "start": match.start(), "end": match.end()}
            for rule in RULES
            for match in re.finditer(REFERENCE_PATTERNS[rule.kind], text)
            if rule.valid(match[0])
        ]
        assert rule_spans(text) == sorted(expected, key=lambda span: span["start"])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("10.0.0255.255", ["ip"]),
        ("10.0.0.256 1000.0.0.1", []),
        ("4111-1111-1111-1111", ["card"]),
        ("4111-1111-1111-1112", []),
        ("4111 1111 1111 1111 2222", []),
        ("+1 234 567 890", ["phone"]),
        ("+1 234 567 89", []),
        pytest.param(
            "a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1", [], id="long runs"
        ),
    ],
)
def test_invalid_matches_are_dropped_without_retry(text, kinds):
    assert [span["kind"] for span in rule_spans(text)] == kinds


def test_model_detects_pii_missed_by_rules(documents, model):
    texts = [
        "Señor: call Dr. Ada Stone on (212) 555-0147 or write to ada@example.com today.",
        "She lives at 221 Baker Street and writes as ada [at] example [dot] org",
        "ring +1 (826) 555-4081 190.137.223.204 soon",
        "On 2024-03-15 we paid $1,200.50 for version 3.11.2 in New York.",
    ]
    rows = collect_sorted_rows(find_pii(documents(enumerate(texts)), model))
    actual = [
        [(s.kind, texts[n][s.start : s.end], s.by_rule) for s in spans]
        for n, spans in rows
    ]
    assert actual == [
        [
            ("person", "Ada Stone", False),
            ("phone", "(212) 555-0147", False),
            ("email", "ada@example.com", True),
        ],
        [
            ("address", "221 Baker Street", False),
            ("email", "ada [at] example [dot] org", False),
        ],
        [("phone", "+1 (826) 555-4081", False), ("ip", "190.137.223.204", True)],
        [],
    ]


def test_exact_match_precision_and_recall_on_held_out_spans(documents, model):
    held_out = build_weakly_labelled_examples(
        documents((n, generate_text(f"new{n}", 40)) for n in range(500))
    ).toArrow()
    expected, predicted = (
        {
            (n, *span.values())
            for n, spans in enumerate(span_lists.to_pylist())
            for span in spans
        }
        for span_lists in (held_out["spans"], model.spans(held_out["text"]))
    )
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_falls_back_to_rules_without_training_examples(documents):
    untrained_model = fit_pii(build_weakly_labelled_examples(documents([])))
    result_df = find_pii(documents([(1, "a@b.c or (212) 555-0147")]), untrained_model)
    assert collect_sorted_rows(result_df) == [(1, [("email", 0, 5, True)])]
