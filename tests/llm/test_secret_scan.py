"""Tests for secret scanning against a brute-force regex scan. All credentials are fake."""

import random
import re

import pytest

from cratemart.llm.secret_scan import (
    SecretRule,
    find_candidate_rules,
    find_secrets,
    trigram_index,
)
from cratemart.llm.trigrams import MATCH_ALL, trigram_query
from tests.llm.support import has_python_operator, secrets_in
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *(
        "Token",
        "API_key",
        "apikey",
        "passwd",
        "SECRET",
        " = ",
        ":",
        '"',
        "=",
        " ",
        "\n",
        "😀é",
        "İ",
    ),
    *("abc12", "AKIA", "Q7" * 8, "0f" * 12, "ghp_" + "x" * 36, "xoxb-" + "1" * 12),
    *(
        "-----BEGIN RSA PRIVATE KEY-----",
        " ftp://someone:madeup@",
        " sk_live_" + "0" * 20,
    ),
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.usefixtures("as_if_large")
def test_find_secrets_matches_brute_force(documents):
    rng = random.Random(6)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))))
        for n in range(400)
    ]
    rows += [
        (400, None),
        *[(401, "token=abcdef " * 20_000)] * 2,
        (None, "token=token = abcdefg"),
    ]
    result_df = find_secrets(documents(rows))
    assert not has_python_operator(result_df)
    assert collect_sorted_rows(result_df) == [
        (doc_id, secrets_in(text)) for doc_id, text in rows
    ]


def test_prebuilt_index_prunes_candidates_for_custom_rules(documents):
    docs = documents(
        [(1, "é Pin-1234"), (2, "spin and win-win"), (3, "nothing"), (4, "987654")]
    )
    rules = [SecretRule("pin", r"(?i)pin-\d+"), SecretRule("digits", r"\d{6}")]
    index = trigram_index(docs)
    assert (
        find_candidate_rules(index, {0: trigram_query(rules[0].pattern)}).count() == 2
    )
    result_df = find_secrets(docs, rules, index)
    assert collect_sorted_rows(result_df) == [
        (1, [("pin", 2, 10)]),
        (2, []),
        (3, []),
        (4, [("digits", 0, 6)]),
    ]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)*", r"\p{L}abc", "[a[bc]]de", "(?iu)sss"],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(7)
    parts = ["a", "b", "ab", "Ba", "[ab]", "[^a]", "c?", "(ab|bca)", "(?:abc)+"]
    parts += ["b*", ".", r"\b", "(?=a)"]
    n_pruned = 0
    for _ in range(400):
        pattern = "".join(rng.choices(parts, k=rng.randint(1, 5)))
        query = trigram_query(pattern)
        for text in ("".join(rng.choices("aabbcB ", k=12)) for _ in range(40)):
            assert matches_query(query, text) or not re.search(pattern, text), (
                pattern,
                text,
            )
            n_pruned += not matches_query(query, text)
    assert n_pruned > 4000
