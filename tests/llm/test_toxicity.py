"""Tests for the toxicity tagger. The insults are nonsense words made up for these tests."""

import itertools
import random

import numpy as np
import pytest

from cratemart.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    forward_backward,
    score_toxicity,
)
from cratemart.sources.literal import create_literal_df
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

INSULTS = ["grobnik", "snarfed", "snarfing", "snarfer", "snarfish"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {rng.choice(INSULTS) if n % 4 == 0 else ''} {generate_text(f'{n}b', 30)}",
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(590)] + [
        (591, None),
        (None, 1),
        (999, 1),
    ]
    docs = create_literal_df(spark, rows, "doc_id bigint, text string")
    return fit_toxicity(docs, create_literal_df(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize("transition", [-2.0, 0.0, 4.0])
def test_marginals_match_brute_force(transition):
    scores = np.random.default_rng(1).normal(-1, 2, 9)
    has_previous = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    taggings = np.array(list(itertools.product([0, 1], repeat=9)))
    pairs = taggings * np.roll(taggings, 1, axis=1) * has_previous
    weights = np.exp(taggings @ scores + transition * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(
        scores, has_previous, transition
    )
    assert unary_marginals == pytest.approx(weights @ taggings / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_locates_toxic_words_regardless_of_case_and_inflection(documents, model):
    texts = [
        "😀 ñe “GROBNIK”, ba",
        f"{generate_text('a', 9)} snarfs",
        generate_text("b", 40),
        "",
        None,
    ]
    scored = (
        score_toxicity(documents(enumerate(texts)), model).orderBy("doc_id").collect()
    )
    words = [
        [text[s.start : s.end] for s in row.spans] for text, row in zip(texts, scored)
    ]
    assert words == [["GROBNIK"], ["snarfs"], [], [], []]
    assert [row.toxic for row in scored] == [True, True, False, False, False]
    assert [row.score for row in scored[3:]] == [0, 0]


def test_long_text_is_scored_without_truncation_or_length_bias(documents, model):
    long_text = generate_text("long", 150_000)
    clean_df = drop_toxic(
        documents([(1, long_text), (2, f"{long_text} grobnik")]), model
    )
    assert collect_sorted_rows(clean_df.select("doc_id")) == [(1,)]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_keeps_all_documents_when_a_class_has_no_training_words(
    spark, documents, labels
):
    docs = documents([(1, "grobnik"), (2, None)])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, create_literal_df(spark, labels, LABEL_SCHEMA))
        ).count()
        == 2
    )
