"""Tests for near-duplicate detection, using all-pairs comparison as the reference."""

import random

import pytest

from cratemart.llm import near_dedup
from cratemart.llm.chosen_path import Forest
from cratemart.llm.components import connected_components
from cratemart.llm.near_dedup import find_near_duplicates
from cratemart.sources.literal import create_literal_df
from tests.llm.support import replace_words, expected_near_duplicates, generate_text
from tests.support import collect_sorted_rows


def test_threshold_is_exact_and_clustering_is_transitive(documents):
    words = generate_text("edge", 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:89])), (3, " ".join(words[16:]))]
    chain_words = generate_text("drift", 400).split()
    rows += [
        (40 - step, " ".join(chain_words[10 * step :][:200])) for step in range(20)
    ]
    rows += [
        (50, "Two  WORDS"),
        (51, "two\nwords"),
        (52, "two words more"),
        (53, "É"),
        (54, "é"),
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (63, "a b c d e " * 3),
        (64, "a b c d e " * 900),
    ]
    actual = collect_sorted_rows(find_near_duplicates(documents(rows), 0.85))
    assert actual == expected_near_duplicates(rows, 0.85)
    assert actual[:3] == [(1, 100, 1, True), (2, 85, 1, False), (3, 84, 3, True)]
    assert {component for n, _, component, _ in actual if 20 < n <= 40} == {21}


def test_finds_all_pairs_exactly_at_threshold(documents):
    word_lists = ([f"{n}w{k}" for k in range(54)] for n in range(400))
    rows = list(
        enumerate(" ".join(words[:size]) for words in word_lists for size in (54, 44))
    )
    assert find_near_duplicates(documents(rows), 0.8).where("kept").count() == 400


@pytest.mark.usefixtures("as_if_large")
def test_many_borderline_pairs_match_reference_across_levels_and_tiles(documents):
    rng = random.Random(3)
    base = generate_text("crowd", 150)
    boilerplate = generate_text("banner", 60)
    rows = [
        (n, replace_words(base, *rng.sample(range(150), rng.randint(1, 5))))
        for n in range(250)
    ]
    rows += [
        (n, f"{boilerplate} {generate_text(n // 2, 50)} end{n}")
        for n in range(300, 420)
    ]
    expected = expected_near_duplicates(rows, 0.85)
    result = find_near_duplicates(
        documents(rows), 0.85, leaf_size=8, block_bytes=150_000
    )
    assert collect_sorted_rows(result) == expected
    assert 80 < sum(kept for *_, kept in expected) < 250


@pytest.fixture
def placed(monkeypatch):
    """Record the number of document-to-tile assignments in each comparison pass."""
    counts, original_compare = [], near_dedup._compare

    def compare_spy(tiles, *args):
        counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    return counts


def test_templated_pages_avoid_all_pairs_comparison_without_missing_matches(
    documents, placed
):
    def make_page(topic, num_words):
        return " ".join(
            [
                generate_text("template", 150),
                *(f"{topic}w{k}" for k in range(num_words)),
            ]
        )

    rows = [(n, make_page(n, 45 if n % 4 == 0 else 24)) for n in range(400)]
    rows += [
        (500, make_page("edge", 54)),
        (501, make_page("edge", 14)),
        (502, make_page(7, 25)),
    ]
    expected = expected_near_duplicates(rows, 0.8)
    assert (
        collect_sorted_rows(
            find_near_duplicates(documents(rows), leaf_size=20, block_bytes=60_000)
        )
        == expected
    )
    assert [(n, root) for n, _, root, kept in expected if not kept] == [
        (501, 500),
        (502, 7),
    ]
    first_pass_count, second_pass_count = placed
    assert second_pass_count < 2 * first_pass_count < 20 * len(rows)


def test_large_near_duplicate_cluster_scales_linearly(documents, placed):
    rows = [(n, f"{generate_text('hot', 120)} copy{n}") for n in range(1500)]
    groups = find_near_duplicates(documents(rows), leaf_size=20, block_bytes=100_000)
    assert collect_sorted_rows(groups.select("component_id").distinct()) == [(0,)]
    assert sum(placed) < 2 * len(rows)


def test_keeps_null_ids_and_treats_rows_sharing_an_id_as_one_document(documents):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (None, text_a),
    ]
    groups = collect_sorted_rows(
        find_near_duplicates(documents(rows)).drop("n_shingles")
    )
    assert groups == [
        (1, 1, True),
        *[(5, 1, False)] * 3,
        (7, 1, False),
        (None, None, True),
    ]


def test_higher_recall_requires_more_trees():
    assert Forest.reaching(0.9, 0.8).trees < Forest.reaching(0.999, 0.8).trees
    assert Forest.reaching(0.999, 1.0).trees == 1
    with pytest.raises(ValueError, match="threshold"):
        Forest.reaching(0.9, 0)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(-5, 50)), (70, 70)]
    components = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    star = [(n, -5) for n in (*range(-4, 50), 99)]
    assert collect_sorted_rows(components) == star + [(n, 100) for n in range(101, 160)]
