"""Tests for benchmark decontamination, using brute-force n-gram matching as the reference."""

import random
import re

import pytest

from cratemart.llm.decontamination import (
    WORD_PATTERN,
    find_benchmark_overlap,
    drop_contaminated,
)
from cratemart.sources.literal import create_literal_df
from tests.llm.support import (
    replace_words,
    lower_ascii,
    generate_text,
    has_python_operator,
    word_ngrams,
)
from tests.support import get_final_plan, collect_sorted_rows


@pytest.fixture
def items(spark):
    return lambda rows: create_literal_df(spark, rows, "item_id bigint, text string")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 12_000], ids=["whole", "sliced"])
def test_overlap_matches_brute_force(documents, items, broadcast_bytes):
    rng = random.Random(4)

    def make_text(size):
        return "".join(
            rng.choices(["a ", "A, ", "b\n", "é-", "É ", "c_", "7."], k=size)
        )

    benchmark = [(n % 9, make_text(rng.randint(3, 12))) for n in range(14)]
    benchmark += [(20, "Solo"), (21, "c 7"), (22, "?!"), (23, None)]
    rows = [(n, make_text(rng.randint(0, 70))) for n in range(60)] + [
        (60, "SOLO!"),
        (61, None),
    ]

    docs = documents(rows)
    overlap = find_benchmark_overlap(
        docs, items(benchmark), 5, broadcast_bytes=broadcast_bytes
    )
    assert not has_python_operator(overlap)
    for (_, document), row in zip(
        rows, overlap.orderBy("doc_id").collect(), strict=True
    ):
        words = re.findall(WORD_PATTERN, lower_ascii(document))
        hit_positions = set()
        matched_ids = set()
        for item_id, item in benchmark:
            item_words = re.findall(WORD_PATTERN, lower_ascii(item))
            size = min(5, len(item_words))
            for pos, ngram in enumerate(word_ngrams(words, size) if size else []):
                if ngram in word_ngrams(item_words, size):
                    hit_positions.update(range(pos, pos + size))
                    matched_ids.add(item_id)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
        )
        assert [pos for start, end in row.hits for pos in range(start, end)] == sorted(
            hit_positions
        )
        assert row.contaminated == bool(hit_positions)


def test_lower_containment_tolerates_one_changed_word(documents, items):
    item = generate_text("item", 10)
    rows = [
        (1, item),
        (2, replace_words(item, 4)),
        (3, replace_words(item, 2, 7)),
        (4, item.split(" ", 1)[1]),
    ]
    overlap = find_benchmark_overlap(
        documents(rows), items([(1, item)]), containment=5 / 8
    )
    assert collect_sorted_rows(overlap.select("doc_id", "n_hit")) == [
        (1, 10),
        (2, 10),
        (3, 0),
        (4, 0),
    ]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(documents, items):
    rows = [
        (1, "a leak"),
        (1, "a leak"),
        (1, "clean"),
        (None, "A LEAK"),
        *[(None, "fine")] * 2,
    ]
    clean_docs = drop_contaminated(documents(rows), items([(None, "a leak")]))
    assert collect_sorted_rows(clean_docs) == [
        (1, "clean"),
        (None, "fine"),
        (None, "fine"),
    ]
    assert drop_contaminated(documents(rows), items([])).count() == len(rows)


def test_fully_contaminated_long_text_yields_one_interval(documents, items):
    overlap = find_benchmark_overlap(
        documents([(1, "la " * 200_000)]), items([(1, "la " * 12)])
    )
    assert collect_sorted_rows(overlap.select("n_hit", "hits")) == [
        (200_000, [(0, 200_000)])
    ]


def test_word_boundaries_match_word_pattern(documents, items):
    characters = [*map(chr, range(0x100)), "\u2003", "\u212a", "\U0001f600"]
    rows = [(n, f"{char}A{char}{char}b{char}") for n, char in enumerate(characters)]
    overlap = find_benchmark_overlap(
        documents(rows), items([(1, "a b"), (2, "kakkbk"), (3, "éaéébé")])
    )
    doc_words = [re.findall(WORD_PATTERN, lower_ascii(text)) for _, text in rows]
    benchmark_words = (["a", "b"], ["kakkbk"], ["éaéébé"])
    expected = [
        (n, len(words), words in benchmark_words) for n, words in enumerate(doc_words)
    ]
    assert (
        collect_sorted_rows(overlap.select("doc_id", "n_words", "contaminated"))
        == expected
    )


def test_returns_one_row_per_distinct_document_including_clean_and_empty(
    documents, items
):
    rows = [
        (1, "a leak"),
        (1, "clean"),
        (None, "so A LEAK"),
        (None, None),
        (2, ""),
        (3, " ?! "),
    ]
    overlap = find_benchmark_overlap(
        documents(rows * 2), items([(7, "a leak"), (8, None)])
    )
    assert collect_sorted_rows(
        overlap.select("doc_id", "n_words", "hits", "item_ids")
    ) == [
        (1, 1, [], []),
        (1, 2, [(0, 2)], [7]),
        (2, 0, [], []),
        (3, 0, [], []),
        (None, 0, [], []),
        (None, 3, [(1, 3)], [7]),
    ]


def test_prefilters_documents_before_retokenizing(documents, items):
    docs = documents([(1, "a leak"), (2, "clean")])
    plan = get_final_plan(find_benchmark_overlap(docs, items([(7, "a leak")])))
    assert "regexp_extract_all" not in plan
    assert "LeftSemi" in plan[plan.rindex("translate(") :]
