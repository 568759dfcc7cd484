"""Tests for substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import pytest

from cratemart.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import word_ngrams, split_words
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("window", "chunk_bytes"), [(1, 1 << 20), (6, 1 << 20), (6, 400)]
)
def test_remove_repeated_passages_matches_brute_force(documents, window, chunk_bytes):
    rng = random.Random(window)
    fragments = ["a ", "b\n", "é\t ", "a\xa0b ", "a-rather-long-word-indeed "]
    texts = ("".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(80))
    rows = [(n, f"{text}end{n}") for n, text in enumerate(texts)]
    counts = Counter(
        ngram for _, text in rows for ngram in word_ngrams(split_words(text), window)
    )

    actual = collect_sorted_rows(
        remove_repeated_passages(documents(rows), window, chunk_bytes)
    )
    for (_, text), (_, deduped, n_words, n_removed, removed) in zip(
        rows, actual, strict=True
    ):
        words = split_words(text)
        dup_starts = [
            i for i, ngram in enumerate(word_ngrams(words, window)) if counts[ngram] > 1
        ]
        dup_indices = {i + k for i in dup_starts for k in range(window)}
        assert split_words(deduped) == [
            word for i, word in enumerate(words) if i not in dup_indices
        ]
        assert (n_words, n_removed) == (len(words), len(dup_indices))
        assert [i for start, end in removed for i in range(start, end)] == sorted(
            dup_indices
        )
        assert all(end not in dup_indices for _, end in removed)


def test_preserves_whitespace_and_does_not_rescan_remaining_text(documents):
    rows = [
        (1, " p\tq X Y Z\nr\n"),
        (2, "X  Y Z"),
        (3, "p q r"),
        (4, "x y z"),
        (5, "n n n n"),
    ]
    rows += [(6, None), (None, "Y Z"), (7, "s t u"), (7, "s t u")]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(rows), 3).drop("n_words", "n_removed")
    ) == [
        (1, " p\tq r\n", [(2, 5)]),
        (2, "", [(0, 3)]),
        (3, "p q r", []),
        (4, "x y z", []),
        (5, "", [(0, 4)]),
        (6, "", []),
        *[(7, "", [(0, 3)])] * 2,
        (None, "Y Z", []),
    ]


def test_polynomial_hash_collisions_are_not_treated_as_duplicates(documents):
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    rows = [(1, thue_morse), (2, complement), (3, "a\0"), (4, "a")]
    assert remove_repeated_passages(documents(rows), 1).where("n_removed > 0").isEmpty()
