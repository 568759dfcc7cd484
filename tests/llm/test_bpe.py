"""Tests for byte-level BPE, using unchunked tiktoken encoding as the reference."""

import random
import sys

import pytest
import regex
import tiktoken

from cratemart.llm import bpe
from cratemart.sources.literal import create_literal_df
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        " ",
        "\0",
        "'",
        "'ll",
        "'s",
        "l",
    ),
    *(
        "the",
        " The",
        "é",
        "é",
        "漢字",
        "😀",
        "12",
        "²",
        "!!",
        "<|endoftext|>",
        "a" * 40,
        " " * 30,
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def in_one_piece(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(1 << 16, 256), (25, 12), (7, 0)]
)
def test_chunked_encoding_matches_reference_and_round_trips(
    documents, vocabulary, in_one_piece, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 60))))
        for n in range(150)
    ]
    rows += [
        (150, None),
        *[(151, generate_text(1, 40))] * 3,
        (None, generate_text(1, 40)),
    ]
    encoded = bpe.encode(documents(rows), vocabulary, chunk_chars, overlap_chars)
    actual = collect_sorted_rows(
        encoded.withColumn("bytes", bpe.decode("ids", vocabulary))
    )
    assert actual == [
        (n, in_one_piece(text), (text or "").encode()) for n, text in rows
    ]


def test_encodes_long_texts_with_pre_token_spanning_chunks(
    documents, vocabulary, in_one_piece
):
    rows = [
        (1, generate_text(2, 50_000)),
        (2, f"start {generate_text(3, 30_000).replace(' ', '')} end"),
    ]
    encoded = bpe.encode(documents(rows), vocabulary)
    assert collect_sorted_rows(encoded) == [(n, in_one_piece(text)) for n, text in rows]


@pytest.mark.parametrize("chunk_chars", [1 << 16, 3000])
def test_pre_tokenization_matches_tiktoken_for_all_letters_and_digits(
    documents, vocabulary, in_one_piece, chunk_chars
):
    # After a letter or digit, 's is a pre-token; after a symbol, the apostrophe joins the symbol.
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    rows = [
        (i, "'s".join(characters[i : i + 5000]))
        for i in range(0, len(characters), 5000)
    ]
    encoded = dict(bpe.encode(documents(rows), vocabulary, chunk_chars, 0).collect())
    assert [
        doc_id for doc_id, text in rows if encoded[doc_id] != in_one_piece(text)
    ] == []


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = [
        (1, [lead_byte_id]),
        (2, []),
        (3, None),
        (4, [lead_byte_id, 10**6]),
        (5, [None]),
    ]
    ids = create_literal_df(spark, rows, "n int, ids array<int>")
    decoded = ids.select("n", bpe.decode("ids", vocabulary))
    assert collect_sorted_rows(decoded) == [
        (1, b"\xc3"),
        (2, b""),
        (3, None),
        (4, None),
        (5, None),
    ]
