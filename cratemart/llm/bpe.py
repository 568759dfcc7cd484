"""Byte-level BPE: encode text to token ids using overlapping chunks, and decode ids to bytes.

Long texts are split into overlapping chunks, which Spark pre-tokenizes in parallel. A chunk may
start inside a pre-token, so its first boundaries may be wrong, but from any known true boundary
onward it splits exactly as the full text would. Stitching aligns the chunks at these boundaries,
and the resulting segments are repartitioned for BPE encoding. Texts that fit in a single chunk
need no stitching and are never shuffled.
"""

from __future__ import annotations

import base64
import functools
import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import select_id_and_text
from cratemart.llm.tokens import lengths_to_offsets, use_small_batches

# Pre-tokenization pattern for the 50k byte-level vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries this close to the end of a chunk may depend on the text that follows it.
_LOOKAHEAD_CHARS = 4
_PRE_TOKEN_CACHE_SIZE = 1 << 17

# Placeholder that is not a letter, a digit or whitespace.
_REPLACEMENT_CODE_POINT = ord("\N{REPLACEMENT CHARACTER}")


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks by token, which also serve as token ids, and the pre-tokenization pattern.

    The pattern must match at every position, with no lookbehind and only a short lookahead.
    """

    ranks: dict[bytes, int]
    pattern: str = PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = PATTERN) -> "Vocabulary":
        """Load a local rank file, defaulting to `byte_bpe_50k.tiktoken` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame,
    vocab: Vocabulary,
    chunk_chars: int = 1 << 16,
    overlap_chars: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and token `ids` for each input row, without special tokens.

    The token ids match tiktoken's output for the full text, regardless of chunk size. Null or
    empty text yields no tokens. Document ids may be null or duplicated.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunks need a positive length, and the overlap can't be negative"
        )
    use_small_batches()
    df = select_id_and_text(docs, id_col, text_col)
    pattern = regex.compile(vocab.pattern)

    @F.arrow_udf("array<int>")
    def encode_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _make_bpe_encoder(vocab)
        for texts in batches:
            yield encoder(_pre_tokenize(text.as_py(), pattern) for text in texts)

    is_long = F.length("text") > chunk_chars
    short_df = df.where(~is_long).select(
        "doc_id", encode_unchunked("text").alias("ids")
    )
    return short_df.union(
        _encode_chunked(df.where(is_long), vocab, chunk_chars, overlap_chars)
    )


def decode(ids: Column | str, vocab: Vocabulary) -> Column:
    """Decode an array of token ids to raw bytes, which are not necessarily valid UTF-8.

    Return null if the array is null or contains a null or out-of-vocabulary id.
    """
    vocab_ids = pa.array(vocab.ranks.values())
    vocab_tokens = pa.array(vocab.ranks, pa.binary())

    @F.arrow_udf("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        tokens = vocab_tokens.take(
            pc.index_in(batch.flatten().cast(vocab_ids.type), vocab_ids)
        )
        offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=batch.is_null()), b""
        )

    return decode_batch(ids)


def merge_chunk_boundaries(
    text: str,
    lengths_by_chunk: Sequence[np.ndarray],
    chunk_chars: int,
    pattern: regex.Pattern,
) -> Iterator[np.ndarray]:
    """Yield the text's pre-token boundaries by segment, given each chunk's pre-token lengths.

    If the next chunk is not yet aligned, for example after a pre-token longer than the overlap,
    fall back to matching one pre-token at a time against the full text until it realigns.
    """
    candidate_bounds = []
    for chunk_index, lengths in enumerate(lengths_by_chunk):
        bounds = chunk_index * chunk_chars + lengths_to_offsets(lengths)
        safe_end = (
            len(text) if bounds[-1] == len(text) else bounds[-1] - _LOOKAHEAD_CHARS
        )
        candidate_bounds.append(bounds[bounds <= safe_end])
    offset = 0
    while offset < len(text):
        bounds = candidate_bounds[offset // chunk_chars]
        segment_bounds = bounds[np.searchsorted(bounds, offset) :]
        if len(segment_bounds) < 2 or segment_bounds[0] != offset:
            segment_bounds = np.array([offset, pattern.match(text, offset).end()])
        yield segment_bounds
        offset = int(segment_bounds[-1])


def _pre_tokenize(text: str, pattern: regex.Pattern) -> list[str]:
    masked_text = _mask_unsupported_chars(text)
    pre_tokens = pattern.findall(masked_text)
    if masked_text == text:
        return pre_tokens
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pre_tokens), initial=0))
    ]


def _mask_unsupported_chars(text: str) -> str:
    """Replace letters and digits unknown to tiktoken with a placeholder before splitting."""
    codes = _code_points(text)
    mask = _unsupported_code_point_mask()[codes]
    if not mask.any():
        return text
    return (
        np.where(mask, _REPLACEMENT_CODE_POINT, codes)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


@functools.cache
def _unsupported_code_point_mask() -> np.ndarray:
    """Return a mask of the code points that `regex` treats as alphanumeric but tiktoken does not.

    `regex` has newer Unicode tables. tiktoken skips characters that its pattern doesn't match, so
    encoding every candidate character reveals which ones it recognizes.
    """
    codes = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = codes.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    alphanumeric = regex.sub(r"[^\p{L}\p{N}]+", "", characters)
    is_unsupported = np.zeros(sys.maxunicode + 1, bool)
    is_unsupported[_code_points(alphanumeric)] = True
    is_unsupported[
        _code_points(bytes(probe.encode_ordinary(alphanumeric)).decode())
    ] = False
    return is_unsupported


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _encode_chunked(
    df: DataFrame, vocab: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    pattern = regex.compile(vocab.pattern)

    @F.arrow_udf("array<string>")
    def chunk_text(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text[start : start + stride + overlap]
                for start in range(0, len(text), stride)
            ]
            for text in texts.to_pylist()
        )

    @F.arrow_udf("array<int>")
    def get_pre_token_lengths(chunks: pa.Array) -> pa.Array:
        tokenized = (_pre_tokenize(chunk.as_py(), pattern) for chunk in chunks)
        return pa.array(
            [np.fromiter(map(len, pre_tokens), np.int32) for pre_tokens in tokenized]
        )

    def stitch_chunks(chunks: pa.Table) -> pa.Table:
        num_copies = int((chunks["number"].to_numpy() == 0).sum())
        chunks = chunks.sort_by("number")[::num_copies]
        text = "".join(chunk[:stride] for chunk in chunks["text"].to_pylist())
        segments = list(
            merge_chunk_boundaries(
                _mask_unsupported_chars(text),
                chunks["lengths"].to_numpy(),
                stride,
                pattern,
            )
        )
        return pa.table(
            {
                **{
                    name: pa.repeat(chunks[name][0], len(segments)) for name in key_cols
                },
                "number": np.arange(len(segments), dtype=np.int32),
                "text": [text[bounds[0] : bounds[-1]] for bounds in segments],
                "lengths": [np.diff(bounds).astype(np.int32) for bounds in segments],
                "copies": np.full(len(segments), num_copies, np.int32),
            }
        )

    @F.arrow_udf("array<int>")
    def encode_segments(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = _make_bpe_encoder(vocab)
        for texts, lengths in batches:
            batch_offsets = (
                lengths_to_offsets(row.values.to_numpy()).tolist() for row in lengths
            )
            yield encoder(
                [text[start:end] for start, end in pairwise(offsets)]
                for text, offsets in zip(texts.to_pylist(), batch_offsets)
            )

    key_cols = ("doc_id", "text_hash")
    chunks_df = df.select(
        "doc_id", F.md5("text").alias("text_hash"), chunk_text("text").alias("chunks")
    )
    chunks_df = chunks_df.select(
        *key_cols, F.posexplode_outer("chunks").alias("number", "text")
    )
    chunks_df = chunks_df.repartition(*key_cols, "number").withColumn(
        "lengths", get_pre_token_lengths("text")
    )
    schema = chunks_df.withColumn("copies", F.lit(1)).schema
    segments_df = (
        chunks_df.groupBy(*key_cols)
        .applyInArrow(stitch_chunks, schema)
        .repartition(*key_cols, "number")
    )
    encoded_df = segments_df.withColumn("ids", encode_segments("text", "lengths"))
    ids = F.flatten(F.sort_array(F.collect_list(F.struct("number", "ids")))["ids"])
    doc_tokens_df = encoded_df.groupBy(*key_cols, "copies").agg(ids.alias("ids"))
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return doc_tokens_df.withColumn("copy", copy_index).select("doc_id", "ids")


def _make_bpe_encoder(vocab: Vocabulary) -> Callable[[Iterable[list[str]]], pa.Array]:
    """Build an encoder from pre-token lists to token id lists, with an LRU cache by pre-token."""

    @functools.cache
    def get_encoding() -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=vocab.ranks, special_tokens={}
        )

    @functools.lru_cache(_PRE_TOKEN_CACHE_SIZE)
    def encode_pre_token(pre_token: str) -> bytes:
        return array("i", get_encoding().encode_ordinary(pre_token)).tobytes()

    def encode_batch(batch: Iterable[list[str]]) -> pa.Array:
        ids, offsets = array("i"), [0]
        for pre_tokens in batch:
            ids.frombytes(b"".join(map(encode_pre_token, pre_tokens)))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))

    return encode_batch
