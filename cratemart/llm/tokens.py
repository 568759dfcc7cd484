"""Vectorised tokenisation and hashing of Arrow text batches within a Spark task."""

import itertools
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Process texts in slices of about this size, so working memory doesn't grow with the batch size.
SLICE_BYTES = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_GAP, _WORD, _MARK = range(3)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def byte_classes(delimiters: str, punctuation: str = "") -> bytes:
    """Build a table classifying bytes as delimiters, standalone punctuation tokens or word bytes."""
    classes = {**dict.fromkeys(delimiters, _GAP), **dict.fromkeys(punctuation, _MARK)}
    return bytes(classes.get(chr(byte), _WORD) for byte in range(256))


BY_WHITESPACE = byte_classes(string.whitespace)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def hash_combine(*parts: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into one hash per position."""
    combined = mix64(parts[0])
    for part in parts[1:]:
        combined = mix64(combined ^ part.astype(np.uint64))
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`, starting at 0 and ending with the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(mask: np.ndarray, has_prev: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and exclusive ends of maximal True runs, splitting where `has_prev` is False."""
    continues_run = mask & np.roll(mask, 1) & has_prev
    continues_run[:1] = False
    return (
        np.flatnonzero(mask & ~continues_run),
        np.flatnonzero(mask & ~np.roll(continues_run, -1)) + 1,
    )


class RollingHash:
    """Rabin-Karp hashing modulo 2^64 of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = _GOLDEN_GAMMA):
        powers = np.cumprod(np.full(len(values), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each `values[start:end]`."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored as byte ranges `starts[i]:ends[i]` of `data`.

    `data` holds the texts in UTF-8, each followed by a newline. Text k begins at byte
    `text_starts[k]` and has the tokens `firsts[k]:firsts[k + 1]`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, class_table: bytes = BY_WHITESPACE) -> "Tokens":
        """Tokenise texts using a lookup table from `byte_classes`. Texts must not be null."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so an eight-byte read is safe at any offset in a text.
        data = b"\n".join([*encoded, b"\n" * 8])
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        byte_types = np.frombuffer(data.translate(class_table), np.uint8)
        in_word = byte_types == _WORD
        starts, ends = find_runs(byte_types != _GAP, in_word & np.roll(in_word, 1))
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.firsts)

    @property
    def follows(self) -> np.ndarray:
        """Whether each token has a preceding token in the same text."""
        has_prev = np.ones(len(self.starts) + 1, bool)
        has_prev[self.firsts] = False
        return has_prev[:-1]

    def text_numbers(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.firsts, token_indices, "right") - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each token, lowercasing A-Z first if `lower` is set."""
        return hash_slices(
            self.data.lower() if lower else self.data, self.starts, self.ends
        )

    def char_spans(
        self, token_starts: np.ndarray, token_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges `start:stop` to code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        text_offsets = self.text_starts[self.text_numbers(token_starts)]
        byte_offsets = np.stack(
            [text_offsets, self.starts[token_starts], self.ends[token_stops - 1]]
        )
        text_offsets, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_offsets, ends - text_offsets

    def per_text(
        self, token_starts: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group span `fields` into a list of structs per text. `token_starts` must be ascending."""
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, self.firsts), structs
        )


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` to 64 bits. Seven padding bytes must follow the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.astype(np.uint64) * np.uint64(_GOLDEN_GAMMA))

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        slice_ids,
        hash_blocks(
            starts[slice_ids] + block_offsets, lengths[slice_ids] - block_offsets
        ),
    )
    return hashes


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_BYTES` each, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(np.diff(offsets // SLICE_BYTES)) + 1
    for start, stop in itertools.pairwise([0, *split_points, len(texts)]):
        yield texts[start:stop]


def use_small_batches() -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap on both sides of the JVM/Python boundary.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "2m")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF with the DDL type `return_type`."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    use_small_batches()
    return F.arrow_udf(apply_to_slices, return_type)(text)
