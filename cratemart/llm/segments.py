"""The stretches of tokens that could be personal data, and their whole-span features."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cratemart.llm.tokens import (
    RollingHash,
    Tokens,
    byte_classes,
    hash_combine,
    hash_slices,
    mix64,
    lengths_to_offsets,
)

MAX_ENTITY_TOKENS = 16
FEATURE_SLOTS = 1 << 17

_TOKEN_BYTE_CLASSES = byte_classes(string.whitespace, string.punctuation)
_CONTEXT_TOKENS = 2
_STARTS_PER_BATCH = 4096
_LUHN_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

# Token shape codes. A punctuation mark uses its own byte value as its shape.
_WORD, _CAPITALISED, _NUMBER, _MIXED, _AT, _DOT = range(256, 262)


def _in_range(values: np.ndarray, low: str, high: str) -> np.ndarray:
    return (values >= ord(low)) & (values <= ord(high))


class CandidateSegments:
    """Candidate spans: up to `MAX_ENTITY_TOKENS` tokens on one line that contain a trigger.

    A trigger is a digit, an `@`, the word "dot" or a second consecutive capitalised word. Tokens
    far from any trigger can't be in a candidate and are filtered out. Candidate bounds index the
    remaining tokens, and `numbers` maps those indices back to `tokens`.
    """

    def __init__(self, texts: pa.Array):
        self.tokens = tokens = Tokens.split(texts, _TOKEN_BYTE_CLASSES)
        data = np.frombuffer(tokens.data, np.uint8)
        digit_offsets = np.flatnonzero(_in_range(data, "0", "9"))
        digit_counts = np.bincount(
            np.searchsorted(tokens.ends, digit_offsets, "right"),
            minlength=len(tokens.ends),
        )
        shapes = _shapes(tokens, data, digit_counts)
        is_capitalised_pair = (
            (shapes == _CAPITALISED)
            & (np.roll(shapes, 1) == _CAPITALISED)
            & tokens.follows
        )
        is_trigger = (
            (digit_counts > 0)
            | (shapes == ord("@"))
            | (shapes == _DOT)
            | is_capitalised_pair
        )

        radius = MAX_ENTITY_TOKENS + _CONTEXT_TOKENS
        trigger_cumsum = np.pad(lengths_to_offsets(is_trigger), radius, "edge")
        self.numbers = nearby = np.flatnonzero(
            trigger_cumsum[2 * radius + 1 :] > trigger_cumsum[: -2 * radius - 1]
        )
        starts, ends, shapes = (
            tokens.starts[nearby],
            tokens.ends[nearby],
            shapes[nearby],
        )
        self._lines = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
        self._words = hash_slices(tokens.data.lower(), starts, ends)
        self._shapes = shapes
        self._glued = starts == np.roll(ends, 1)
        sized_shapes = shapes + 512 * np.minimum(digit_counts[nearby], 20) * (
            shapes == _NUMBER
        )
        self._outlines = [
            (s, RollingHash(hash_combine(s, self._glued)))
            for s in (shapes, sized_shapes)
        ]

        self._cues = lengths_to_offsets(is_trigger[nearby])
        self._digits = lengths_to_offsets(digit_counts[nearby])
        self._gaps = lengths_to_offsets(~self._glued)
        self._ats = lengths_to_offsets((shapes == ord("@")) | (shapes == _AT))
        self._dots = lengths_to_offsets((shapes == ord(".")) | (shapes == _DOT))
        digits = data[digit_offsets] - ord("0")
        parities = np.arange(len(digit_offsets)) % 2
        self._luhn = np.stack(
            [
                lengths_to_offsets(
                    np.where(parities == parity, _LUHN_DOUBLED_DIGITS[digits], digits)
                )
                for parity in (0, 1)
            ]
        )

    def __len__(self) -> int:
        return len(self.numbers)

    def starting_at(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates beginning at `starts`, as indices into `starts` and lengths."""
        stops = starts[:, None] + np.arange(1, MAX_ENTITY_TOKENS + 1)
        clipped_stops = np.minimum(stops, len(self))
        same_line = self._lines[clipped_stops - 1] == self._lines[starts, None]
        has_trigger = self._cues[clipped_stops] > self._cues[starts, None]
        rows, columns = np.nonzero((stops == clipped_stops) & same_line & has_trigger)
        return rows, columns + 1

    def in_blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start and stop indices of all candidates in batches of bounded size."""
        for batch_start in range(0, len(self), _STARTS_PER_BATCH):
            starts = np.arange(
                batch_start, min(batch_start + _STARTS_PER_BATCH, len(self))
            )
            rows, lengths = self.starting_at(starts)
            yield starts[rows], starts[rows] + lengths

    def features(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the candidates' hashed feature indices, with one row per feature template."""
        last = stop - 1

        def capped_count(prefix_sums: np.ndarray, cap: int) -> np.ndarray:
            return np.minimum(prefix_sums[stop] - prefix_sums[start], cap)

        def get_context(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
            clipped = np.clip(positions, 0, len(self) - 1)
            same_line = (clipped == positions) & (
                self._lines[clipped] == self._lines[start]
            )
            return values[clipped] * same_line

        pattern, sized_pattern = (
            hash_combine(s[start], hasher.of(start + 1, stop))
            for s, hasher in self._outlines
        )
        digit_start = self._digits[start]
        digit_stop = self._digits[stop]
        checksum = (
            self._luhn[digit_stop % 2, digit_stop]
            - self._luhn[digit_stop % 2, digit_start]
        )
        gaps = np.minimum(self._gaps[stop] - self._gaps[start + 1], 8)
        prev_shape = hash_combine(
            get_context(self._shapes, start - 1), self._glued[start]
        )
        next_shape = hash_combine(
            get_context(self._shapes, stop), get_context(self._glued, stop)
        )
        prev_word = get_context(self._words, start - 1)
        prev_bigram = hash_combine(prev_word, get_context(self._words, start - 2))
        feature_values = [
            np.zeros_like(start),
            stop - start,
            pattern,
            sized_pattern,
            hash_combine(capped_count(self._digits, 20), checksum % 10 == 0),
            hash_combine(capped_count(self._ats, 2), capped_count(self._dots, 4), gaps),
            hash_combine(
                capped_count(self._ats, 2), capped_count(self._dots, 1), gaps > 0
            ),
            hash_combine(prev_shape, self._shapes[start]),
            hash_combine(next_shape, self._shapes[last]),
            hash_combine(
                prev_shape,
                get_context(self._shapes, start - 2),
                get_context(self._glued, start - 1),
            ),
            hash_combine(
                next_shape,
                get_context(self._shapes, stop + 1),
                get_context(self._glued, stop + 1),
            ),
            prev_word,
            prev_bigram,
            hash_combine(prev_word, pattern),
            hash_combine(prev_bigram, pattern),
            self._words[start],
            self._words[last],
        ]
        hashes = np.stack(
            [
                mix64(mix64(feature) + np.uint64(i))
                for i, feature in enumerate(feature_values)
            ]
        )
        return (hashes % np.uint64(FEATURE_SLOTS)).astype(np.intp)


def _shapes(tokens: Tokens, data: np.ndarray, digit_counts: np.ndarray) -> np.ndarray:
    lengths = tokens.ends - tokens.starts
    first_bytes = data[tokens.starts]
    shape_lookup = np.full(256, _WORD)
    shape_lookup[list(string.ascii_uppercase.encode())] = _CAPITALISED
    shape_lookup[list(string.punctuation.encode())] = list(string.punctuation.encode())
    shapes = shape_lookup[first_bytes]
    # In UTF-8 the accented capitals of Latin-1 are C3 80 to C3 9E.
    shapes[(first_bytes == 0xC3) & (data[tokens.starts + 1] <= 0x9E)] = _CAPITALISED
    shapes[digit_counts > 0] = _MIXED
    shapes[digit_counts == lengths] = _NUMBER
    for word, shape in ((b"at", _AT), (b"dot", _DOT)):
        matches = np.flatnonzero(lengths == len(word))
        for offset, letter in enumerate(word):
            matches = matches[data[tokens.starts[matches] + offset] | 0x20 == letter]
        shapes[matches] = shape
    return shapes
