"""Task-local word shingling, MinHash sketching and exact Jaccard comparison of small groups."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from cratemart.llm.tokens import (
    RollingHash,
    Tokens,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)

# Number of 16-bit MinHash values per sketch.
SKETCH_TOKENS = 256
SUMMARY_SCHEMA = "n_shingles long, set_hash binary, sketch binary"

_PERMUTATIONS = mix64(np.arange(SKETCH_TOKENS)).astype(np.uint32) | np.uint32(1)
_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct `width`-word shingle hashes per text; a shorter text is one shingle."""
    words = Tokens.split(texts)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.firsts[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    hashes = mix64(RollingHash(words.hashes(lower=True)).of(starts, ends))
    return [
        _deduplicate_sorted(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts))[:-1]
    ]


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return `shingle_sets` as Arrow lists of signed integers."""
    sets = shingle_sets(texts, width)
    offsets = lengths_to_offsets(np.array([len(shingles) for shingles in sets]))
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def summarise_shingles(texts: pa.Array, width: int) -> pa.Array:
    """Return each shingle set's size, 128-bit hash and MinHash sketch (`SUMMARY_SCHEMA`)."""
    sets = shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    min_hashes = np.stack(
        [np.minimum.reduceat(values * factor, offsets) for factor in _PERMUTATIONS]
    )
    sketches = np.zeros((len(sets), SKETCH_TOKENS), np.uint16)
    sketches[sizes > 0] = (min_hashes.T >> 1).astype(np.uint16)
    return pa.StructArray.from_arrays(
        [
            sizes,
            pa.array([xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]),
            pa.array([sketch.tobytes() for sketch in sketches]),
        ],
        ["n_shingles", "set_hash", "sketch"],
    )


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Decode binary sketches into a matrix with one row of MinHash values per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        -1, SKETCH_TOKENS
    )


def similarity_adjacency_matrix(
    texts: pa.Array, width: int, threshold: Fraction
) -> np.ndarray:
    """Flag the pairs in a small group of texts whose exact Jaccard similarity is >= `threshold`."""
    sets = [
        shingles
        for text_slice in iter_text_slices(texts)
        for shingles in shingle_sets(text_slice, width)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    shingle_ids, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(shingle_ids) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersection = np.zeros((len(sets), len(sets)))
    block_size = max(1, min(_MATRIX_CELLS // len(sets), is_shared.sum()))
    for block_start in range(0, is_shared.sum(), block_size):
        in_block = (columns >= block_start) & (columns < block_start + block_size)
        incidence = np.zeros((len(sets), block_size), np.float32)
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        intersection += incidence @ incidence.T
    # intersection / (a + b - intersection) >= threshold, rearranged to avoid a second matrix.
    intersection *= threshold.denominator + threshold.numerator
    intersection -= sizes * threshold.numerator
    return intersection >= sizes[:, None] * threshold.numerator


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric Boolean adjacency matrix with its component's lowest index."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
