"""Substring deduplication: remove repeated passages using Rabin-Karp hashes of word windows.

1. Documents are hash-partitioned into chunks of bounded size. Each chunk hashes every window and
   emits each distinct hash once, so even a very common passage costs one entry per chunk.
2. Spark shuffles the packed hashes into buckets of bounded size. Each bucket finds the hashes that
   occur in more than one chunk and returns them to their source chunks.
3. Each chunk merges its duplicate windows into maximal intervals and removes them.

A window is identified by a 64-bit hash, and a second hash selects its bucket. The bucket count
grows with the input, so the collision rate per window stays near 1 in 10^12 at any corpus size.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import select_id_and_text, hash_bucket
from cratemart.llm.tokens import (
    RollingHash,
    Tokens,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    iter_text_slices,
)

_BUCKET_BASE = 0xD6E8FEB86659FD93
_CHUNKS_PER_BUCKET = 2
_ROW_OVERHEAD_BYTES = 32


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    chunk_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including repeats within a document. Duplicates are detected on the input only, not on
    the text left after removal.

    Returns one row per input row: `doc_id`, the remaining `text` with its original spacing,
    `n_words`, `n_removed`, and the `removed` intervals as zero-based word indices, end exclusive.
    Texts shorter than the window are unchanged. IDs are passed through and may be null or
    duplicated; a duplicate row counts as a second occurrence of its text. `chunk_bytes` controls
    task size and doesn't affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text_df = select_id_and_text(docs, id_col, text_col)
    (total_bytes,) = text_df.agg(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    ).first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = max(n_partitions, math.ceil((total_bytes or 0) / chunk_bytes))
    n_buckets = max(n_partitions, n_chunks // _CHUNKS_PER_BUCKET)

    chunks = text_df.withColumn(
        "chunk", hash_bucket(n_chunks, "doc_id", "text")
    ).groupBy("chunk")
    hashes_df = chunks.applyInArrow(
        lambda chunk: _bucket_distinct_windows(chunk, window, n_buckets),
        "bucket long, hashes binary, sender long",
    )
    shared_df = hashes_df.groupBy("bucket").applyInArrow(
        _find_shared_windows, "sender long, hashes binary"
    )
    return chunks.cogroup(shared_df.groupBy("sender")).applyInArrow(
        lambda chunk, shared_hashes: _deduplicate_chunk(chunk, shared_hashes, window),
        f"""doc_id {text_df.schema["doc_id"].dataType.simpleString()}, text string, n_words long,
            n_removed long, removed array<struct<start: long, end: long>>""",
    )


def _window_starts(words: Tokens, window: int) -> np.ndarray:
    return concat_ranges(words.firsts[:-1], np.maximum(words.counts - window + 1, 0))


def _bucket_distinct_windows(chunk: pa.Table, window: int, n_buckets: int) -> pa.Table:
    hashes, buckets = [], []
    for words in map(Tokens.split, iter_text_slices(chunk["text"])):
        starts = _window_starts(words, window)
        word_hashes = words.hashes()
        hashes.append(RollingHash(word_hashes).of(starts, starts + window))
        bucket_hashes = RollingHash(word_hashes, _BUCKET_BASE).of(
            starts, starts + window
        )
        buckets.append((bucket_hashes >> np.uint64(24)).astype(np.int64) % n_buckets)
    hashes = np.concatenate(hashes)
    buckets = np.concatenate(buckets)
    is_first = ~pd.Index(hashes).duplicated()
    packed = _pack_hashes("bucket", buckets[is_first], hashes[is_first])
    return packed.append_column("sender", pa.repeat(chunk["chunk"][0], len(packed)))


def _find_shared_windows(bucket: pa.Table) -> pa.Table:
    hash_groups = _unpack_hashes(bucket)
    hashes = np.concatenate(hash_groups)
    chunk_ids = np.repeat(
        bucket["sender"].to_numpy(), [len(group) for group in hash_groups]
    )
    is_shared = pd.Index(hashes).duplicated(keep=False)
    return _pack_hashes("sender", chunk_ids[is_shared], hashes[is_shared])


def _pack_hashes(key_col: str, keys: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """Pack hashes into one binary value per key, which is far cheaper than one row per hash."""
    order = np.argsort(keys)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    payloads = [
        group.tobytes() for group in np.split(hashes[order], np.cumsum(counts))[:-1]
    ]
    return pa.table({key_col: distinct_keys, "hashes": pa.array(payloads, pa.binary())})


def _unpack_hashes(table: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(payload, np.uint64) for payload in table["hashes"].to_pylist()
    ]


def _deduplicate_chunk(
    chunk: pa.Table, shared_hashes: pa.Table, window: int
) -> pa.Table:
    token_slices = [Tokens.split(texts) for texts in iter_text_slices(chunk["text"])]
    starts = [_window_starts(words, window) for words in token_slices]
    hashes = [
        RollingHash(w.hashes()).of(s, s + window) for w, s in zip(token_slices, starts)
    ]
    is_duplicate = pd.Index(
        np.concatenate(hashes + _unpack_hashes(shared_hashes))
    ).duplicated(keep=False)
    masks = np.split(
        is_duplicate, np.cumsum([len(slice_starts) for slice_starts in starts])
    )
    deduplicated = pa.concat_tables(
        _remove_windows(w, s[m], window) for w, s, m in zip(token_slices, starts, masks)
    )
    return deduplicated.add_column(0, "doc_id", chunk["doc_id"])


def _remove_windows(
    words: Tokens, duplicate_starts: np.ndarray, window: int
) -> pa.Table:
    """Merge the windows at `duplicate_starts` into intervals and remove them from the texts."""
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + window] -= 1
    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    run_starts, run_stops = find_runs(is_covered, words.follows)

    # Remove each interval's trailing whitespace as well.
    text_ends = words.text_starts[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[run_stops]
    removal_ends = np.minimum(
        next_word_starts, text_ends[words.text_numbers(run_starts)]
    )
    keep_starts = np.sort(np.concatenate([words.text_starts[:-1], removal_ends]))
    keep_ends = np.sort(np.concatenate([words.starts[run_starts], text_ends]))
    fragments = [words.data[start:end] for start, end in zip(keep_starts, keep_ends)]
    bounds = np.searchsorted(keep_starts, words.text_starts)
    texts = [b"".join(fragments[start:stop]) for start, stop in zip(bounds, bounds[1:])]
    return pa.table(
        {
            "text": pa.array(texts, pa.string()),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(is_covered)[words.firsts]),
            "removed": words.per_text(
                run_starts,
                start=run_starts - words.firsts[words.text_numbers(run_starts)],
                end=run_stops - words.firsts[words.text_numbers(run_starts)],
            ),
        }
    )
