"""Detect benchmark contamination with a prefix-filtered set similarity join, in pure Spark SQL.

Each window of a benchmark item is a set of shingles at fixed offsets. A document span that may
miss at most m of them must contain at least one of any m + 1, so only the m + 1 rarest in the
corpus are used as join keys. A shingle's offset determines where the candidate span starts.
Out-of-bounds candidates are dropped, and the rest are verified word by word.

Documents are never shuffled. Instead, the benchmark is broadcast in size-bounded slices, with two
corpus scans per slice. The first records which benchmark shingles each document contains. The
second performs the join, re-tokenizing only the documents that contain a prefix (rarest) shingle.
"""

import math
import operator
import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratemart.llm.frames import (
    hash_bucket,
    split_by_bitmap_filter,
    sanitize_text,
    prefiltered_anti_join,
)
from cratemart.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = "".join(
    char for char in map(chr, range(128)) if not re.match(WORD_PATTERN, char.lower())
)

_DOCUMENT_KEY = ("doc_id", "text_hash")
_MAX_WINDOW_WORDS = 62


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    broadcast_bytes: int = 64 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find where documents contain `window` consecutive words of a benchmark item.

    `benchmark` has `item_id` and `text` columns. An item shorter than `window` forms one window,
    and an item with no words forms none. Only A-Z are lowercased. A document span of the same
    length matches if at least the fraction `containment` of the window's shingles appear at the
    same offsets. The default requires an exact match.

    Returns `doc_id`, `text_hash`, `n_words`, `n_hit` (the number of matched words), `hits` (merged
    match intervals as zero-based, end-exclusive word offsets), sorted `item_ids` and
    `contaminated`. Rows are deduplicated by id and text, and ids may be null. Duplicate item ids
    are listed once; an item with a null id produces hits but is omitted from `item_ids`.
    """
    if (
        not 1 <= window <= _MAX_WINDOW_WORDS
        or shingle_words < 1
        or not 0 < containment <= 1
    ):
        raise ValueError(
            f"windows have 1 to {_MAX_WINDOW_WORDS} words, containment is in (0, 1]"
        )
    width = min(shingle_words, window)
    windows = materialize(_build_item_windows(benchmark, window, width, containment))
    index_bytes, widths = windows.agg(
        F.sum(_estimate_index_bytes()), F.collect_set("width")
    ).first()
    n_slices = max(1, math.ceil((index_bytes or 0) / broadcast_bytes))

    def join_in_slices(
        df: DataFrame,
        broadcast_df: DataFrame,
        slice_col: str,
        on: Column | str,
        how: str,
    ) -> DataFrame:
        slices = (
            broadcast_df.where(hash_bucket(n_slices, slice_col) == i)
            for i in range(n_slices)
        )
        return reduce(
            DataFrame.union, (df.join(F.broadcast(s), on, how) for s in slices)
        )

    def explode_shingles(df: DataFrame) -> DataFrame:
        return _document_shingles(df, id_col, text_col, sorted(widths) or [width])

    same_shingle = F.col("shingle") == F.col("token")
    is_first = F.col("position") == 0
    n_words = F.size("words").cast("long").alias("n_words")
    tokens = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1))
    )
    tokens = tokens.withColumn("token", _hash_shingle("window", F.col("offset"), width))
    distinct_tokens = tokens.select("token").distinct()
    doc_tokens = join_in_slices(
        explode_shingles(docs), distinct_tokens, "token", same_shingle, "left"
    )
    # Keep each document's first position even if unmatched, so every document gets an output row.
    doc_tokens = doc_tokens.where(F.col("token").isNotNull() | is_first)
    doc_tokens = materialize(
        doc_tokens.select(*_DOCUMENT_KEY, n_words, "token", is_first.alias("is_first"))
    )
    prefixes = materialize(
        _select_prefix_shingles(tokens, doc_tokens.groupBy("token").count())
    )

    prefix_hits = join_in_slices(doc_tokens, prefixes, "window", "token", "left_semi")
    candidates, _ = split_by_bitmap_filter(
        docs, docs[id_col], prefix_hits.select("doc_id")
    )
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (length <= F.size("words")) & start.between(0, F.size("words") - length)
    is_match = (
        same_shingle
        & in_bounds
        & (_count_missing_shingles(start, window, width) <= F.col("may_miss"))
    )
    matches = join_in_slices(
        explode_shingles(candidates), prefixes, "window", is_match, "inner"
    ).select(
        *_DOCUMENT_KEY,
        n_words,
        start.cast("long").alias("start"),
        (start + length).cast("long").alias("end"),
        "item_ids",
    )
    all_docs = doc_tokens.where("is_first").select(*_DOCUMENT_KEY, "n_words")
    return _merge_document_matches(
        matches.unionByName(all_docs, allowMissingColumns=True)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows that `find_benchmark_overlap` flags as contaminated with the given options."""
    overlap = find_benchmark_overlap(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    )
    contaminated = materialize(overlap.where("contaminated").select(*_DOCUMENT_KEY))
    same_text = F.xxhash64(sanitize_text(docs[text_col])) == contaminated["text_hash"]
    join_condition = docs[id_col].eqNullSafe(contaminated["doc_id"]) & same_text
    return prefiltered_anti_join(docs, docs[id_col], contaminated, join_condition)


def _words(text: Column) -> Column:
    """Lowercase A-Z and split into words. Matching `WORD_PATTERN` is several times slower."""
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def _hash_shingle(words_col: str, start: Column, width: int) -> Column:
    """Hash up to `width` words beginning at index `start`."""
    return F.xxhash64(*(F.get(words_col, start + k) for k in range(width)))


def _build_item_windows(
    benchmark: DataFrame, window: int, width: int, containment: float
) -> DataFrame:
    """Return each distinct `window` with its `item_ids`, `shingles` count and `may_miss` limit."""
    items = benchmark.select("item_id", _words(sanitize_text("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.where(F.size("words") > 0).withColumn("first", F.explode(starts))
    distinct_windows = windows.groupBy(
        F.slice("words", "first", window).alias("window")
    ).agg(F.collect_set("item_id").alias("item_ids"))
    n_shingles = F.greatest(F.size("window") - width + 1, F.lit(1))
    min_matches = F.greatest(F.ceil(F.round(n_shingles * containment, 9)), F.lit(1))
    return distinct_windows.withColumns(
        {
            "width": F.least(F.size("window"), F.lit(width)),
            "shingles": n_shingles,
            "may_miss": n_shingles - min_matches,
        }
    )


def _estimate_index_bytes() -> Column:
    """Estimate an upper bound on the bytes one window adds to either broadcast."""
    content_bytes = F.octet_length(
        F.concat_ws("", "window", F.col("item_ids").cast("array<string>"))
    )
    return (content_bytes + 32 * (F.size("window") + F.size("item_ids")) + 96) * (
        F.col("may_miss") + 1
    )


def _document_shingles(
    docs: DataFrame, id_col: str, text_col: str, widths: list[int]
) -> DataFrame:
    """Return one row per `position` and `shingle`. Codegen forwards `words` without copying it."""
    tokenized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
        _words(sanitize_text(text_col)).alias("words"),
    )
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    shingles = F.array(
        *(_hash_shingle("words", F.col("position"), width) for width in widths)
    )
    return tokenized.withColumn("position", F.explode(positions)).withColumn(
        "shingle", F.explode(shingles)
    )


def _select_prefix_shingles(tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, then drop those absent from the corpus."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "token", "offset"
    )
    ranked = tokens.join(counts, "token", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    prefixes = ranked.where("rank <= may_miss + 1 AND count IS NOT NULL")
    return prefixes.select(
        "token", "offset", "window", "shingles", "may_miss", "item_ids"
    )


def _count_missing_shingles(start: Column, window: int, width: int) -> Column:
    """Count the window's shingles missing from the span at `start`, using a bitmask."""

    def build_mismatch_mask(word_index: int) -> Column:
        bits = reduce(
            operator.or_, (1 << offset for offset in range(word_index + 1)[-width:])
        )
        is_mismatch = F.get("words", start + word_index) != F.get("window", word_index)
        return F.when(is_mismatch, F.lit(bits).cast("long")).otherwise(0)

    mismatch_mask = reduce(
        lambda a, b: a.bitwiseOR(b), map(build_mismatch_mask, range(window))
    )
    return F.bit_count(mismatch_mask.bitwiseAND(F.expr("shiftleft(1L, shingles) - 1")))


def _merge_document_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into intervals and collect the matched item ids."""
    by_position = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.col("start") > F.coalesce("reached", F.lit(-1))
    merged = (
        matches.withColumn("reached", prev_max_end)
        .groupBy(*_DOCUMENT_KEY, "n_words")
        .agg(
            F.sort_array(F.collect_list(F.when(is_new_interval, F.col("start")))).alias(
                "start"
            ),
            F.array_append(
                F.collect_list(F.when(is_new_interval, F.col("reached"))), F.max("end")
            ).alias("end"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("end", F.sort_array(F.array_compact("end")))
        .withColumn("hits", F.arrays_zip("start", "end"))
    )
    n_hit = F.aggregate(
        "hits", F.lit(0).cast("long"), lambda acc, hit: acc + hit.end - hit.start
    )
    return merged.select(
        *_DOCUMENT_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        "hits",
        "item_ids",
        (F.size("hits") > 0).alias("contaminated"),
    )
