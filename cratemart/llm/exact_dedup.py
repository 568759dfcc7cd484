"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group.

Only hashes are counted across the corpus. Texts that share a hash are compared in two stages,
first within each salt bucket and then across the buckets' representatives. This limits skew: even
a text with a billion copies contributes at most one row per salt to any task's group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratemart.llm.frames import (
    NUM_SALTS,
    select_id_and_text,
    hash_bucket,
    split_by_bitmap_filter,
    sanitize_text,
    totals_per_salt,
)
from cratemart.sources.scratch import materialize

TextFunction = Callable[[Column], Column]


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def md5_bytes(text: Column) -> Column:
    """Return the text's 128-bit MD5 hash as binary."""
    return F.coalesce(F.unhex(F.md5(text)), F.lit(b""))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = collapse_whitespace,
    content_hash: TextFunction = md5_bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose texts are byte-identical after applying `normalise`.

    Returns one row per input row: `doc_id`, the normalised `text`, `keep_id` (the group's smallest
    id), `group_size` and `kept`. Exactly one row per group is kept, even if that row is
    duplicated. Null ids sort last. Null and empty texts form one group.
    """
    normalised = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", normalise(F.col("text"))
    )
    marked = _mark_duplicates(
        normalised, lambda text: text, content_hash, "doc_id", "text"
    )
    return marked.select("row.*", "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = collapse_whitespace,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with their original text."""
    return (
        _mark_duplicates(docs, normalise, md5_bytes, id_col, text_col)
        .where("kept")
        .select("row.*")
    )


def _mark_duplicates(
    docs: DataFrame,
    normalise: TextFunction,
    content_hash: TextFunction,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each input row as a `row` struct, with `keep_id`, `group_size` and `kept`."""
    # Both join keys are non-nullable, which lets Spark reuse one shuffle for both joins below.
    join_keys = (
        content_hash(normalise(sanitize_text(text_col))).alias("hash"),
        F.coalesce(hash_bucket(NUM_SALTS, id_col), F.lit(0)).alias("salt"),
    )
    hashed = materialize(docs.select(F.col(id_col).alias("doc_id"), *join_keys))
    counts = totals_per_salt(hashed, ["hash"], F.count("*").alias("rows"))
    duplicate_keys = materialize(
        hashed.join(counts.where("rows > 1"), ["hash", "salt"], "left_semi")
    )
    prefiltered, unmatched = split_by_bitmap_filter(
        docs, F.col(id_col), duplicate_keys.select("doc_id")
    )
    prefiltered = prefiltered.select(F.struct("*").alias("row"), *join_keys)
    duplicate_keys = duplicate_keys.select("hash", "salt").distinct()

    doc_id = F.col("row")[id_col]
    false_positives = prefiltered.join(
        duplicate_keys, ["hash", "salt"], "left_anti"
    ).select("row")
    unique_docs = false_positives.union(unmatched.select(F.struct("*"))).select(
        "row",
        doc_id.alias("keep_id"),
        F.lit(1).alias("group_size"),
        F.lit(True).alias("kept"),
    )
    candidates = prefiltered.join(
        duplicate_keys, ["hash", "salt"], "left_semi"
    ).withColumns(
        {
            "doc_id": doc_id,
            "content": normalise(sanitize_text(F.col("row")[text_col])).cast("binary"),
        }
    )
    return (
        _resolve_hash_collisions(candidates)
        .select(unique_docs.columns)
        .unionByName(unique_docs)
    )


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Split each hash group by `content` and choose one row to keep per distinct value."""
    salt_window = Window.partitionBy("hash", "salt").orderBy("content")
    variant_window = Window.partitionBy("hash", "salt", "variant")
    ranked = candidates.withColumn(
        "variant", F.dense_rank().over(salt_window)
    ).withColumns(
        {
            "leads": F.row_number().over(
                variant_window.orderBy(F.asc_nulls_last("doc_id"))
            )
            == 1,
            "copies": F.count("*").over(variant_window),
        }
    )
    content_groups = ranked.where("leads").groupBy("hash", "content")
    group_stats = content_groups.agg(
        F.min("doc_id").alias("keep_id"),
        F.sum("copies").alias("group_size"),
        F.inline(F.collect_list(F.struct("salt", "variant"))),
    ).drop("content")
    is_kept = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return ranked.join(group_stats, ["hash", "salt", "variant"]).withColumn(
        "kept", is_kept
    )
