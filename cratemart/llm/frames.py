"""DataFrame and column helpers shared by the corpus operators."""

import posixpath
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.operators.idsets import build_id_bitmap, semi_join_ids, anti_join_ids

# Number of salt buckets per key, which spreads a skewed key across up to this many tasks.
NUM_SALTS = 1024

# Caps the bitmap at about a million 64-bit words.
_BITMAP_FILTER_BITS = 1 << 26


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and a sanitized, non-null `text`."""
    return docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in [0, `n_buckets`). Deterministic, so safe under task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def totals_per_salt(
    salted: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by `keys` and replicate each group's result for every `salt` in the group."""
    groups = salted.groupBy(*keys).agg(*agg_exprs, F.collect_set("salt").alias("salt"))
    return groups.withColumn("salt", F.explode("salt"))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Rows are partially aggregated map-side, and the results are joined back using a salt derived
    from `salt_by`.
    """
    salted = df.withColumn("salt", hash_bucket(NUM_SALTS, salt_by))
    return salted.join(totals_per_salt(salted, keys, *agg_exprs), [*keys, "salt"]).drop(
        "salt"
    )


def split_by_bitmap_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible key matches and definite non-matches.

    The single column of `keys_df` is hashed into a fixed-size bitmap, which is broadcast. The
    false positive rate grows with the number of keys, so confirm matches with an exact join.
    """
    slots = keys_df.select(
        hash_bucket(_BITMAP_FILTER_BITS, *keys_df.columns).alias("slot")
    )
    bitmap = F.broadcast(build_id_bitmap(slots, [], "slot"))
    slot = hash_bucket(_BITMAP_FILTER_BITS, key)
    return semi_join_ids(df, slot, bitmap), anti_join_ids(df, slot, bitmap)


def prefiltered_anti_join(
    df: DataFrame, key: Column, excluded_df: DataFrame, condition: Column
) -> DataFrame:
    """Anti join on `condition`, shuffling only rows whose key may match an excluded `doc_id`."""
    candidates, unmatched = split_by_bitmap_filter(
        df, key, excluded_df.select("doc_id")
    )
    return unmatched.union(candidates.join(excluded_df, condition, "left_anti"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if used in a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an integer array with an O(n log n) Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(steps, array, add_shifted)

    return evaluate_once(values, scan)


def sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` training rows by taking the lowest key hashes."""
    hash_fraction = F.xxhash64(key) / 2.0**64 + 0.5
    candidates = df.where(hash_fraction <= (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(hash_fraction).limit(max_rows)


def fetch_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a sample's distinct rows in hash order, up to `max_bytes` of untruncated `text`."""
    text_bytes = F.octet_length("text")
    row_hash = F.xxhash64(*sample.columns)
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy(F.lit(0)).orderBy(row_hash)
    )
    candidates = (
        sample.where(text_bytes <= max_bytes)
        .distinct()
        .withColumn("bytes_so_far", cumulative_bytes)
    )
    return (
        candidates.where(F.col("bytes_so_far") <= max_bytes)
        .drop("bytes_so_far")
        .toArrow()
    )
