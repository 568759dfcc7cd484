"""Exact set operations on integer ids, using bitmaps to avoid shuffling individual ids.

Ids are assigned sequentially and arrive roughly in order. Each task therefore packs every 64
consecutive ids into one 64-bit word, and only the words are shuffled. Sparse ids give the same
results at the cost of a regular aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName, as_column


def build_id_bitmap(df: DataFrame, by: Sequence[ColumnOrName], key: str) -> DataFrame:
    """Build a bitmap of the non-null keys per `by` group, as rows of `word` index and `bits`."""
    grouped = df.dropna(subset=key).groupBy(*by, _word_index(key).alias("word"))
    return grouped.agg(F.bit_or(_bit_mask(key)).alias("bits"))


def id_union(stacked: DataFrame) -> DataFrame:
    """Merge the unioned rows of several id bitmaps into a single bitmap."""
    return stacked.groupBy(*stacked.drop("bits").columns).agg(
        F.bit_or("bits").alias("bits")
    )


def anti_join_ids(df: DataFrame, key: ColumnOrName, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the id bitmap."""
    return df.join(bitmap, _bitmap_contains(bitmap, key), "left_anti")


def semi_join_ids(df: DataFrame, key: ColumnOrName, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose key is in the id bitmap."""
    return df.join(bitmap, _bitmap_contains(bitmap, key), "left_semi")


def count_distinct_ids(
    df: DataFrame, by: Sequence[str], key: str, output_col: str
) -> DataFrame:
    """Count distinct non-null keys exactly per `by` group, omitting groups that have none."""
    return (
        build_id_bitmap(df, by, key)
        .groupBy(*by)
        .agg(F.sum(F.bit_count("bits")).alias(output_col))
    )


def _bitmap_contains(bitmap: DataFrame, key: ColumnOrName) -> Column:
    return (_word_index(key) == bitmap["word"]) & (
        bitmap["bits"].bitwiseAND(_bit_mask(key)) != 0
    )


def _word_index(key: ColumnOrName) -> Column:
    return F.shiftright(key, 6)


def _bit_mask(key: ColumnOrName) -> Column:
    bit_offset = as_column(key).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
