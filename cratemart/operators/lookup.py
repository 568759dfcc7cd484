"""Lookup joins that enrich rows without dropping or duplicating them.

Nothing here forces a broadcast. Spark broadcasts the lookup table if its measured size is under
`spark.sql.autoBroadcastJoinThreshold` and shuffles both sides otherwise. Adaptive query execution
(AQE) then splits skewed partitions across several tasks. AQE can only split a join whose sides
come directly from a shuffle, so a large table that was aggregated by the join key should be passed
through `materialize` first, or else be joined with `salted_lookup`.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemart.operators.checks import require_unique
from cratemart.operators.dedupe import get_earliest_records
from cratemart.policy import SEED

# A key is hot if it accounts for `_HOT_KEY_FRACTION` of the rows in a `_SAMPLE_FRACTION` sample.
_HOT_KEY_FRACTION = 0.01
_SAMPLE_FRACTION = 0.001

# Each task of a salted lookup holds its rows in memory, both in hash tables and again for sorting.
ROWS_PER_TASK = 300_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left join `rows` to `table`, which must have one row per join key.

    A null or unmatched key yields nulls, which `defaults` can fill per column.
    """
    joined = rows.join(table, _join_key_names(on), "left")
    if not defaults:
        return joined
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return up to 100 frequent keys, estimated from a sample. May include false positives."""
    sample = rows.select(key).sample(_SAMPLE_FRACTION, SEED)
    return sample.freqItems([key], _HOT_KEY_FRACTION).first()[0]


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    hot_keys: Sequence[object],
    spread_by: str,
    drop_copies: bool = False,
    salt_as: str | None = None,
) -> DataFrame:
    """Run a `lookup` against a large table, salting hot and null keys by a hash of `spread_by`.

    This also handles skew that AQE misses: when `table` was just aggregated by the join key, or
    there are too few partitions to detect a skewed one. `hot_keys` does not affect the join result.
    Duplicate rows share a key and salt, so `drop_copies` deduplicates without an extra shuffle.

    The rows are counted first so that the partition count, not the partition size, grows with the
    input. `salt_as` keeps the salt column under that name. The salt is 0 for unsalted keys, and
    grouping by key and salt needs no shuffle.
    """
    num_partitions = estimate_partition_count(rows)
    salt_col = salt_as or "_salt"
    num_salts = 4 * (
        num_partitions
        or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    needs_salt = F.col(on).isin(*hot_keys) | F.col(on).isNull()
    row_salt = F.when(needs_salt, F.pmod(F.hash(spread_by), num_salts) + 1).otherwise(0)
    all_salts = F.when(needs_salt, F.sequence(F.lit(1), F.lit(num_salts))).otherwise(
        F.array(F.lit(0))
    )
    salted, replicated = rows.withColumn(salt_col, row_salt), table.withColumn(
        salt_col, F.explode(all_salts)
    )
    if num_partitions:
        salted, replicated = (
            df.repartition(num_partitions, on, salt_col) for df in (salted, replicated)
        )
    elif drop_copies:
        salted = salted.repartition(on, salt_col)
    if drop_copies:
        salted = salted.distinct()
    # Use a sort-merge join: both sides grow with the data, and size estimates from compressed
    # files would be too low.
    return lookup(salted, replicated.hint("merge"), [on, salt_col]).drop("_salt")


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count, rounded up to a multiple of the cores, or None if one is enough.

    AQE can't be relied on for this: it never exceeds the session's shuffle partition count, and it
    sizes partitions by compressed bytes, which are a small fraction of the in-memory size.
    """
    min_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        math.ceil(min_partitions / num_cores) * num_cores
        if min_partitions > 1
        else None
    )


def enrich(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    on_duplicate: Literal["first", "fan_out", "error"],
    first_by: str | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a `lookup` against a table that may have duplicate keys, handled per `on_duplicate`.

    'first' uses the record with the lowest `first_by`, 'fan_out' returns one row per match,
    and 'error' raises if the keys are not unique.
    """
    if on_duplicate == "first":
        if first_by is None:
            raise ValueError("on_duplicate='first' needs first_by")
        table = get_earliest_records(table, _join_key_names(on), first_by)
    elif on_duplicate == "error":
        require_unique(table, *_join_key_names(on))
    elif on_duplicate != "fan_out":
        raise ValueError(f"unknown on_duplicate: {on_duplicate!r}")
    return lookup(rows, table, on, defaults)


def misses(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or not in `table`, which must have one row per key."""
    # Avoid an anti join: Spark would push it below an aggregation of `rows` and shuffle the
    # unaggregated data.
    keys = table.select(*_join_key_names(on), F.lit(True).alias("_found"))
    return lookup(rows, keys, on).where(F.col("_found").isNull()).drop("_found")


def _join_key_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
