"""Distributed ranks and running totals over series that are too large for one task.

A plain window function processes a whole series in one task. Here each series is split into
consecutive blocks. Running totals are computed within each block and then offset by the totals of
the preceding blocks, which take only one row per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName
from cratemart.functions.numbers import zero_if_null
from cratemart.sources.scratch import materialize

BLOCK_COL = "_block"
_DEFAULT_SERIES_COL = "_series"

# Changing this changes the row order of `Blocks.by_hash`, and any result that depends on it.
_HASH_BLOCKS = 4096


@dataclass(frozen=True)
class Blocks:
    """Rows that form one series per `by` group, ordered by `BLOCK_COL` and then `order`.

    `rows` is read twice, so its block assignment must be deterministic.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[ColumnOrName]

    @classmethod
    def by_range(
        cls, df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "Blocks":
        """Range-partition into blocks of similar size, so a large series spans several blocks."""
        partitioned = df.repartitionByRange(*by, *order_by).withColumn(
            BLOCK_COL, F.spark_partition_id()
        )
        # Range boundaries come from a sample. Materialize to keep them stable across reads.
        return cls(materialize(partitioned), by, order_by)

    @classmethod
    def by_hash(cls, df: DataFrame, by: Sequence[str], key: str) -> "Blocks":
        """Assign blocks by hashing the unique `key`, giving an arbitrary but stable order."""
        return cls(
            df.withColumn(BLOCK_COL, F.pmod(F.xxhash64(key), F.lit(_HASH_BLOCKS))),
            by,
            [key],
        )

    def attach(self, df: DataFrame, per_block: DataFrame) -> DataFrame:
        """Add the columns of `per_block` to each row with a null-safe join on series and block."""
        join_keys = [BLOCK_COL, *self.by]
        aliases = {name: f"_of_{name}" for name in join_keys}
        join_condition = [
            F.col(name).eqNullSafe(F.col(aliases[name])) for name in join_keys
        ]
        return df.join(per_block.withColumnsRenamed(aliases), join_condition).drop(
            *aliases.values()
        )

    def accumulate(self, *measures: str) -> DataFrame:
        """Add a 1-based `position`, `series_size`, and `running_<m>` and `total_<m>` per measure.

        Running totals include the current row. Tied rows share the lowest position, and their
        running totals are accumulated in a nondeterministic order.
        """
        preceding_window = Window.partitionBy(*self.by).orderBy(BLOCK_COL)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        series_window = preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_offsets = (
            self.rows.groupBy(BLOCK_COL, *self.by)
            .agg(
                F.count("*").alias("_size"),
                *(F.sum(name).alias(name) for name in measures),
            )
            .select(
                BLOCK_COL,
                *self.by,
                F.struct(
                    *(
                        zero_if_null(F.sum(n).over(preceding_window)).alias(n)
                        for n in ("_size", *measures)
                    )
                ).alias("_before"),
                F.sum("_size").over(series_window).alias("series_size"),
                *(
                    zero_if_null(F.sum(name).over(series_window)).alias(f"total_{name}")
                    for name in measures
                ),
            )
        )
        block_window = Window.partitionBy(BLOCK_COL, *self.by).orderBy(*self.order)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offset = F.col("_before")
        running_totals = {
            f"running_{m}": offset[m] + zero_if_null(F.sum(m).over(running_window))
            for m in measures
        }
        return (
            self.attach(self.rows, block_offsets)
            .withColumns(
                {
                    "position": offset["_size"] + F.rank().over(block_window),
                    **running_totals,
                }
            )
            .drop("_before")
        )


def rank_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within each `by` group, or globally, and add running totals of `running`.

    See `Blocks.accumulate` for the added columns.
    """
    if not by:
        df = df.withColumn(_DEFAULT_SERIES_COL, F.lit(0))
        by = [_DEFAULT_SERIES_COL]
    return (
        Blocks.by_range(df, by, order_by)
        .accumulate(*running)
        .drop(BLOCK_COL, _DEFAULT_SERIES_COL)
    )


def master_table_window(*order_by: ColumnOrName) -> WindowSpec:
    """Return a single-partition window, for master tables small enough to fit in one task."""
    return Window.partitionBy(F.lit(0)).orderBy(*order_by)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so each task sends only a few rows even for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)
