"""Deterministic assignment of rows to options and allocation of amounts to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratemart.functions.draws import sample_position
from cratemart.functions.numbers import integer_divide
from cratemart.operators.lookup import lookup
from cratemart.operators.ordering import BLOCK_COL, Blocks
from cratemart.sources.scratch import materialize

# [0, 1) is bucketed to turn the range join between draws and intervals into an equi-join.
_NUM_BUCKETS = 64


def choose_by_weight(
    df: DataFrame, options: DataFrame, on: str, draw: Column, weight_col: str = "weight"
) -> DataFrame:
    """Assign each row an option with the same join key `on`, sampled in proportion to its weight.

    Each group's options, expected to be few, split [0, 1) into intervals. A row gets the remaining
    columns of the option whose interval contains its `draw`. These are null if its group has no
    option with a positive weight.
    """
    option_cols = [name for name in options.columns if name not in (on, weight_col)]
    window = Window.partitionBy(on).orderBy(*option_cols, weight_col)
    cumulative = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Both bounds use the same cumulative sums, so intervals are contiguous and the last ends at 1.
    total_weight = F.max("_reach").over(Window.partitionBy(on))
    prev_cumulative = F.lag("_reach", 1, 0).over(
        Window.partitionBy(on).orderBy("_reach")
    )
    intervals = (
        options.where(F.col(weight_col) > 0)
        .withColumn("_reach", cumulative)
        .select(
            F.col(on).alias("_group"),
            (prev_cumulative / total_weight).alias("_from"),
            (F.col("_reach") / total_weight).alias("_to"),
            *option_cols,
        )
        .withColumn(
            "_slice",
            F.explode(
                F.sequence(_bucket_index(F.col("_from")), _bucket_index(F.col("_to")))
            ),
        )
    )
    join_condition = [
        F.col(on) == F.col("_group"),
        _bucket_index(draw) == F.col("_slice"),
        draw >= F.col("_from"),
        draw < F.col("_to"),
    ]
    return df.join(intervals, join_condition, "left").drop(
        "_group", "_slice", "_from", "_to"
    )


def _bucket_index(fraction: Column) -> Column:
    return F.floor(fraction * _NUM_BUCKETS).cast("int")


def assign_uniformly(
    df: DataFrame, candidates: DataFrame, on: str, id_col: str, draw: Column
) -> DataFrame:
    """Assign each row a uniformly sampled candidate with the same join key `on`.

    Candidates are indexed within their group and the row's `draw` selects an index. This avoids a
    many-to-many join, so both sides can be large. A row without candidates gets nulls.
    """
    indexed_df = Blocks.by_hash(candidates.dropna(subset=on), [on], id_col).accumulate()
    group_sizes = candidates.groupBy(on).agg(F.count("*").alias("_choices"))
    draws_df = lookup(df, group_sizes, on).withColumn(
        "_pick", sample_position(draw, "_choices")
    )
    options = indexed_df.drop(BLOCK_COL, "series_size").withColumnRenamed(
        "position", "_pick"
    )
    return lookup(draws_df, options, [on, "_pick"]).drop("_choices", "_pick")


def apportion(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    weight_col: str,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Allocate each group's integer `amount`, such as cents, pro rata by positive integer weights.

    Uses cumulative rounding: rows are ordered deterministically by their unique `key`, and each
    gets its cumulative allocation minus the previous row's. Every allocation is less than one unit
    from its exact share, and a group's allocations sum to its amount.
    """
    cumulative_df = Blocks.by_hash(materialize(df), by, key).accumulate(weight_col)

    def prorate(weight: Column) -> Column:
        # Cast to decimal, because multiplying two large integers can overflow.
        return integer_divide(
            amount.cast("decimal(18,0)") * weight, F.col(f"total_{weight_col}")
        )

    running_weight = F.col(f"running_{weight_col}")
    allocation = prorate(running_weight) - prorate(running_weight - F.col(weight_col))
    return cumulative_df.select(*df.columns, allocation.alias(output_col))
