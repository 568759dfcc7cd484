"""Distributed evaluation of the linear recurrence x = keep * x + add over series of any length.

Each step is an affine transform, and composing two gives another. Each block can therefore compose
its steps without knowing its initial value, which is then derived from one row per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratemart.operators.ordering import BLOCK_COL, Blocks
from cratemart.sources.scratch import materialize


def linear_recurrence(
    blocks: Blocks, keep: Column, add: Column, name: str
) -> DataFrame:
    """Add the value of x after each row, as the column `name`. Every series starts at 0."""
    composed = materialize(_compose_within_blocks(blocks, keep, add))
    block_transform = F.max_by(F.struct("_keep", "_add"), "_step").alias("_whole")
    preceding_window = Window.partitionBy(*blocks.by).orderBy(BLOCK_COL)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_value = F.aggregate(
        "_earlier", F.lit(0.0), lambda x, step: step["_keep"] * x + step["_add"]
    )
    initial_values = (
        composed.groupBy(BLOCK_COL, *blocks.by)
        .agg(block_transform)
        .withColumn("_earlier", F.collect_list("_whole").over(preceding_window))
        .select(BLOCK_COL, *blocks.by, initial_value.alias("_start"))
    )
    value = F.col("_keep") * F.col("_start") + F.col("_add")
    return blocks.attach(composed, initial_values).select(
        *blocks.rows.columns, value.alias(name)
    )


def _compose_within_blocks(blocks: Blocks, keep: Column, add: Column) -> DataFrame:
    """Add the cumulative transform (`_keep`, `_add`) from the start of the block to each row."""

    # A nested function is serialized by value, so the executors don't need this package installed.
    def prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_scale, last_offset = 1.0, 0.0
        for batch in batches:
            # Prepend the previous batch's last row, in case its block continues in this batch.
            scales = np.append(last_scale, batch["_keep"].to_numpy())
            offsets = np.append(last_offset, batch["_add"].to_numpy())
            index_in_block = np.append(0, batch["_step"].to_numpy() - 1)
            stride = 1
            while stride < len(scales) and stride <= index_in_block.max():
                in_same_block = index_in_block[stride:] >= stride
                offsets[stride:] += np.where(
                    in_same_block, scales[stride:] * offsets[:-stride], 0.0
                )
                scales[stride:] *= np.where(in_same_block, scales[:-stride], 1.0)
                stride *= 2
            last_scale, last_offset = scales[-1], offsets[-1]
            columns = [*batch.columns[:-2], pa.array(scales[1:]), pa.array(offsets[1:])]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    block_window = Window.partitionBy(BLOCK_COL, *blocks.by).orderBy(*blocks.order)
    steps = blocks.rows.select(
        "*",
        F.row_number().over(block_window).alias("_step"),
        keep.cast("double").alias("_keep"),
        add.cast("double").alias("_add"),
    )
    sorted_steps = steps.sortWithinPartitions(BLOCK_COL, *blocks.by, *blocks.order)
    return sorted_steps.mapInArrow(prefix_scan, steps.schema)
