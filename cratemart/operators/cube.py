"""Exact distinct counts for every grouping set of a cube."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_count_distinct(
    df: DataFrame, dimensions: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Compute `count_distinct(id_col)` over `df.cube(*dimensions)` with far less shuffling.

    Spark's native plan shuffles every id once for each of the 2^n grouping sets. Here each id is
    shuffled once to collect the set of cells it occurs in, which is bounded by the cube's size.
    Dimensions are then projected out of the sets one at a time. Ids with the same remaining cells
    are aggregated, so each step shuffles only the distinct sets and their counts, and these get
    fewer each time. For best performance, put the dimension that varies most within an id first.

    Dimension values must not be null, because null represents "all" in the result.
    """
    cells_per_id = df.groupBy(id_col).agg(
        F.collect_set(F.struct(*dimensions)).alias("_cells")
    )
    counts = cells_per_id.select(
        "_cells", F.col(id_col).isNotNull().cast("bigint").alias(output_col)
    )
    for i, dimension in enumerate(dimensions, start=1):
        group_cols = [*dimensions[:i]]
        remaining_dims = dimensions[i:]
        if remaining_dims:
            counts = counts.withColumn(
                "_rest", _project_cells(F.col("_cells"), remaining_dims)
            )
            group_cols.append(
                _remaining_cells(dimension, remaining_dims).alias("_cells")
            )
        grouping_values = F.array_append(
            F.array_distinct(F.col("_cells")[dimension]), None
        )
        counts = counts.withColumn(dimension, F.explode(grouping_values))
        counts = counts.groupBy(*group_cols).agg(F.sum(output_col).alias(output_col))
    return counts


def _remaining_cells(dimension: str, remaining_dims: Sequence[str]) -> Column:
    value = F.col(dimension)
    matching = F.filter("_cells", lambda cell: cell[dimension] == value)
    # If the cells differ only in this dimension, the projection is the same for all of its values.
    skip_filter = value.isNull() | (F.size("_rest") == 1)
    return F.when(skip_filter, F.col("_rest")).otherwise(
        _project_cells(matching, remaining_dims)
    )


def _project_cells(cells: Column, dimensions: Sequence[str]) -> Column:
    """Project the cells onto `dimensions`, then deduplicate and sort them."""
    return F.sort_array(
        F.array_distinct(F.arrays_zip(*(cells[d].alias(d) for d in dimensions)))
    )
