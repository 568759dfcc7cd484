"""Helpers for unioning DataFrames into a single report."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, fill missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of each row after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )
