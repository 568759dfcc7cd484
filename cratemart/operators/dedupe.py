"""Deduplicate redelivered rows and select the latest or earliest version of a record."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName
from cratemart.sources.schemas import UNIQUE_METADATA


@dataclass(frozen=True)
class Feed:
    """A table in which rows with the same `key` are exact duplicates, and a `view` over it.

    Duplicates match in every column, so deduplication can be deferred until after filtering and
    projection. The result is the same, and only the rows and columns a job uses are processed.
    """

    table: DataFrame
    key: str
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def rows(self) -> DataFrame:
        """The rows of the view before deduplication."""
        return self.view(self.table)

    def where(self, condition: Column) -> "Feed":
        """Return a feed filtered by `condition`."""
        return replace(self, view=lambda df: self.view(df).where(condition))

    def derive(self, **columns: Column) -> "Feed":
        """Return a feed with the given columns added or replaced."""
        return replace(self, view=lambda df: self.view(df).withColumns(columns))

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Select the given columns (all by default), deduplicated by key.

        Duplicates are dropped map-side before the shuffle, so heavily duplicated rows don't cause
        skew. Deduplication is skipped if the key is tagged with `UNIQUE_METADATA`, as it is in
        staged tables.
        """
        columns = columns or self.rows.columns
        if self.table.schema[self.key].metadata == UNIQUE_METADATA:
            return self.rows.select(*columns)
        includes_key = any(
            isinstance(column, str) and column == self.key for column in columns
        )
        helper_cols = [] if includes_key else [self.key]
        return self.rows.select(*helper_cols, *columns).distinct().drop(*helper_cols)


# Input type for builders that only call `where` and then `select`: either a raw feed, or a stored
# table that is already deduplicated and so avoids that shuffle.
Rows = Feed | DataFrame


def with_copies(rows: Rows) -> DataFrame:
    """Return the rows without deduplicating, which is safe for min, max and distinct counts."""
    return rows.rows if isinstance(rows, Feed) else rows


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the full row with the highest `version_col` for each key, preserving nulls."""
    return _deduplicate_by_key(df, key, version_col, F.max_by)


def get_earliest_records(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the full row with the lowest `version_col` for each key, preserving nulls."""
    return _deduplicate_by_key(df, key, version_col, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    version_col: str,
    agg_fn: Callable[[Column, str], Column],
) -> DataFrame:
    # Unlike a window function, an aggregate reduces hot keys map-side before the shuffle.
    payload = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_fn(payload, version_col).alias("_row"))
        .select(*key, "_row.*")
    )
