"""Data quality checks that log a warning or fail the job, and report the offending rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class DataError(ValueError):
    """Raised when data violates a table constraint."""


def warn_each(violations: DataFrame, message: str) -> None:
    """Log a warning per row; `message` may contain `{column}` placeholders."""
    for row in violations.toLocalIterator():
        log.warning("%s", message.format(**row.asDict()))


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `DataError` if there are any rows; `message` may contain `{column}` placeholders."""
    violation = violations.first()
    if violation is not None:
        raise DataError(message.format(**violation.asDict()))


def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return the non-null keys that appear in more than one row, with their `row_count`."""
    counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("row_count"))
    )
    return counts.where(F.col("row_count") > 1)


def require_unique(df: DataFrame, *key: str) -> None:
    """Raise `DataError` if a non-null key appears in more than one row."""
    key_template = ", ".join(f"{name} {{{name}!r}}" for name in key)
    require_empty(
        find_duplicate_keys(df, *key), key_template + " comes {row_count} times"
    )
