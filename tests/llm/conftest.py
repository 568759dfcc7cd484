"""Fixtures for small DataFrames of synthetic documents."""

import pytest

from cratemart.sources.literal import create_literal_df


@pytest.fixture
def documents(spark):
    """Return a function that builds a DataFrame from (doc_id, text) rows."""
    return lambda rows: create_literal_df(
        spark, rows, "doc_id bigint, text string"
    ).coalesce(3)
