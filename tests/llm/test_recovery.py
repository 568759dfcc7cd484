"""Tests that operators with a shuffle return the same result after executor loss."""

import pytest

from cratemart.llm import queries
from tests.support import assert_same
from tests.test_recovery import losing_executors


@pytest.mark.parametrize(
    "name",
    ["exact_duplicate_report", "near_duplicate_report", "repeated_passage_report"],
)
def test_report_recovers_from_executor_loss(spark, datasets, name):
    report = queries.REPORTS[name]
    expected = report(spark, datasets["sf0.001"]).toArrow()
    with losing_executors(spark):
        assert_same(report(spark, datasets["sf0.001"]), expected)
