"""Tests that every job with a SQL specification returns the same result as that SQL."""

import inspect
import re
from datetime import date

import pytest

from cratemart.catalog import JOBS
from cratemart.sqlspec import has_sql, get_sql
from tests.support import assert_same, query_arrow

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.mark.parametrize("dataset", ["sf0.01", "no_masters", "no_feeds"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, datasets, name, dataset):
    input_dir = datasets[dataset]
    assert_same(JOBS[name](spark, input_dir), query_arrow(input_dir, get_sql(name)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_messy_data_across_partitions(spark, datasets, name):
    input_dir = datasets["messy"]
    assert_same(JOBS[name](spark, input_dir), query_arrow(input_dir, get_sql(name)))


def _get_prior_year_params(job):
    """Return the job's default date and year parameters, shifted back one year."""
    defaults = {
        name: p.default for name, p in inspect.signature(job).parameters.items()
    }
    date_params = {name: day for name, day in defaults.items() if isinstance(day, date)}
    year_params = {
        name: year - 1 for name, year in defaults.items() if name.endswith("year")
    }
    return year_params | {
        name: day.replace(year=day.year - 1) for name, day in date_params.items()
    }


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if _get_prior_year_params(JOBS[name])]
)
def test_job_matches_sql_for_prior_year(spark, datasets, name):
    job, input_dir = JOBS[name], datasets["messy"]
    sql = re.sub(
        r"(?<!\d)202\d(?!\d)", lambda match: str(int(match[0]) - 1), get_sql(name)
    )
    assert_same(
        job(spark, input_dir, **_get_prior_year_params(job)),
        query_arrow(input_dir, sql),
    )
