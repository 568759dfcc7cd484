"""Calendar demand factors estimated from sales, for comparison with the assumed factors."""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import is_payday, iso_weekday
from cratemart.operators.dedupe import Rows
from cratemart.plans.dimensions.calendar import with_holiday_flags
from cratemart.plans.sales.trends import compute_daily_net
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import get_list_entries
from cratemart.policy import CLOSING_DAY, OPENING_DAY
from cratemart.sources.literal import collect_bounded, create_literal_df
from cratemart.sources.raw import RawTables


def _calendar_terms(start: date) -> dict[str, Column]:
    """Return the regression terms for daily revenue. The baseline is a regular January Monday."""
    day = F.col("calendar_date")
    return {
        "intercept": F.lit(1),
        "trend": F.datediff(day, F.lit(start)) / 365,
        **{f"month_{month}": F.month(day) == month for month in range(2, 13)},
        **{
            f"weekday_{weekday}": iso_weekday(day) == weekday for weekday in range(2, 8)
        },
        "payday": is_payday(day),
        "holiday": F.col("is_holiday"),
        "before_holiday": F.col("before_holiday"),
        "after_holiday": F.col("after_holiday"),
    }


def fit_calendar_factors(
    sales: Rows,
    master_lists: DataFrame,
    start: date = OPENING_DAY,
    end: date = CLOSING_DAY,
) -> DataFrame:
    """Fit a multiplicative factor per calendar term by least squares on log daily revenue.

    A term's factor is null if it applies to no day with revenue. All factors are null if the
    remaining terms are collinear.
    """
    terms = _calendar_terms(start)
    daily_df = compute_daily_net(
        sales.where(F.col("sale_date").between(start, end))
    ).where(F.col("net") > 0)
    equations = _normal_equations(
        with_holiday_flags(daily_df, get_list_entries(master_lists, "holiday")), terms
    )
    active_terms = [equation.term for equation in equations]
    gram = [[equation[term] for term in active_terms] for equation in equations]
    solution, _, rank, _ = np.linalg.lstsq(
        np.reshape(gram, (len(active_terms), len(active_terms))),
        [eq.log_net for eq in equations],
    )
    factors = (
        dict(zip(active_terms, map(math.exp, solution)))
        if rank == len(active_terms)
        else {}
    )
    day_counts = {equation.term: equation.day_count for equation in equations}
    return create_literal_df(
        master_lists.sparkSession,
        [(term, day_counts.get(term, 0), factors.get(term)) for term in terms],
        "term string, day_count bigint, factor double",
    )


def _normal_equations(daily_df: DataFrame, terms: dict[str, Column]) -> list[Row]:
    """Collect each non-zero term's day count and its dot product with every term and `log_net`."""
    variables = {**terms, "log_net": F.log("net")}
    values = daily_df.select(
        *(col.cast("double").alias(name) for name, col in variables.items())
    )
    by_term = F.explode(F.map_from_arrays(F.lit([*terms]), F.array(*terms))).alias(
        "term", "value"
    )
    equations = (
        values.select("*", by_term)
        .where(F.col("value") != 0)
        .groupBy("term")
        .agg(
            F.count("*").alias("day_count"),
            *(F.sum(F.col("value") * F.col(name)).alias(name) for name in variables),
        )
    )
    return sorted(collect_bounded(equations, len(terms)))


def calendar_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month, weekday, payday and holiday factors from daily revenue."""
    raw = RawTables(spark, data_dir)
    return fit_calendar_factors(stage_valid_sales(raw.invoice_lines), raw.master_lists)
