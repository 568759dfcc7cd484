"""Yearly target attainment and the probability of reaching next year's revenue goals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.numbers import money, money_total, cents_to_pesos, safe_divide
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.operators.idsets import count_distinct_ids
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.policy import CLOSING_DAY, FLAT_NET_RATE
from cratemart.sources.literal import create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_TARGET = MartTable(
    "dim_target",
    "sale_year int, gross_target bigint, line_target bigint, outlet_target bigint",
)

# Each year's targets for gross revenue in pesos, invoice lines and buying outlets.
YEARLY_TARGETS = (
    (2021, 4_638_420_000, 7_027_200, 61_500),
    (2022, 5_598_080_000, 7_488_000, 63_000),
    (2023, 6_692_772_000, 7_488_000, 65_000),
    (2024, 6_966_500_000, 7_978_800, 67_800),
    (2025, 7_748_490_000, 8_674_000, 71_000),
)
PLANNED_LINES_PER_INVOICE = 3

# Multiplier applied to a depot's base-year revenue to set its goal.
GOAL_GROWTH = Decimal("1.07")

# Number of historical year-over-year changes used as scenarios for each month.
YOY_SAMPLES_PER_MONTH = 3


def build_targets(spark: SparkSession) -> DataFrame:
    """Build the yearly target dimension."""
    return create_literal_df(spark, YEARLY_TARGETS, DIM_TARGET.columns)


def compare_with_targets(sales: Rows, targets: DataFrame) -> DataFrame:
    """Compare revenue, lines, invoices and buying outlets with the targets for each target year."""
    year = F.year("sale_date").alias("sale_year")
    revenue = (
        sales.select(year, "net_cents")
        .groupBy("sale_year")
        .agg(
            cents_to_pesos(F.sum("net_cents")).alias("net"),
            F.count("*").alias("line_count"),
        )
    )
    yearly = lookup(targets, revenue, "sale_year", {"net": 0, "line_count": 0})
    for key, name in (("invoice_id", "invoice_count"), ("outlet_id", "buying_outlets")):
        counts = count_distinct_ids(
            with_copies(sales).select(year, key), ["sale_year"], key, name
        )
        yearly = lookup(yearly, counts, "sale_year", {name: 0})

    net_target = money(F.col("gross_target") * FLAT_NET_RATE)
    invoice_target = F.col("line_target") / PLANNED_LINES_PER_INVOICE
    shortfall = F.greatest(F.col("outlet_target") - F.col("buying_outlets"), F.lit(0))
    return yearly.select(
        "sale_year",
        "net",
        "line_count",
        "invoice_count",
        "buying_outlets",
        net_target.alias("net_target"),
        safe_divide("net", net_target).alias("net_attainment"),
        safe_divide("line_count", "line_target").alias("line_attainment"),
        safe_divide("invoice_count", invoice_target).alias("invoice_attainment"),
        shortfall.alias("outlet_shortfall"),
    )


def estimate_goal_probability(
    sales: Rows, base_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Compute the goal, expected revenue and success probability per depot with base-year sales.

    Each month of the next year independently repeats one of its recent year-over-year changes,
    with revenue floored at zero. The probability is computed exactly by meet-in-the-middle rather
    than simulation: each second-half outcome sets a threshold that the first half must reach.
    Sorting thresholds and first-half outcomes together lets a running count give the number of
    outcomes that meet each threshold.
    """
    months = F.col("months")
    outcome_sum = F.aggregate(F.flatten(months), F.lit(0.0), lambda acc, net: acc + net)
    first_half_totals = F.transform(
        _enumerate_totals(F.slice(months, 1, 6)),
        lambda net: _amount_struct(net, is_need=False),
    )
    thresholds = F.transform(
        _enumerate_totals(F.slice(months, 7, 6)),
        lambda net: _amount_struct(F.col("goal") - net, is_need=True),
    )
    # Sort by descending amount. On ties, outcomes precede thresholds so that exact matches count.
    window = Window.partitionBy("depot_id").orderBy(F.desc("amount"), "is_need")
    is_threshold = F.col("is_need")
    success_count = F.sum(F.when(is_threshold, F.col("enough")))
    return (
        _build_monthly_scenarios(sales, base_year)
        .withColumn("expected_net", outcome_sum / YOY_SAMPLES_PER_MONTH)
        .select(
            "depot_id",
            "goal",
            "expected_net",
            F.inline(F.concat(first_half_totals, thresholds)),
        )
        .withColumn("enough", F.count_if(~is_threshold).over(window))
        .groupBy("depot_id", F.col("goal").cast("double").alias("goal"), "expected_net")
        .agg(
            (
                success_count / (F.count_if(is_threshold) * F.count_if(~is_threshold))
            ).alias("probability")
        )
    )


def _build_monthly_scenarios(sales: Rows, base_year: int) -> DataFrame:
    """Return each depot's `goal` and, in `months`, revenue scenarios for each month with sales."""
    years = range(base_year - YOY_SAMPLES_PER_MONTH, base_year + 1)
    net_by_year = {
        year: money_total("net", where=F.col("year") == year) for year in years
    }
    outcomes = (
        money(
            F.greatest(
                net_by_year[base_year] + net_by_year[year] - net_by_year[year - 1],
                F.lit(0),
            )
        )
        for year in years[1:]
    )
    period_cols = (
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
    )
    return (
        sales.where(
            in_years("sale_date", years[0], base_year) & F.col("depot_id").isNotNull()
        )
        .select("depot_id", *period_cols, "net_cents")
        .groupBy("depot_id", "year", "month")
        .agg(cents_to_pesos(F.sum("net_cents")).alias("net"))
        .groupBy("depot_id", "month")
        .agg(
            F.array(*outcomes).alias("outcomes"),
            net_by_year[base_year].alias("base_net"),
            F.max("year").alias("last_year"),
        )
        .groupBy("depot_id")
        .agg(
            F.sort_array(F.collect_list("outcomes")).alias("months"),
            (money_total("base_net") * GOAL_GROWTH).alias("goal"),
            F.max("last_year").alias("last_year"),
        )
        .where(F.col("last_year") == base_year)
    )


def _enumerate_totals(months: Column) -> Column:
    """Return the sum of each combination in the Cartesian product of the monthly outcomes."""

    def expand_totals(totals: Column, outcomes: Column) -> Column:
        def add_outcomes(subtotal: Column) -> Column:
            return F.transform(outcomes, lambda outcome: money(subtotal + outcome))

        return F.flatten(F.transform(totals, add_outcomes))

    return F.aggregate(months, F.array(money(F.lit(0))), expand_totals)


def _amount_struct(amount: Column, is_need: bool) -> Column:
    return F.struct(
        amount.cast("decimal(24,4)").alias("amount"), F.lit(is_need).alias("is_need")
    )


def yearly_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's revenue, lines, invoices and buying customers with the targets."""
    sales = stage_valid_sales(RawTables(spark, data_dir).invoice_lines)
    return compare_with_targets(sales, build_targets(spark))


def goal_probability(
    spark: SparkSession, data_dir: str, base_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Estimate each depot's probability of reaching next year's revenue goal."""
    return estimate_goal_probability(
        stage_valid_sales(RawTables(spark, data_dir).invoice_lines), base_year
    )
