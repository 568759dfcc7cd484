"""Customer value metrics: running average ticket, ABC classification and ticket quantiles."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.numbers import cents_to_pesos, safe_divide, sum_columns
from cratemart.operators.dedupe import Rows
from cratemart.operators.ordering import rank_rows
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import sum_by_outlet, with_channel, with_outlet
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables

# Cumulative revenue share cutoffs for class A, and for classes A and B combined.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most the ticket count divided by this value.
QUANTILE_ACCURACY = 5000


def compute_running_average_ticket(sales: Rows) -> DataFrame:
    """Compute each outlet's average ticket up to and including each day with a purchase.

    A ticket is one outlet's purchases on one invoice, dated by its earliest line. Tickets are
    pre-aggregated by day, so the window gets one row per day even for the largest account.
    """
    running_window = Window.partitionBy("outlet_id").orderBy("ticket_date")
    return (
        sales.where(F.col("outlet_id").isNotNull())
        .select("outlet_id", "invoice_id", "sale_date", "net_cents")
        .groupBy("outlet_id", "invoice_id")
        .agg(F.min("sale_date").alias("ticket_date"), *sum_columns("net_cents"))
        .groupBy("outlet_id", "ticket_date")
        .agg(F.count("*").alias("day_tickets"), *sum_columns("net_cents"))
        .withColumn("tickets_to_date", F.sum("day_tickets").over(running_window))
        .withColumn(
            "net_to_date", cents_to_pesos(F.sum("net_cents").over(running_window))
        )
        .withColumn("average_ticket", safe_divide("net_to_date", "tickets_to_date"))
        .drop("net_cents")
    )


def classify_by_revenue(sales: Rows, year: int = CLOSING_DAY.year) -> DataFrame:
    """Rank outlets with positive revenue in `year`, highest first, and assign ABC classes.

    The outlet that crosses a class's cumulative share cutoff is included in that class.
    """
    revenue = (
        sales.where(F.col("outlet_id").isNotNull() & in_years("sale_date", year))
        .select("outlet_id", "net_cents")
        .groupBy("outlet_id")
        .agg(*sum_columns("net_cents"))
        .where(F.col("net_cents") > 0)
    )
    total_revenue = F.col("total_net_cents")
    preceding_revenue = F.col("running_net_cents") - F.col("net_cents")
    abc_class = (
        F.when(preceding_revenue < total_revenue * CLASS_A_SHARE, "A")
        .when(preceding_revenue < total_revenue * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return rank_rows(
        revenue, [F.desc("net_cents"), "outlet_id"], running=["net_cents"]
    ).select(
        "outlet_id",
        cents_to_pesos("net_cents").alias("net"),
        F.col("position").alias("outlet_rank"),
        safe_divide("net_cents", total_revenue).alias("net_share"),
        safe_divide("running_net_cents", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def estimate_ticket_quantiles(
    sales: Rows, outlets: DataFrame, master_lists: DataFrame
) -> DataFrame:
    """Compute the ticket count and approximate ticket value quantiles per channel and year."""
    year = F.year("sale_date").alias("sale_year")
    outlet_sales = sum_by_outlet(
        sales.select("invoice_id", "outlet_id", year, "net_cents"), "net_cents"
    )
    quantiles = F.percentile_approx(
        "net_cents", [*TICKET_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        with_channel(with_outlet(outlet_sales, outlets, "channel_id"), master_lists)
        .groupBy("invoice_id", "channel", "sale_year")
        .agg(*sum_columns("net_cents"))
        .groupBy("channel", "sale_year")
        .agg(
            F.count("*").alias("ticket_count"),
            *(
                cents_to_pesos(quantiles[index]).alias(name)
                for index, name in enumerate(TICKET_QUANTILES)
            ),
        )
    )


def outlet_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's running average invoice value for every day with a purchase."""
    return compute_running_average_ticket(
        stage_valid_sales(RawTables(spark, data_dir).invoice_lines)
    )


def outlet_abc_ranking(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Rank customers by revenue in `year` and classify them by cumulative share."""
    return classify_by_revenue(
        stage_valid_sales(RawTables(spark, data_dir).invoice_lines), year
    )


def ticket_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per channel and year."""
    raw = RawTables(spark, data_dir)
    return estimate_ticket_quantiles(
        stage_valid_sales(raw.invoice_lines), raw.outlets, raw.master_lists
    )
