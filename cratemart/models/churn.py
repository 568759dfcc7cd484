"""Churn model: the probability that a customer makes no purchase in the next six months."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.operators.dedupe import Rows, with_copies
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize

log = logging.getLogger(__name__)

# Last date of the data available to the model in the backtest.
BACKTEST_CUTOFF = date(2025, 6, 30)

# A customer is active if they bought in the last CUSTOMER_MONTHS, and churns if they make no
# purchase in the next HORIZON_MONTHS.
CUSTOMER_MONTHS = 12
HORIZON_MONTHS = 6
TRAINING_PERIODS = 4

# Smoothing days added to an outlet's tenure, so one recent purchase doesn't inflate its daily rate.
_SETTLING_DAYS = 90
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class ChurnMetrics:
    """Evaluation metrics for a holdout period. `auc` is None unless both classes are present."""

    outlets: int
    churned_share: float | None
    mean_probability: float | None
    auc: float | None


def build_customer_snapshots(
    sales: Rows, cutoff: date, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Build customer snapshots at `cutoff`, a month end, and `training_periods` earlier dates.

    Snapshots are six months apart, and `periods_back` is 0 for the cutoff itself. Only the
    `churned` label uses data from after the snapshot date.
    """

    def month_end(month_offset: int) -> Column:
        return F.last_day(F.add_months(F.lit(cutoff), month_offset))

    periods = (
        F.struct(
            F.lit(periods_back).alias("periods_back"),
            month_end(-periods_back * HORIZON_MONTHS - CUSTOMER_MONTHS).alias(
                "customer_since"
            ),
            month_end(-periods_back * HORIZON_MONTHS).alias("day"),
            month_end((1 - periods_back) * HORIZON_MONTHS).alias("horizon"),
        )
        for periods_back in range(training_periods + 1)
    )
    sale_date, day, customer_since, age = map(
        F.col, ("sale_date", "day", "customer_since", "age")
    )
    return (
        with_copies(sales)
        .where(F.col("outlet_id").isNotNull())
        .select("outlet_id", "sale_date")
        .distinct()
        .select("*", F.inline(F.array(*periods)))
        .where(sale_date <= F.col("horizon"))
        .withColumn("age", F.when(sale_date <= day, F.datediff(day, sale_date)))
        .groupBy("outlet_id", "periods_back")
        .agg(
            F.min(age).alias("days_silent"),
            F.max(age).alias("days_known"),
            F.count(age).alias("purchases"),
            F.count_if(age.isNotNull() & (sale_date > customer_since)).alias("in_year"),
            F.count_if(age < 182).alias("in_half_year"),
            F.count_if(age < 91).alias("in_quarter"),
            F.bool_and(age.isNotNull()).alias("churned"),
        )
        .where(F.col("in_year") > 0)
    )


def _features() -> list[Column]:
    daily_rate = F.col("purchases") / (F.col("days_known") + _SETTLING_DAYS)
    missed_purchases = F.col("days_silent") * daily_rate
    count_cols = ("days_silent", "in_quarter", "in_half_year", "in_year")
    return [
        F.log1p(feature)
        for feature in (*count_cols, daily_rate * 182, missed_purchases)
    ]


def fit_churn(train_df: DataFrame) -> Column:
    """Fit a logistic regression on snapshots and return the churn probability as an expression."""
    row_count, churned_count = train_df.agg(F.count("*"), F.count_if("churned")).first()
    if churned_count in (0, row_count):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return F.lit((churned_count + 1) / (row_count + 2))
    features_df = train_df.select(
        array_to_vector(F.array(*_features())).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
        features_df
    )
    # Round to six decimals for determinism: the weights' last bits depend on task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(w * feature for w, feature in zip(weights, _features()))
    return 1 / (1 + F.exp(-log_odds))


def backtest_churn(
    sales: Rows,
    cutoff: date = BACKTEST_CUTOFF,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Train on earlier periods and return each customer's probability and label at `cutoff`."""
    snapshots = materialize(build_customer_snapshots(sales, cutoff, training_periods))
    probability = fit_churn(snapshots.where(F.col("periods_back") > 0))
    holdout_df = snapshots.where(F.col("periods_back") == 0)
    return holdout_df.select(
        "outlet_id", "churned", probability.alias("churn_probability")
    )


def evaluate_churn(predictions: DataFrame) -> ChurnMetrics:
    """Compute the AUC, the observed churn rate and the mean predicted probability."""
    labelled_df = predictions.withColumn("label", F.col("churned").cast("double"))
    outlet_count, churn_rate, mean_probability = labelled_df.agg(
        F.count("*"), F.avg("label"), F.avg("churn_probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
    auc = (
        evaluator.evaluate(labelled_df) if outlet_count and 0 < churn_rate < 1 else None
    )
    return ChurnMetrics(outlet_count, churn_rate, mean_probability, auc)


def churn_model(
    spark: SparkSession, data_dir: str, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Train the churn model and score customers on a six-month holdout period.

    Training labels come from the `training_periods` six-month periods before the holdout. Features
    always cover the customer's full history up to the snapshot date.
    """
    sales = stage_valid_sales(RawTables(spark, data_dir).invoice_lines)
    predictions = backtest_churn(sales, training_periods=training_periods)
    log.info("churn model on the held-out half year: %s", evaluate_churn(predictions))
    return predictions
