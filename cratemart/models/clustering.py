"""Strategic customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import days_until
from cratemart.functions.numbers import cents_to_pesos
from cratemart.functions.text import recode
from cratemart.operators.dedupe import Rows
from cratemart.plans.dimensions.commercial import CLUSTERS
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.policy import CLOSING_DAY, SEED
from cratemart.sources.literal import collect_bounded
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize

RFM_FEATURES = ("net", "purchase_days", "days_silent")

_OUTLETS_PER_TASK = 100_000


def compute_rfm_features(sales: Rows, as_of: date = CLOSING_DAY) -> DataFrame:
    """Compute RFM features per outlet from the start of the previous year through `as_of`."""
    is_recent = F.col("sale_date").between(date(as_of.year - 1, 1, 1), as_of)
    return (
        sales.where(F.col("outlet_id").isNotNull() & is_recent)
        .select("outlet_id", "sale_date", "net_cents")
        .groupBy("outlet_id")
        .agg(
            cents_to_pesos(F.sum("net_cents")).alias("net"),
            F.count_distinct("sale_date").alias("purchase_days"),
            days_until(F.max("sale_date"), as_of).alias("days_silent"),
        )
    )


def cluster_outlets(rfm_df: DataFrame, k: int = len(CLUSTERS)) -> DataFrame:
    """Add a `cluster_id` to each outlet's RFM features; cluster 1 has the highest mean revenue.

    Features are log-transformed and standardised, because a few outlets buy thousands of times
    more than the rest and would otherwise dominate the clustering.
    """
    rfm_df = materialize(rfm_df)
    log_cols = [F.log1p(feature) for feature in RFM_FEATURES]
    outlet_count, *stats = rfm_df.agg(
        F.count("*"), *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if outlet_count == 0:
        return rfm_df.withColumn("cluster_id", F.lit(1))

    features = (
        (col - mean) / (stddev or math.inf)
        for col, (mean, stddev) in zip(log_cols, stats)
    )
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*features)))
    # K-means initialises by sampling partitions. Partition and sort deterministically so that the
    # result doesn't depend on the input file layout or the size of the Spark cluster.
    num_partitions = math.ceil(outlet_count / _OUTLETS_PER_TASK)
    train_df = features_df.repartition(
        num_partitions, "outlet_id"
    ).sortWithinPartitions("outlet_id")
    # Only the row solver handles having fewer distinct points than clusters.
    model = KMeans(k=k, seed=SEED, maxIter=50, tol=0.005, solver="row").fit(train_df)

    predictions = model.transform(features_df)
    means = collect_bounded(
        predictions.groupBy("prediction").agg(F.avg("net").alias("net")), k
    )
    ranked_means = sorted(means, key=lambda row: (-row.net, row.prediction))
    id_map = {row.prediction: rank for rank, row in enumerate(ranked_means, start=1)}
    return predictions.select(
        *rfm_df.columns, recode("prediction", id_map).alias("cluster_id")
    )


def outlet_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into four strategic clusters by recency, frequency and monetary value."""
    return cluster_outlets(
        compute_rfm_features(
            stage_valid_sales(RawTables(spark, data_dir).invoice_lines)
        )
    )
