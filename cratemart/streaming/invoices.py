"""Streaming job for invoice revisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.plans.sales.invoices import get_invoice_changelog, merge_revisions
from cratemart.policy import ISSUED, PAID, VOIDED
from cratemart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob


def stream_open_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain invoice state and return open, paid and voided invoice counts per customer."""
    job = StreamJob("open_invoices", spark, data_dir, output_dir, pace)
    changelog = get_invoice_changelog(spark, job.path(job.name))
    job.run(
        job.feed("invoice_headers").drop("notes"), partial(merge_revisions, changelog)
    )

    status = F.col("status")
    return (
        changelog.read()
        .dropna(subset="outlet_id")
        .groupBy("outlet_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(status == ISSUED).alias("open_count"),
            F.count_if(status == PAID).alias("paid_count"),
            F.count_if(status == VOIDED).alias("void_count"),
            F.min(F.when(status == ISSUED, F.col("due_on"))).alias("oldest_due"),
        )
    )
