"""Fault tolerance tests: jobs return the same results after simulated executor loss."""

import contextlib
import threading

import pytest

from cratemart.catalog import JOBS
from tests.support import assert_same


@contextlib.contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_state():
        # Back off exponentially so that the longest stage can finish even on a slow machine.
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in sc._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            delay_seconds *= 1.15

    fault_injector = threading.Thread(target=drop_executor_state)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "dim_outlet",
        "fact_sales",
        "promotion_budget_allocation",
        "inventory_moving_cost",
        "org_sales_rollup",
        "outlet_clustering",
        "stream_open_invoices",
    ],
)
def test_job_recovers_from_executor_loss(spark, datasets, name):
    expected = JOBS[name](spark, datasets["messy"]).toArrow()
    with losing_executors(spark):
        assert_same(JOBS[name](spark, datasets["messy"]), expected)
