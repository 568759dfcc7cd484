"""Entry points that build multiple mart tables in one run.

Every run is a full refresh that overwrites all of its tables, so a failed or interrupted run
can be recovered by rerunning it.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import iso_weekday
from cratemart.operators.checks import find_duplicate_keys, warn_each
from cratemart.operators.lookup import estimate_partition_count
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.customers import interactions
from cratemart.plans.dimensions import (
    calendar,
    commercial,
    fleet,
    geography,
    outlet,
    product,
    routes,
    sellers,
    sites,
    workforce,
)
from cratemart.plans.finance import assets, ledger, payroll, purchases
from cratemart.plans.operations import incidents, inventory, logistics, sustainability
from cratemart.plans.planning import goals, projection
from cratemart.plans.quality.weights import master_weight_check
from cratemart.plans.sales import competitors, facts, invoices
from cratemart.plans.staging.feeds import (
    stage_invoice_lines,
    stage_stock_moves,
    with_cents,
)
from cratemart.session import wider_shuffles
from cratemart.sources.literal import create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.schemas import RAW_SCHEMAS
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import MartTable, resolve_output_dir
from cratemart.sources.spine import build_date_spine

DEMO_PRODUCT = MartTable("dim_product", RAW_SCHEMAS["products"])
DEMO_GEOGRAPHY = MartTable("dim_geography", RAW_SCHEMAS["provinces"])
DEMO_CALENDAR = MartTable(
    "dim_calendar", "calendar_date date, year int, month int, weekday int, quarter int"
)
DEMO_SALES = MartTable("fact_sales", facts.SALES_FACT_BASIC.columns)

# Primary key column of each master table.
MASTER_KEYS = {
    "master_lists": "entry_id",
    "provinces": "province_id",
    "depots": "depot_id",
    "products": "sku",
    "outlets": "outlet_id",
    "employees": "employee_id",
    "vehicles": "vehicle_id",
}

_MAX_CONCURRENT_STEPS = 24
_MANIFEST_COLUMNS = "table_name string, row_count bigint, build_order int"


class _PipelineRun:
    """A pipeline run with one output directory that starts each step once its inputs are ready.

    Every step returns a future that can be passed as an input to downstream steps.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._spark = spark
        self._output_dir = resolve_output_dir(spark, output_dir)
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_STEPS)
        self._steps: list[Future] = []
        self._tables: dict[MartTable, Future] = {}

    def start(
        self, func: Callable, *inputs: object, after: Future | None = None
    ) -> Future:
        """Submit a step that calls `func` with the resolved inputs, unless a dependency fails."""

        def run_step() -> object:
            if after:
                after.result()
            return func(
                *(arg.result() if isinstance(arg, Future) else arg for arg in inputs)
            )

        self._steps.append(
            self._pool.submit(inheritable_thread_target(self._spark)(run_step))
        )
        return self._steps[-1]

    def store(
        self,
        table: MartTable,
        builder: Callable,
        *inputs: object,
        after: Future | None = None,
    ) -> Future:
        """Submit a step that builds and writes `table`. Its future yields a scan of the table."""

        def build_and_write(*resolved_inputs: object) -> DataFrame:
            return table.publish(builder(*resolved_inputs), self._output_dir)

        self._tables[table] = self.start(build_and_write, *inputs, after=after)
        return self._tables[table]

    def include(self, table: MartTable, job: Callable, *inputs: object) -> Future:
        """Like `store`, but for a job that writes the table itself."""
        self._tables[table] = self.start(
            partial(job, output_dir=self._output_dir), *inputs
        )
        return self._tables[table]

    def finish(self) -> DataFrame:
        """Wait for all steps and return a manifest of each table's row count and build order."""
        counts = {
            table: self.start(DataFrame.count, scan)
            for table, scan in self._tables.items()
        }
        self._pool.shutdown()
        for step in self._steps:
            step.result()
        manifest = [
            (table.name, counts[table].result(), n) for n, table in enumerate(counts, 1)
        ]
        return create_literal_df(self._spark, manifest, _MANIFEST_COLUMNS)


def demo_mart_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2022, 1, 1),
    last: date = date(2026, 12, 31),
) -> DataFrame:
    """Write a minimal mart (three dimensions and the basic sales fact) and return a summary."""
    raw, output_dir = RawTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    day = F.col("calendar_date")
    date_parts = {
        "year": F.year,
        "month": F.month,
        "weekday": iso_weekday,
        "quarter": F.quarter,
    }
    calendar_df = build_date_spine(spark, first, last).withColumns(
        {name: func(day) for name, func in date_parts.items()}
    )
    tables = {
        DEMO_PRODUCT: raw.products,
        DEMO_GEOGRAPHY: raw.provinces,
        DEMO_CALENDAR: calendar_df,
        DEMO_SALES: facts.build_basic_sales(stage_invoice_lines(raw.invoice_lines)),
    }

    def write_and_summarize(table: MartTable) -> DataFrame:
        totals = (
            (F.sum(amount_col) if table is DEMO_SALES else F.lit(None))
            .cast("decimal(24,4)")
            .alias(f"{amount_col}_total")
            for amount_col in ("gross", "itbis", "net")
        )
        written = table.publish(tables[table], output_dir)
        return labelled(
            written.agg(F.count("*").alias("row_count"), *totals), table_name=table.name
        )

    return union_by_name([write_and_summarize(table) for table in tables])


def check_master_keys(raw: RawTables) -> None:
    """Warn about duplicate primary keys in the master tables."""
    duplicates = union_by_name(
        find_duplicate_keys(raw.read(table), key)
        .select(F.col(key).cast("string").alias("value"), "row_count")
        .transform(labelled, table=table, key=key)
        for table, key in MASTER_KEYS.items()
    )
    warn_each(duplicates, "{table} has the {key} {value} {row_count} times")


def dimension_mart_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check master data, write all 16 dimensions in dependency order and return a manifest."""
    raw = RawTables(spark, data_dir)
    run = _PipelineRun(spark, output_dir)
    master_lists = raw.master_lists
    run.start(check_master_keys, raw)
    run.start(master_weight_check, spark, data_dir)

    run.store(calendar.DIM_CALENDAR, calendar.build_calendar, master_lists)
    run.store(commercial.DIM_PROMOTION, commercial.build_promotions, master_lists)
    run.store(product.DIM_PRODUCT, product.build_products, raw.products, master_lists)

    provinces = run.store(
        geography.DIM_GEOGRAPHY, geography.build_geography, raw.provinces, master_lists
    )
    plant = run.store(sites.DIM_PLANT, sites.build_plant, raw.depots)
    run.store(sites.DIM_WAREHOUSE, sites.build_warehouse, plant)
    depots = run.store(
        sites.DIM_DEPOT, sites.build_depots, raw.depots, provinces, plant
    )
    run.start(sites.check_depot_provinces, depots)

    channels = run.store(
        commercial.DIM_CHANNEL, commercial.build_channels, master_lists
    )
    clusters = run.store(commercial.DIM_CLUSTER, commercial.build_clusters, spark)
    outlet_inputs = (raw.outlets, provinces, channels)
    run.store(outlet.DIM_OUTLET, outlet.build_outlets, *outlet_inputs, after=clusters)

    departments = run.store(
        workforce.DIM_DEPARTMENT, workforce.build_departments, master_lists
    )
    jobs = run.store(workforce.DIM_JOB, workforce.build_jobs, master_lists, departments)
    run.start(workforce.check_job_departments, master_lists, departments)
    employee_inputs = (raw.employees, master_lists, provinces, depots)
    employees = run.store(
        workforce.DIM_EMPLOYEE, workforce.build_employees, *employee_inputs, after=jobs
    )
    # Sellers use the depot in the raw employee record, not the one assigned in the dimension.
    # They can therefore be computed concurrently; only the write waits for the employee dimension.
    staged_sellers = run.start(
        materialize, run.start(sellers.build_sellers, raw.employees, master_lists)
    )
    seller_dim = run.store(
        sellers.DIM_SELLER, lambda df: df, staged_sellers, after=employees
    )

    vehicles = run.store(fleet.DIM_VEHICLE, fleet.build_vehicles, raw.vehicles, depots)
    run.start(fleet.check_vehicle_register, raw.vehicles)
    run.store(
        routes.DIM_ROUTE, routes.build_routes, depots, provinces, vehicles, seller_dim
    )
    return run.finish()


def fact_mart_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all fact tables and feed-derived dimensions, and return a manifest.

    Invoice lines are cleaned once into the sales fact, which downstream tables then read.
    During the run, shuffle partitions are sized for the invoice lines to avoid spilling to disk.
    """
    with wider_shuffles(
        spark, estimate_partition_count(RawTables(spark, data_dir).invoice_lines)
    ):
        return _write_facts(spark, data_dir, output_dir)


def _write_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    raw = RawTables(spark, data_dir)
    run = _PipelineRun(spark, output_dir)
    sales = run.start(
        with_cents, run.include(facts.FACT_SALES, facts.fact_sales, spark, data_dir)
    )
    independent_jobs = {
        inventory.FACT_INVENTORY: inventory.fact_inventory,
        logistics.FACT_TRIPS: logistics.fact_trips,
        logistics.FACT_LOGISTICS: logistics.delivery_kpi,
        incidents.FACT_INCIDENTS: incidents.fact_incidents,
        sustainability.FACT_SUSTAINABILITY: sustainability.site_consumption,
        purchases.FACT_PURCHASES: purchases.fact_purchases,
        payroll.FACT_PAYROLL: payroll.fact_payroll,
        ledger.FACT_EXPENSE_LEDGER: ledger.expense_postings,
        interactions.FACT_INTERACTIONS: interactions.outlet_interaction_fact,
        purchases.DIM_SUPPLIER: purchases.dim_supplier,
        assets.DIM_FIXED_ASSET: assets.dim_fixed_asset,
    }
    for table, job in independent_jobs.items():
        run.include(table, job, spark, data_dir)
    run.store(goals.DIM_TARGET, goals.build_targets, spark)
    run.store(projection.DIM_SCENARIO, projection.build_scenarios, spark)

    moves = stage_stock_moves(raw.stock_moves)
    headers = raw.invoice_headers
    outlets = raw.outlets
    products = raw.products
    run.include(invoices.DIM_INVOICE, invoices.publish_invoices, headers, sales)
    run.store(ledger.FACT_LEDGER, ledger.post_invoices, sales, headers, products)
    run.store(projection.FACT_PROJECTION, projection.project_sales, sales, outlets)
    run.store(
        projection.FACT_PRODUCTION_PLAN,
        projection.plan_production,
        sales,
        moves,
        products,
    )
    run.include(
        competitors.FACT_COMPETITOR_PRICE,
        competitors.publish_price_comparison,
        sales,
        raw,
    )
    return run.finish()
