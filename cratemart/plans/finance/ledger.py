"""Double-entry bookkeeping: one journal entry per invoice or expense, and the monthly close."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import date_key, month_start
from cratemart.functions.numbers import to_cents, money, cents_to_pesos, total
from cratemart.operators.dedupe import Rows
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.finance.assets import check_assets, compute_depreciation_history
from cratemart.plans.finance.payroll import get_latest_payslips
from cratemart.plans.staging.feeds import (
    AMOUNT_COLUMNS,
    payable_cents,
    stage_office_records,
    stage_trips,
    stage_valid_sales,
    exclude_voided,
)
from cratemart.plans.staging.masters import with_cost
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import YEAR_PARTITIONS, MartTable

FACT_LEDGER = MartTable(
    "fact_ledger",
    """
    invoice_id bigint, account string, posting_date date, debit decimal(18,2),
    credit decimal(18,2)
    """,
)
FACT_EXPENSE_LEDGER = MartTable(
    "fact_expense_ledger",
    """
    module string, document_id bigint, depot_id bigint, account string, posting_date date,
    debit decimal(18,2), credit decimal(18,2)
    """,
    folders=YEAR_PARTITIONS,
    dated_by="posting_date",
)
FACT_DEPRECIATION_LEDGER = MartTable(
    "fact_depreciation_ledger",
    """
    entry_id string, vehicle_id bigint, posting_date date, account string, transaction_type string,
    cost_centre bigint, debit decimal(18,2), credit decimal(18,2)
    """,
)

# Maps each module to its (debit account, credit account).
ACCOUNTS = {
    "sales": ("receivables", "revenue"),
    "purchases": ("raw_materials", "payables"),
    "payroll": ("wages", "wages_payable"),
    "trips": ("fuel", "cash"),
    "incidents": ("losses", "cash"),
    "depreciation": ("depreciation_expense", "accumulated_depreciation"),
}


def _build_postings(
    df: DataFrame, debits: dict[str, Column], credits: dict[str, Column]
) -> DataFrame:
    """Explode each row into one `debit` or `credit` per `account`, converting cents to pesos."""
    legs = (
        F.struct(F.lit(account), F.lit(side is debits), amount.alias("amount"))
        for side in (debits, credits)
        for account, amount in side.items()
    )
    postings = df.select(
        "*", F.inline(F.array(*legs)).alias("account", "is_debit", "posted_cents")
    )
    amount = cents_to_pesos("posted_cents")
    zero = money(F.lit(0))
    return postings.withColumns(
        {
            "debit": F.when(F.col("is_debit"), amount).otherwise(zero),
            "credit": F.when(F.col("is_debit"), zero).otherwise(amount),
        }
    )


def _build_module_postings(module: str, df: DataFrame) -> DataFrame:
    """Post each row's `amount_cents` to the module's debit and credit accounts."""
    debit_account, credit_account = ACCOUNTS[module]
    return _build_postings(
        df,
        {debit_account: F.col("amount_cents")},
        {credit_account: F.col("amount_cents")},
    )


def assert_balanced(postings: DataFrame, entry_key: str) -> DataFrame:
    """Return the postings with a lazy check that fails the job on any unbalanced entry."""
    difference = F.sum(F.col("debit") - F.col("credit")).over(
        Window.partitionBy(entry_key)
    )
    error_message = F.format_string(
        f"the entry with {entry_key} %s doesn't balance", entry_key
    )
    is_balanced = F.when(F.col("_difference") == 0, True).otherwise(
        F.raise_error(error_message)
    )
    return (
        postings.withColumn("_difference", difference)
        .where(is_balanced)
        .drop("_difference")
    )


def post_invoices(
    sales: Rows, invoice_headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the non-zero postings for every non-voided invoice that has sales."""
    lines = sales.select(
        "invoice_id", "sale_date", "sku", "quantity", *AMOUNT_COLUMNS.values()
    )
    totals = (
        with_cost(lines, products)
        .groupBy("invoice_id")
        .agg(
            F.min("sale_date").alias("posting_date"),
            *(
                total(name).alias(name)
                for name in (*AMOUNT_COLUMNS.values(), "cost_cents")
            ),
        )
    )
    invoices = exclude_voided(totals, invoice_headers)
    debits = {
        "receivables": payable_cents(),
        "discounts": F.col("gross_cents") - F.col("net_cents"),
        "cost_of_sales": F.col("cost_cents"),
    }
    credits = {
        "revenue": F.col("gross_cents"),
        "isc_payable": F.col("isc_cents"),
        "itbis_payable": F.col("itbis_cents"),
        "inventory": F.col("cost_cents"),
    }
    # Validate each entry before exploding it, to avoid sorting seven postings per invoice.
    entry_totals = {"debit": sum(debits.values()), "credit": sum(credits.values())}
    entries = assert_balanced(invoices.withColumns(entry_totals), "invoice_id").drop(
        *entry_totals
    )
    postings = _build_postings(entries, debits, credits).where(
        F.col("posted_cents") != 0
    )
    return postings.select(*FACT_LEDGER.schema.names)


def post_depreciation(charges: DataFrame) -> DataFrame:
    """Build a month-end debit and credit for each vehicle's non-zero monthly `charge`."""
    entries = charges.where(F.col("charge") != 0).select(
        F.concat_ws("-", F.lit("DEP"), "vehicle_id", date_key("month_start")).alias(
            "entry_id"
        ),
        "vehicle_id",
        F.last_day("month_start").alias("posting_date"),
        F.lit("Depreciación").alias("transaction_type"),
        F.col("depot_id").alias("cost_centre"),
        to_cents("charge").alias("amount_cents"),
    )
    return assert_balanced(_build_module_postings("depreciation", entries), "entry_id")


def post_expenses(
    purchases: Rows, payslips: Rows, trips: Rows, incidents: Rows
) -> DataFrame:
    """Build a matching debit and credit for each document with a cost, charged to its depot.

    Payroll is posted at month end, using only the latest payslip. A credit note posts negative
    amounts to the same debit and credit accounts as the purchase it reduces.
    """

    def build_journal(
        module: str, rows: Rows, key_col: str, posting_date: Column, amount_col: str
    ) -> DataFrame:
        documents = rows.where(F.col(amount_col) != 0).select(
            F.col(key_col).alias("document_id"),
            "depot_id",
            posting_date.alias("posting_date"),
            to_cents(amount_col).alias("amount_cents"),
        )
        return labelled(_build_module_postings(module, documents), module=module)

    latest_payslips = get_latest_payslips(payslips)
    return union_by_name(
        [
            build_journal(
                "purchases", purchases, "record_id", F.col("record_date"), "cost"
            ),
            build_journal(
                "payroll",
                latest_payslips,
                "record_id",
                F.last_day("month_start"),
                "gross_pay",
            ),
            build_journal("trips", trips, "trip_id", F.col("trip_date"), "fuel_cost"),
            build_journal(
                "incidents", incidents, "record_id", F.col("record_date"), "cost"
            ),
        ]
    )


def compute_monthly_balances(
    sales: Rows, purchases: Rows, payslips: Rows, trips: Rows
) -> DataFrame:
    """Compute debits, credits and the running balance per month and account.

    The balance check is lazy: the consuming job fails if a month's debits and credits differ.
    """

    def build_journal(
        module: str, rows: Rows, date_col: str, amount: Column
    ) -> DataFrame:
        entries = rows.select(month_start(date_col), amount.alias("amount_cents"))
        monthly = entries.groupBy("month_start").agg(
            total("amount_cents").alias("amount_cents")
        )
        return _build_module_postings(module, monthly).select(
            "month_start", "account", "debit", "credit"
        )

    # These journals share no accounts, so the union has one row per month and account.
    postings = union_by_name(
        [
            build_journal("sales", sales, "sale_date", F.col("net_cents")),
            build_journal("purchases", purchases, "record_date", to_cents("cost")),
            build_journal(
                "payroll",
                get_latest_payslips(payslips),
                "month_start",
                to_cents("gross_pay"),
            ),
            build_journal("trips", trips, "trip_date", to_cents("fuel_cost")),
        ]
    )
    net_change = F.sum(F.col("debit") - F.col("credit"))
    is_unbalanced = net_change.over(Window.partitionBy("month_start")) != 0
    error_message = F.concat(
        F.lit("the books don't balance in the month from "), "month_start"
    )
    running_balance = money(
        net_change.over(Window.partitionBy("account").orderBy("month_start"))
    )
    balance = F.when(is_unbalanced, F.raise_error(error_message)).otherwise(
        running_balance
    )
    return postings.withColumn("balance", balance)


def ledger_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the general ledger fact table, with one balanced journal entry per invoice."""
    raw = RawTables(spark, data_dir)
    postings = post_invoices(
        stage_valid_sales(raw.invoice_lines), raw.invoice_headers, raw.products
    )
    return FACT_LEDGER.publish(postings, output_dir)


def expense_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ledger postings for purchases, payroll, fuel and incidents by document and depot."""
    raw = RawTables(spark, data_dir)
    purchases, payslips, incidents = (
        stage_office_records(raw.office_records, kind)
        for kind in ("purchase", "payslip", "incident")
    )
    postings = post_expenses(purchases, payslips, stage_trips(raw.trips), incidents)
    return FACT_EXPENSE_LEDGER.publish(postings, output_dir)


def depreciation_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Write ledger postings for fleet depreciation by vehicle, month and depot."""
    vehicles = RawTables(spark, data_dir).vehicles
    check_assets(vehicles)
    postings = post_depreciation(compute_depreciation_history(vehicles, last_year))
    return FACT_DEPRECIATION_LEDGER.publish(postings, output_dir)


def ledger_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trial balance from sales, purchases, payroll and fuel."""
    raw = RawTables(spark, data_dir)
    return compute_monthly_balances(
        stage_valid_sales(raw.invoice_lines),
        stage_office_records(raw.office_records, "purchase", with_blanks=True),
        stage_office_records(raw.office_records, "payslip"),
        stage_trips(raw.trips),
    )
