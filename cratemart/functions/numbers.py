"""Monetary arithmetic and aggregations. Amounts are exact, so sums never depend on row order.

Tables store money as decimals. Intermediate sales amounts use integer cents in `*_cents` columns,
because Spark multiplies and sums integers several times faster.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"

# Rates have four decimal places, so they can be represented exactly as integer basis points.
BASIS_POINTS = 10_000

# Spark can cast an interval to decimal only if its microsecond count has at most 18 digits.
_MAX_HUNDREDTHS = 10**14 - 1


def money(amount: ColumnOrName) -> Column:
    """Cast a decimal amount to two decimal places, rounding half away from zero."""
    return as_column(amount).cast(MONEY)


def to_cents(price: ColumnOrName) -> Column:
    """Convert a price or cost from the raw tables to integer cents."""
    return _scale_to_bigint(price, 100)


def to_basis_points(rate: ColumnOrName) -> Column:
    """Convert a rate to integer basis points."""
    return _scale_to_bigint(rate, BASIS_POINTS)


def cents_to_pesos(amount_cents: ColumnOrName) -> Column:
    """Convert integer cents to pesos as a `MONEY` decimal."""
    decimal_cents = as_column(amount_cents).cast("decimal(18,0)")
    bigint_cents = decimal_cents.cast("bigint")
    # Treat each cent as a 10 ms interval and cast to seconds to divide by 100. This is as exact as
    # decimal multiplication, but several times faster because Spark uses integer arithmetic.
    pesos = money(F.lit(timedelta(milliseconds=10)) * bigint_cents)
    return F.when(F.abs(bigint_cents) <= _MAX_HUNDREDTHS, pesos).otherwise(
        money(decimal_cents * Decimal("0.01"))
    )


def apply_rate(amount_cents: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply cents by a rate and return integer cents, rounding half away from zero."""
    amount = as_column(amount_cents)
    bps = to_basis_points(rate)
    # Multiply the quotient and remainder separately, because the full product could overflow.
    whole_cents = integer_divide(amount, BASIS_POINTS) * bps
    remainder = amount % BASIS_POINTS * bps
    rounding_offset = F.signum(remainder).cast("int") * (BASIS_POINTS // 2)
    return whole_cents + integer_divide(remainder + rounding_offset, BASIS_POINTS)


def _scale_to_bigint(value: ColumnOrName, factor: int) -> Column:
    # Lossless: a double has 15 significant digits and the raw decimals have at most 12.
    return F.rint(as_column(value).cast("double") * factor).cast("bigint")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with a tinyint zero; a wider type would cost precision in decimal products."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum over the rows matching `where`, returning 0 instead of null if there are no values."""
    filtered_value = (
        as_column(value) if where is None else F.when(where, as_column(value))
    )
    return zero_if_null(F.sum(filtered_value))


def sum_columns(*column_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in column_names]


def money_total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the `total` of a decimal amount, cast to `MONEY`."""
    return money(total(amount, where))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide in double precision, returning null if the divisor is null or 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals using exact arithmetic, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, lower_bound: object, upper_bound: object) -> Column:
    """Clamp the value to the bounds; return `lower_bound` if it exceeds `upper_bound`."""
    return F.greatest(F.lit(lower_bound), F.least(value, F.lit(upper_bound)))
