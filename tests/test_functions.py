"""Edge-case tests for column expressions and schema enforcement."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FloatType, StructType

from cratemart.functions import dates, geo, text
from cratemart.functions.casts import cast_is_lossy
from cratemart.functions.numbers import (
    apply_rate,
    to_cents,
    money,
    cents_to_pesos,
    safe_divide,
)
from cratemart.operators.conform import (
    conform_to_schema,
    enforce_schema,
    warn_unconvertible,
)
from cratemart.sources.literal import create_literal_df
from tests.support import collect_sorted_rows

CASES = {
    "a code is padded": (lambda v: text.serial_code("CLI", v, 3), 7, "CLI-007"),
    "a code is never cut": (
        lambda v: text.serial_code("CLI", v, 3),
        12345,
        "CLI-12345",
    ),
    "only the first letter is capital": (
        text.sentence_case,
        "éste ES Andén",
        "Éste es andén",
    ),
    "keywords are no patterns": (lambda v: text.contains_any(v, ["a.c"]), "abc", False),
    "the first rule wins": (
        lambda v: text.classify(v, {"1": ["b"], "2": ["a"]}, "-"),
        "ab",
        "1",
    ),
    "unmatched becomes null": (lambda v: text.recode(v, {"a": "b"}), "c", None),
    "unmatched may be kept": (lambda v: text.recode(v, {"a": "b"}, v), "c", "c"),
    "June ends the fiscal year": (dates.fiscal_year, date(2024, 6, 30), 2023),
    "July starts it": (dates.fiscal_month, date(2024, 7, 1), 1),
    "a leap day has a key": (dates.date_key, date(2024, 2, 29), 20240229),
    "years are floored": (
        lambda v: dates.whole_years_until(v, date(2025, 12, 31)),
        date(2026, 1, 7),
        -1,
    ),
    "half a cent goes up": (money, Decimal("2.675"), Decimal("2.68")),
    "and away from zero": (money, Decimal("-0.005"), Decimal("-0.01")),
    "zero divides into null": (lambda v: safe_divide(F.lit(1), v), 0, None),
    "the antipode is half the globe away": (
        lambda v: F.round(geo.great_circle_km(v, F.lit(0), -v, F.lit(180))),
        18.3,
        20015,
    ),
    "no run is under 5 km": (geo.road_km, 0.0, 5.0),
    "25 km is no city run": (
        lambda v: geo.road_type(v, F.lit("Orvelia")),
        25,
        "Urbana Estándar",
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, value, expected = CASES[case]
    assert spark.range(1).select(expression(F.lit(value))).first()[0] == expected


def test_prices_round_trip_through_cents(spark):
    rng = random.Random(1)
    amounts = [
        0,
        1,
        10**12 - 1,
        *(rng.randrange(10 ** rng.randint(1, 12)) for _ in range(3000)),
    ]
    prices = [(Decimal(sign * amount) / 100,) for amount in amounts for sign in (1, -1)]
    df = create_literal_df(spark, prices, "price decimal(12,2)")
    for price, cents, pesos in df.select(
        "*", to_cents("price"), cents_to_pesos(to_cents("price"))
    ).collect():
        assert (cents, pesos) == (price * 100, price)


def test_apply_rate_matches_decimal_arithmetic(spark):
    rng = random.Random(2)
    amounts = [
        0,
        1,
        25,
        5000,
        9999,
        10**17 + 5000,
        *(rng.randrange(10**17) for _ in range(50)),
    ]
    rates = map(
        Decimal,
        ["0", "0.0001", "0.02", "0.18", "0.5", "-0.5", "1", "9.9999", "-9.9999"],
    )
    pairs = [
        (sign * amount, rate)
        for rate in rates
        for amount in amounts
        for sign in (1, -1)
    ]
    df = create_literal_df(spark, pairs, "amount bigint, rate decimal(5,4)")
    for amount, rate, result in df.select("*", apply_rate("amount", "rate")).collect():
        assert result == (amount * rate).to_integral_value(ROUND_HALF_UP)


@pytest.mark.parametrize(
    ("amount", "damaged"),
    [
        ("131071.99", False),
        ("262144.25", False),
        ("262144.12", True),
        ("262144.13", True),
    ],
)
def test_decimal_to_float_cast_is_lossy_at_half_cent_error(spark, amount, damaged):
    is_lossy = cast_is_lossy(F.lit(Decimal(amount)), DecimalType(12, 2), FloatType())
    assert spark.range(1).select(is_lossy).first()[0] == damaged


def test_conform_to_schema_fills_casts_drops_and_reorders_columns(spark, caplog):
    source_df = create_literal_df(
        spark,
        [("x", " 12 ", 1, "TRUE"), ("y", "abc", 300, "y"), ("z", None, None, None)],
        "extra string, number string, small int, flag string",
    )
    schema = StructType.fromDDL(
        "small tinyint, number int, flag boolean, given string, "
        "s string, i bigint, f float, m decimal(5,2), d date, b boolean, other array<int>"
    )
    conformed_df = conform_to_schema(source_df, schema, {"given": "DOP", "number": -1})
    defaults = ("DOP", "", 0, 0.0, Decimal(0), date(1900, 1, 1), False, None)
    assert collect_sorted_rows(conformed_df) == [
        (1, 12, True, *defaults),
        *[(None, None, None, *defaults)] * 2,
    ]
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert collect_sorted_rows(
        conform_to_schema(conformed_df, schema)
    ) == collect_sorted_rows(conformed_df)
    assert conform_to_schema(source_df.limit(0), schema).dtypes == conformed_df.dtypes

    assert warn_unconvertible(source_df, schema, "t") == {
        "small": 1,
        "number": 1,
        "flag": 1,
    }
    assert "t.small: 1 values are no tinyint" in caplog.text
    assert warn_unconvertible(conformed_df, schema, "t") == {}


def test_enforce_schema_rejects_missing_columns_and_out_of_range_values(spark):
    df = spark.range(126, 129)
    with pytest.raises(ValueError, match="missing declared columns: name"):
        enforce_schema(df, StructType.fromDDL("id int, name string"))
    with pytest.raises(PySparkException, match="id is no tinyint: 128"):
        enforce_schema(df, StructType.fromDDL("id tinyint")).collect()
