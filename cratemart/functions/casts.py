"""Safe casts that return null for invalid values, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FloatType,
    IntegralType,
    StringType,
)

from cratemart.functions.text import recode

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast the value to the target type, returning null on failure.

    Manually entered strings are parsed more strictly than by Spark's cast, which accepts 'y' as
    true. After trimming spaces, an integer must be digits with an optional sign, and a boolean
    must be 'true' or 'false' (case-insensitive).
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, BooleanType):
        return recode(F.lower(F.trim(value)), {"true": True, "false": False})
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return F.when(
            F.trim(value).rlike(_INTEGER_PATTERN), value.try_cast(target_type)
        )
    return value.try_cast(target_type)


def cast_fails(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Check whether `safe_cast` would return null for a non-null value."""
    return value.isNotNull() & safe_cast(value, source_type, target_type).isNull()


def cast_is_lossy(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Check whether the cast fails or, for decimal to float, loses the last decimal place."""
    if isinstance(source_type, DecimalType) and isinstance(target_type, FloatType):
        # Scaled to units of the last decimal place, both sides are exact doubles, so an error of
        # exactly half a unit is detected.
        factor = 10**source_type.scale
        scaled_float = value.cast(target_type).cast("double") * factor
        return value.isNotNull() & (
            F.abs(scaled_float - (value * factor).cast("double")) >= 0.5
        )
    return cast_fails(value, source_type, target_type)
