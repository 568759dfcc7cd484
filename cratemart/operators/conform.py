"""Conform a DataFrame to a declared schema, leniently for raw input and strictly for output."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cratemart.functions.casts import safe_cast, cast_fails

log = logging.getLogger(__name__)

# Per-type fill values for missing columns when the caller provides no default. Others get null.
TYPE_DEFAULTS = {
    StringType: "",
    NumericType: 0,
    DateType: date(1900, 1, 1),
    BooleanType: False,
}


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast exactly the schema's columns, in schema order, without dropping rows.

    Extra columns are dropped, missing columns are filled with a default, and values that can't be
    cast become null. Nulls in existing columns are preserved.
    """
    types = _column_types(df)

    def conform_column(field: StructField) -> Column:
        if field.name in types:
            return safe_cast(F.col(field.name), types[field.name], field.dataType)
        default = (defaults or {}).get(field.name, _type_default(field.dataType))
        return F.lit(default).cast(field.dataType)

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def warn_unconvertible(df: DataFrame, schema: StructType, table: str) -> dict[str, int]:
    """Log and return per-column counts of the values that `conform_to_schema` casts to null."""
    types = _column_types(df)
    count_exprs = [
        F.count_if(
            cast_fails(F.col(field.name), types[field.name], field.dataType)
        ).alias(field.name)
        for field in schema
        if types.get(field.name, field.dataType) != field.dataType
    ]
    if not count_exprs:
        return {}
    failures = {
        name: count
        for name, count in df.agg(*count_exprs).first().asDict().items()
        if count
    }
    for name, count in failures.items():
        target_type = schema[name].dataType.simpleString()
        log.warning(
            "%s.%s: %d values are no %s and became null",
            table,
            name,
            count,
            target_type,
        )
    return failures


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Strict `conform_to_schema`: missing columns raise immediately and bad casts fail the job."""
    types = _column_types(df)
    missing = [name for name in schema.names if name not in types]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")

    def cast_or_raise(field: StructField) -> Column:
        value = F.col(field.name)
        source = types[field.name]
        target = field.dataType
        if source.simpleString() == target.simpleString():
            return value
        error_message = F.concat(
            F.lit(f"{field.name} is no {target.simpleString()}: "), value
        )
        cast_error = F.when(value.isNotNull(), F.raise_error(error_message))
        return F.coalesce(safe_cast(value, source, target), cast_error).alias(
            field.name
        )

    return df.select(*map(cast_or_raise, schema))


def _column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def _type_default(data_type: DataType) -> object:
    matches = (
        value for cls, value in TYPE_DEFAULTS.items() if isinstance(data_type, cls)
    )
    return next(matches, None)
