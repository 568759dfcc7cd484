"""Test helpers for writing small raw tables and comparing results against SQL."""

import functools
import math
import random
from datetime import datetime, time
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratemart.sources.schemas import RAW_SCHEMAS
from cratemart.sqlspec import get_sql


@functools.cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))


def make_sale(line_id, day, **columns):
    """Build a valid invoice line for one unit at ten pesos, received at the start of `day`."""
    return {
        "line_id": line_id,
        "invoice_id": line_id,
        "sale_date": day,
        "quantity": 1,
        "unit_price": Decimal(10),
        "received_at": datetime.combine(day, time()),
        **columns,
    }


def make_header(invoice_id, revision, status, received_at, **columns):
    """Build an invoice header revision that was created on the day it was received."""
    return {
        "invoice_id": invoice_id,
        "revision": revision,
        "status": status,
        "created_on": received_at.date(),
        "received_at": received_at,
        **columns,
    }


def make_record(record_id, day, kind, payload, **columns):
    """Build a back-office record with `payload` in the column named by `kind`."""
    return {
        "record_id": record_id,
        "record_date": day,
        "kind": kind,
        kind: payload,
        **columns,
    }


def make_list_entry(entry_id, list_name, name, **columns):
    """Build an entry for one of the manually maintained master lists."""
    return {"entry_id": entry_id, "list_name": list_name, "name": name, **columns}


def write_file(path, table, rows):
    """Write dicts to one Parquet file with the raw table's schema; omitted columns are null."""
    schema = _arrow_schema(table)
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown column for {table}"
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all raw tables and return their directory. Omitted tables are written empty."""
    for table in RAW_SCHEMAS:
        write_file(Path(data_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_shuffled_copy(source_dir, target_dir, n_files=3):
    """Copy the raw tables, randomising row order and splitting each into `n_files` files."""
    for table in RAW_SCHEMAS:
        rows = pq.read_table(Path(source_dir) / f"{table}.parquet")
        order = random.Random(table).sample(range(rows.num_rows), rows.num_rows)
        table_dir = Path(target_dir) / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(n_files):
            pq.write_table(
                rows.take(order[part::n_files]), table_dir / f"{part}.parquet"
            )
    return str(target_dir)


def query_arrow(data_dir, sql, uses=()):
    """Run DuckDB SQL over `data_dir` and the SQL specs named in `uses`; return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name in uses:
            connection.execute(f"CREATE VIEW {name} AS {get_sql(name)}")
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir, sql, uses=()):
    """Return the result of `query_arrow` as a list of tuples."""
    return _to_tuples(query_arrow(data_dir, sql, uses))


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same(df, expected):
    """Assert that `df` has the Arrow table's columns, types and rows, within float tolerance."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    tolerances = [
        1e-6 if field.type == pa.float32() else 1e-9 for field in actual.schema
    ]
    for actual_row, expected_row in zip(
        *(sorted(_to_tuples(t), key=_sort_key) for t in (actual, expected))
    ):
        assert all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql, uses=()):
    """Assert that `df` matches the SQL result, comparing only the columns the query returns."""
    expected = query_arrow(data_dir, sql, uses)
    assert_same(df.select(*expected.column_names), expected)


def get_parquet_mtimes(directory):
    """Return the modification time of each Parquet part file under `directory`, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table):
    def format_type(data_type):
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    """Return a key that sorts rows by their non-float values, with nulls last."""
    return [
        (i, value) for i, value in enumerate(row) if not isinstance(value, float | None)
    ]


def _is_close(ours, theirs, tolerance):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=tolerance, abs_tol=1e-8)
    return ours == theirs
