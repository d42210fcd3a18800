"""Helpers for building test inputs and comparing results."""

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from subsight.operators.core.scan import HOT_KEY_SETTING
from subsight.plans.sql_checks import check_sql
from subsight.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

# Treat keys with a few dozen rows as hot keys, and stop AQE from coalescing their chunks.
HOT_KEY_TEST_SETTINGS = {
    HOT_KEY_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts. Missing values are null; dates and times may be ISO text."""

    def make_array(name, dtype):
        column_values = [row.get(name) for row in rows]
        if dtype in PARSERS:
            column_values = [
                PARSERS[dtype](v) if isinstance(v, str) else v for v in column_values
            ]
        return pa.array(column_values, ARROW_TYPES[dtype])

    assert all(row.keys() <= schema.keys() for row in rows)
    return pa.table({name: make_array(name, dtype) for name, dtype in schema.items()})


def make_df(spark, ddl, rows):
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = dict(field.split() for field in ddl.split(","))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records), ddl)


def table(spark, name, rows):
    """Build the named input table from dicts, filling omitted columns with nulls."""
    ddl = ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
    return spark.createDataFrame(make_arrow_table(SCHEMAS[name], rows), ddl)


def write_shop(folder, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )


def values(df, *columns):
    """Collect the given columns as sorted tuples, with dates and times as short ISO strings."""

    def format_value(value):
        if isinstance(value, datetime):
            return value.isoformat(" ").removesuffix(" 00:00:00").removesuffix(":00")
        return value.isoformat() if isinstance(value, date) else value

    rows = [
        tuple(map(format_value, row))
        for row in df.select(*columns or df.columns).collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(folder, statement):
    """Run a DuckDB statement on the input tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(folder, name):
    """Run the named query's reference SQL to get its expected result."""
    return run_sql(folder, check_sql(name))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal up to row order and floating-point rounding."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    pairs = zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    )
    for left, right in pairs:
        assert all(_is_close(value, right[name]) for name, value in left.items()), (
            left,
            right,
        )


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_max_partition_and_total_rows(df):
    """Return the row count of the largest partition and the total row count."""
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    return tuple(partition_counts.agg(F.max("count"), F.sum("count")).first())


def _is_close(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
