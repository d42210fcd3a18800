"""General data-quality checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.logic import percent, sum_columns


class EmptyExtractError(RuntimeError):
    """Raised when an extract has no rows, usually due to wrong dates or a stalled upstream feed."""


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptyExtractError`` if it is empty."""
    if df.isEmpty():
        raise EmptyExtractError(
            f"{description} is empty; check the dates and the source tables"
        )
    return df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and empty strings per table and column, in one pass over each table."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def compare_reports(
    report: DataFrame, baseline: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return ``value``, ``baseline``, their difference ``gap`` and ``gap_pct`` per key and measure.

    A key missing from either report counts as zero in that report. Key matching is null-safe.
    """
    report_values = report.unpivot(list(keys), list(measures), "measure", "value")
    baseline_values = baseline.unpivot(
        list(keys), list(measures), "measure", "baseline"
    )
    return (
        report_values.withColumn("baseline", F.lit(0))
        .unionByName(baseline_values.withColumn("value", F.lit(0)))
        .groupBy(*keys, "measure")
        .agg(*sum_columns("value", "baseline"))
        .withColumn("gap", F.col("value") - F.col("baseline"))
        .withColumn("gap_pct", percent(F.col("gap"), F.col("baseline")))
    )


def _is_empty_string(column_name: str, dtype: str) -> Column:
    return F.col(column_name) == "" if dtype == "string" else F.lit(False)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column_name)).alias("null_count"),
            F.count_if(_is_empty_string(column_name, dtype)).alias("empty_count"),
        )
        for column_name, dtype in df.dtypes
    ]
    return df.agg(F.inline(F.array(*column_stats)))
