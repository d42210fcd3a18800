"""Merge a batch of rows into an existing table. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.operators.core.joins import null_safe_join
from subsight.sources.schemas import SchemaError


def replace_slices(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop every stored row whose ``keys`` occur in the batch, then append the batch.

    Columns missing from either side are filled with nulls.
    """
    _validate_merge_schema(stored, batch, keys)
    unmatched_rows = null_safe_join(
        stored, batch.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_rows.unionByName(batch, allowMissingColumns=True)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update stored rows that match the batch and insert new rows. Keys must be unique.

    Supports schema evolution. New batch columns are added to the table and are null on unmatched
    rows. Columns missing from the batch keep their stored values and are null on inserted rows.
    """
    _validate_merge_schema(stored, batch, keys)
    missing_cols = [name for name in stored.columns if name not in batch.columns]
    if missing_cols:
        batch = null_safe_join(batch, stored.select(*keys, *missing_cols), keys, "left")
    unmatched_rows = null_safe_join(stored, batch.select(*keys), keys, "left_anti")
    return unmatched_rows.unionByName(batch, allowMissingColumns=True)


def classify_upsert_outcomes(
    before: DataFrame, batch: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of an upsert result with its ``outcome``: updated, inserted or kept."""
    key_presence = _flag_key_presence(keys, in_before=before, in_batch=batch)
    outcome = (
        F.when(~F.col("in_batch"), "kept")
        .when(F.col("in_before"), "updated")
        .otherwise("inserted")
    )
    return null_safe_join(after, key_presence, keys).select(
        *after.columns, outcome.alias("outcome")
    )


def summarize_slice_changes(
    before: DataFrame,
    batch: DataFrame,
    after: DataFrame,
    slice_keys: Sequence[str],
    row_keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Report whether each slice was replaced, its row counts before and after, and rows removed.

    ``row_keys`` must identify a row and include ``slice_keys``. ``extra_aggs`` are additional
    aggregates over the columns of ``after``.
    """
    key_presence = _flag_key_presence(row_keys, in_before=before, in_batch=batch)
    joined = null_safe_join(
        key_presence, after.withColumn("in_after", F.lit(True)), row_keys, "full"
    )
    return joined.groupBy(*slice_keys).agg(
        F.bool_or("in_batch").alias("replaced"),
        F.count_if("in_before").alias("rows_before"),
        F.count("in_after").alias("rows_after"),
        F.count_if(F.col("in_before") & F.col("in_after").isNull()).alias(
            "orphans_removed"
        ),
        *extra_aggs,
    )


def _flag_key_presence(keys: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Return one row per key across two DataFrames, with a boolean presence flag for each."""
    first, second = (
        df.select(*keys, F.lit(name).alias("side")) for name, df in named_dfs.items()
    )
    return (
        first.unionByName(second)
        .groupBy(*keys)
        .agg(*[F.bool_or(F.col("side") == name).alias(name) for name in named_dfs])
    )


def _validate_merge_schema(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> None:
    stored_types = dict(stored.dtypes)
    errors = [f"key {key} is missing" for key in keys if key not in batch.columns] + [
        f"column {name} is {dtype}, but the table has {stored_types[name]}"
        for name, dtype in batch.dtypes
        if stored_types.get(name, dtype) != dtype
    ]
    if errors:
        raise SchemaError(f"the batch cannot be merged: {'; '.join(errors)}")
