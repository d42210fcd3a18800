"""Extract multi-touch attribution inputs: conversion and non-conversion counts per journey path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions import paths
from subsight.functions.logic import all_not_null, sum_columns
from subsight.functions.paths import Labels

# The sales channel that is attributed, and its two campaign order types with their upstream tags.
SALES_CHANNEL = "DTC"
WINBACK = "winback"
ORDER_TYPES = {"first_b": "is_first_b_order", WINBACK: "is_winback_order"}

# One model is fitted per day, region and order type.
DAILY_GROUP_KEYS = ("order_date", "region", "mta_order_type")
PATH_COLUMNS = (*DAILY_GROUP_KEYS, "key_path", "channel_path")


def extract_attributed_paths(
    order_paths: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return each order's paths for the attributed order types, deduplicated across loads."""
    return (
        order_paths.filter(F.col("mta_order_type").isin(*ORDER_TYPES))
        .select("order_id", "mta_order_type", *_key_and_channel_paths(labels))
        .dropDuplicates()
    )


def attributed_orders(orders: DataFrame) -> DataFrame:
    """Return the date and region of each dated order in the attributed sales channel."""
    return orders.filter(
        (F.col("sales_channel") == SALES_CHANNEL)
        & F.col("order_created_date").isNotNull()
    ).select(
        "order_id",
        F.col("order_created_date").alias("order_date"),
        F.col("unified_region").alias("region"),
    )


def count_conversions(conversions: DataFrame) -> DataFrame:
    """Count conversions by ``PATH_COLUMNS``. Input must be unique on order and ``PATH_COLUMNS``."""
    return conversions.groupBy(*PATH_COLUMNS).agg(F.count("*").alias("converted"))


def converting_paths(
    orders: DataFrame, order_paths: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Count distinct converting orders per day, region, order type and path."""
    conversions = extract_attributed_paths(order_paths, labels).join(
        attributed_orders(orders), "order_id"
    )
    return count_conversions(conversions)


def extract_campaign_journeys(
    campaign_paths: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return each distinct journey, path and outcome in the campaign feed with a count of one."""
    converted = F.col("is_converted").cast("long")
    return (
        campaign_paths.filter(all_not_null("order_date", "is_converted"))
        .filter(F.col("mta_order_type").isin(*ORDER_TYPES))
        .select(
            "journey_id",
            *DAILY_GROUP_KEYS,
            paths.fill_missing_path(F.col("campaign_touchpoints"), labels).alias(
                "key_path"
            ),
            converted.alias("converted"),
            (1 - converted).alias("non_converted"),
        )
        .distinct()
    )


def person_regions(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each person to the customers and regions of the orders they checked out."""
    return (
        touches.filter(F.col("order_id").isNotNull())
        .select("person_id", "order_id")
        .distinct()
        .join(orders, "order_id", "left")
        .select("person_id", "customer_id", F.col("unified_region").alias("region"))
        .distinct()
    )


def count_non_converting_paths(
    open_paths: DataFrame, regions: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Count distinct persons with a non-converting winback journey, once in each of their regions."""
    known_regions = (
        regions.filter(F.col("region").isNotNull())
        .select("person_id", "region")
        .distinct()
    )
    return (
        open_paths.filter(all_not_null("person_id", "last_touch_date"))
        .select(
            "person_id",
            F.col("last_touch_date").alias("order_date"),
            *_key_and_channel_paths(labels),
        )
        .distinct()
        .join(known_regions, "person_id")
        .withColumn("mta_order_type", F.lit(WINBACK))
        .groupBy(*PATH_COLUMNS)
        .agg(F.count("*").alias("non_converted"))
    )


def path_counts(converting: DataFrame, non_converting: DataFrame) -> DataFrame:
    """Combine conversion and non-conversion counts per path, filling missing counts with zero."""
    return (
        converting.withColumn("non_converted", F.lit(0))
        .unionByName(non_converting.withColumn("converted", F.lit(0)))
        .groupBy(*PATH_COLUMNS)
        .agg(*sum_columns("converted", "non_converted"))
    )


def model_paths(
    counts: DataFrame,
    group_keys: Sequence[str] = DAILY_GROUP_KEYS,
    path_column: str = "key_path",
) -> DataFrame:
    """Return the paths used for model fitting: fully tracked paths with Direct touches removed."""
    model_path = F.array_join(
        paths.get_non_direct_touches(F.col(path_column)), paths.SEPARATOR
    )
    return (
        counts.filter(paths.get_bypass_label(F.col(path_column)).isNull())
        .groupBy(*group_keys, model_path.alias("model_path"))
        .agg(*sum_columns("converted", "non_converted"))
    )


def clean_paths(
    order_paths: DataFrame, open_paths: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return the distinct paths from both feeds with their cleaned form and exclusion flags."""
    source_path = F.col("unified_attribution_key_touchpoints").alias("raw_path")
    raw_path = F.col("raw_path")
    return (
        order_paths.select(source_path)
        .unionByName(open_paths.select(source_path))
        .groupBy(raw_path)
        .agg(
            paths.trim_trailing_direct(
                paths.fill_missing_path(raw_path, labels), labels
            ).alias("clean_path"),
            paths.is_missing(raw_path, labels).alias("is_missing"),
            paths.is_direct_only(raw_path, labels).alias("is_direct_only"),
            F.count("*").alias("row_count"),
        )
    )


def skipped_groups(
    counts: DataFrame,
    group_keys: Sequence[str] = DAILY_GROUP_KEYS,
    path_column: str = "key_path",
) -> DataFrame:
    """Return the groups with no converting model path, for which no Markov model can be fitted."""
    is_modeled = paths.get_bypass_label(F.col(path_column)).isNull()
    reason = F.when(F.col("model_path_count") == 0, "no_model_paths").otherwise(
        "no_conversions"
    )
    return (
        counts.withColumn(
            "touches",
            F.when(is_modeled, paths.get_non_direct_touches(F.col(path_column))),
        )
        .groupBy(*group_keys)
        .agg(
            *sum_columns("converted", "non_converted"),
            F.count_distinct("touches").alias("model_path_count"),
            F.bool_or(F.col("touches").isNotNull() & (F.col("converted") > 0)).alias(
                "can_fit"
            ),
        )
        .filter(~F.col("can_fit"))
        .select(
            *group_keys,
            reason.alias("reason"),
            "converted",
            "non_converted",
            "model_path_count",
        )
    )


def _key_and_channel_paths(labels: Labels) -> tuple[Column, Column]:
    return (
        paths.fill_blank_label(
            F.col("unified_attribution_key_touchpoints"), labels
        ).alias("key_path"),
        F.col("marketing_channel_touchpoints").alias("channel_path"),
    )
