"""Queries that attribute conversions across all the channels of a journey."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.dates import Days, trunc_to_month
from subsight.functions.paths import DIRECT, MISSING, Labels
from subsight.jobs.attribution import compute_daily_credit, extract_path_counts
from subsight.jobs.campaigns import rebuild_campaign_credit
from subsight.operators.attribution import credit, extract, journeys, markov
from subsight.operators.attribution.extract import DAILY_GROUP_KEYS
from subsight.operators.attribution.steps import CHANNEL_COLUMN, build_journey_steps
from subsight.operators.quality import require_non_empty
from subsight.plans.defaults import resolve_output_location
from subsight.sources.scratch import materialize
from subsight.sources.shop import Shop


def collect_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel path leading to each checkout from raw web events."""
    return journeys.collect_conversion_paths(
        Shop.from_folder(spark, data_dir)["web_touches"]
    )


def collect_open_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's trailing non-converting channel path from raw web events."""
    return journeys.collect_open_paths(Shop.from_folder(spark, data_dir)["web_touches"])


def converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converting orders per day, region, order type and path."""
    shop = Shop.from_folder(spark, data_dir)
    return extract.converting_paths(shop["shop_orders"], shop["order_paths"])


def person_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map web person IDs to customers and regions using their checkout orders."""
    shop = Shop.from_folder(spark, data_dir)
    return extract.person_regions(shop["web_touches"], shop["shop_orders"])


def non_converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons with a non-converting journey per day, region and path."""
    open_paths = Shop.from_folder(spark, data_dir)["open_paths"]
    return extract.count_non_converting_paths(
        open_paths, person_regions(spark, data_dir)
    )


def path_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    missing_label: str = MISSING,
    direct_label: str = DIRECT,
) -> DataFrame:
    """Build the attribution extract of conversion and non-conversion counts. Raises if empty."""
    shop = Shop.from_folder(spark, data_dir)
    labels = Labels(missing_label, direct_label)
    counts = extract_path_counts(shop, Days(start, end), labels)
    return require_non_empty(materialize(counts, "path-counts"), "the path extract")


def clean_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    missing_label: str = MISSING,
    direct_label: str = DIRECT,
) -> DataFrame:
    """Clean each distinct path and flag those that are untracked or Direct-only."""
    shop = Shop.from_folder(spark, data_dir)
    labels = Labels(missing_label, direct_label)
    return extract.clean_paths(shop["order_paths"], shop["open_paths"], labels)


def model_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's model input paths, with untracked and Direct touches removed."""
    return extract.model_paths(_load_path_counts(spark, data_dir))


def skipped_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days, regions and order types where no Markov model can be fitted, with reasons."""
    return extract.skipped_groups(_load_path_counts(spark, data_dir))


def heuristic_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily first-touch, last-touch and linear attribution."""
    return credit.compute_heuristic_credit(
        _build_daily_steps(spark, data_dir), DAILY_GROUP_KEYS
    )


def bypass_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily untracked and Direct-only conversions, which are not attributable to a channel."""
    return credit.compute_bypass_credit(
        _build_daily_steps(spark, data_dir), DAILY_GROUP_KEYS
    )


def markov_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel graph with transition probabilities per day, region and order type."""
    return markov.build_markov_transitions(
        _build_daily_steps(spark, data_dir), DAILY_GROUP_KEYS
    )


def removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversion probability lost by removing each channel, per daily group."""
    steps = materialize(_build_daily_steps(spark, data_dir), "steps")
    return markov.compute_removal_effects(
        markov.build_markov_transitions(steps, DAILY_GROUP_KEYS), DAILY_GROUP_KEYS
    )


def channel_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's reach and conversion probabilities for winback journeys, by region."""
    winbacks = _load_path_counts(spark, data_dir).filter(
        F.col("mta_order_type") == extract.WINBACK
    )
    steps = materialize(build_journey_steps(winbacks, ["region"]), "steps")
    edges = markov.build_markov_transitions(steps, ["region"])
    return markov.compute_channel_probabilities(edges, ["region"])


def daily_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    missing_label: str = MISSING,
    direct_label: str = DIRECT,
) -> DataFrame:
    """Attribute daily conversions to channels using all four models."""
    shop = Shop.from_folder(spark, data_dir)
    labels = Labels(missing_label, direct_label)
    return compute_daily_credit(
        extract_path_counts(shop, Days(start, end), labels), labels
    )


def campaign_level_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: date | None = None,
    end: date | None = None,
    missing_label: str = MISSING,
    direct_label: str = DIRECT,
) -> DataFrame:
    """Rebuild the table that attributes daily conversions to individual campaigns."""
    return rebuild_campaign_credit(
        Shop.from_folder(spark, data_dir),
        resolve_output_location(spark, output),
        Days(start, end),
        Labels(missing_label, direct_label),
    )


def monthly_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four models per month on the coarse-grained marketing-channel paths."""
    group_cols = ("month", "region", "mta_order_type")
    counts = _load_path_counts(spark, data_dir).withColumn(
        "month", trunc_to_month("order_date")
    )
    steps = materialize(
        build_journey_steps(counts, group_cols, path="channel_path"), "steps"
    )
    return credit.attribute(steps, group_cols).withColumnRenamed(
        CHANNEL_COLUMN, "marketing_channel"
    )


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which channels last touch over- or under-credits versus the Markov model, by month."""
    return credit.attribution_model_comparison(daily_attribution(spark, data_dir))


def attribution_from_raw_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly attribution for all four models directly from the web event log."""
    steps = journeys.build_monthly_journey_steps(
        Shop.from_folder(spark, data_dir)["web_touches"]
    )
    return credit.attribute(materialize(steps, "steps"), ["month"])


def _load_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_path_counts(Shop.from_folder(spark, data_dir))


def _build_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_journey_steps(_load_path_counts(spark, data_dir), DAILY_GROUP_KEYS)
