"""Queries that train a model, publish its scores, and report holdout metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.jobs.attribution import extract_path_counts
from subsight.jobs.scoring import publish_scores
from subsight.models.churn import score_churn
from subsight.models.cross_sell import score_cross_sell
from subsight.models.logistic import outcome_to_counts
from subsight.models.path_conversion import score_paths
from subsight.operators.attribution.extract import model_paths
from subsight.plans.defaults import (
    HOLDOUT_START_DATE,
    REPORT_DATE,
    resolve_output_location,
)
from subsight.sources.shop import Shop


def churn_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict each opening subscriber's probability of churning in the month of ``as_of``."""
    shop = Shop.from_folder(spark, data_dir)
    scored = score_churn(
        shop["status_history"], shop["shop_orders"], shop["subscription_actions"], as_of
    )
    location = f"{resolve_output_location(spark, output)}/churn_propensity"
    return publish_scores(
        scored, location, "churn_probability", *outcome_to_counts("churned")
    )


def cross_sell_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the probability that each A-only customer on ``cut`` buys B within a quarter."""
    shop = Shop.from_folder(spark, data_dir)
    scored = score_cross_sell(
        shop["shop_orders"], shop["order_lines"], shop["subscription_actions"], cut
    )
    location = f"{resolve_output_location(spark, output)}/cross_sell_propensity"
    return publish_scores(
        scored, location, "buy_probability", *outcome_to_counts("bought_b")
    )


def path_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict conversion probability for winback paths from ``cut`` on, training on earlier ones."""
    scored = score_paths(
        model_paths(extract_path_counts(Shop.from_folder(spark, data_dir))), cut
    )
    location = f"{resolve_output_location(spark, output)}/path_conversion_model"
    return publish_scores(
        scored,
        location,
        "conversion_probability",
        F.col("converted"),
        F.col("non_converted"),
    )
