"""Conversion propensity for winback journeys, based on the channels in each path."""

from datetime import date

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.logic import sum_columns
from subsight.functions.paths import split_path
from subsight.models.logistic import fit_logistic
from subsight.operators.attribution.extract import WINBACK
from subsight.sources.scratch import materialize


def score_paths(model_paths: DataFrame, cutoff: date) -> DataFrame:
    """Train on winback journeys before ``cutoff``, and score each distinct path on or after it.

    Journeys with a null region are excluded: only conversions can lack one, so they would bias the
    model. Each channel seen in training gets its own weight, and unseen channels are ignored.
    Outcome counts for the held-out paths are returned for evaluation.
    """
    counts = (
        model_paths.filter(
            (F.col("mta_order_type") == WINBACK) & F.col("region").isNotNull()
        )
        .groupBy("model_path", (F.col("order_date") >= cutoff).alias("is_held_out"))
        .agg(*sum_columns("converted", "non_converted"))
    )
    paths = materialize(counts, "path-cases").withColumn(
        "touches", split_path(F.col("model_path"))
    )
    channels = (
        paths.filter(~F.col("is_held_out")).select(F.explode("touches")).distinct()
    )
    # The collected vocabulary has just one entry per model weight. Spark rejects an empty one.
    vocabulary = sorted(channel for (channel,) in channels.collect()) or [""]
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, "touches", "features", binary=True
    )
    features_df = encoder.transform(paths)
    model = fit_logistic(
        features_df.filter(~F.col("is_held_out")),
        F.col("converted"),
        F.col("non_converted"),
    )
    return features_df.filter("is_held_out").select(
        "model_path",
        "converted",
        "non_converted",
        model.probability().alias("conversion_probability"),
    )
