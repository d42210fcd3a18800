"""Publish model scores along with their evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame

from subsight.models.logistic import evaluate_scores
from subsight.sources.tables import rebuild_table

log = logging.getLogger(__name__)


def publish_scores(
    predictions: DataFrame,
    location: str,
    probability_col: str,
    positives: Column,
    negatives: Column,
) -> DataFrame:
    """Overwrite ``<location>/scores`` and ``<location>/quality``; return the published scores."""
    scores = rebuild_table(predictions, f"{location}/scores")
    metrics = evaluate_scores(scores, probability_col, positives, negatives)
    saved_metrics = rebuild_table(metrics, f"{location}/quality")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "held-out quality of %s: %s",
            probability_col,
            saved_metrics.first().asDict(),
        )
    return scores
