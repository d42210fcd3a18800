"""Training, scoring and evaluation for L2-regularized logistic regression."""

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.logic import sum_columns

# L2 penalty expressed as a sample count, so regularization weakens as the training set grows.
_PRIOR_CASES = 100
# Partial sums are merged in nondeterministic order, which perturbs the weights' last digits.
# Rounding keeps scores reproducible for the same input.
_WEIGHT_DECIMALS = 5
# Scores are rounded to this precision before ranking to bound the number of ROC curve points.
_RANK_DECIMALS = 5


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of an outcome's log-odds, with an intercept and one weight per feature."""

    intercept: float
    weights: tuple[float, ...] = ()

    def probability(self, features: str = "features") -> Column:
        """Return the predicted probability for a column of MLlib feature vectors."""
        log_odds = F.lit(self.intercept)
        if self.weights:
            weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
            vector = F.unwrap_udt(features)
            indices = F.coalesce(
                vector["indices"], F.transform(vector["values"], lambda _, i: i)
            )
            terms = F.zip_with(
                indices, vector["values"], lambda i, x: F.get(weights, i) * x
            )
            log_odds = F.aggregate(terms, log_odds, lambda acc, term: acc + term)
        return 1 / (1 + F.exp(-log_odds))


def fit_logistic(df: DataFrame, positives: Column, negatives: Column) -> LogisticModel:
    """Fit a model on ``features``, weighting each row by its positive and negative counts.

    If either class is missing, return an intercept-only model that predicts the smoothed base
    rate.
    """
    label_counts = F.create_map(F.lit(1.0), positives, F.lit(0.0), negatives)
    weighted_df = df.select(
        "features", F.explode(label_counts).alias("label", "weight")
    )
    n_pos, n_neg = (
        total or 0 for total in df.agg(F.sum(positives), F.sum(negatives)).first()
    )
    if not n_pos or not n_neg:
        return LogisticModel(math.log((n_pos + 1) / (n_neg + 1)))
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_CASES / (n_pos + n_neg),
        tol=1e-5,
    ).fit(weighted_df.filter(F.col("weight") > 0))
    return LogisticModel(
        round(model.intercept, _WEIGHT_DECIMALS),
        tuple(model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()),
    )


def outcome_to_counts(label_col: str) -> tuple[Column, Column]:
    """Convert a boolean label column to (positive, negative) counts, with one sample per row."""
    return F.col(label_col).cast("int"), (~F.col(label_col)).cast("int")


def evaluate_scores(
    predictions: DataFrame, probability_col: str, positives: Column, negatives: Column
) -> DataFrame:
    """Return one row of metrics: sample count, observed rate, mean probability and ROC AUC.

    AUC is the probability that a positive sample ranks above a negative one, counting ties as half.
    """
    counts_by_score = (
        predictions.withColumns({"hits": positives, "misses": negatives})
        .groupBy(F.round(probability_col, _RANK_DECIMALS).alias("score"))
        .agg(*sum_columns("hits", "misses"))
    )
    n_pos, n_neg = F.col("hits"), F.col("misses")
    negatives_below = F.sum(n_neg).over(Window.orderBy("score")) - n_neg / 2
    n_samples = F.sum(n_pos + n_neg)
    n_pairs = F.sum(n_pos).cast("double") * F.sum(n_neg)
    return counts_by_score.withColumn("outscored", negatives_below).agg(
        F.coalesce(n_samples, F.lit(0)).alias("cases"),
        F.try_divide(F.sum(n_pos), n_samples).alias("observed_rate"),
        F.try_divide(F.sum(F.col("score") * (n_pos + n_neg)), n_samples).alias(
            "mean_probability"
        ),
        F.try_divide(F.sum(n_pos * F.col("outscored")), n_pairs).alias("auc"),
    )
