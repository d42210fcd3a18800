"""Monthly churn propensity for subscribers who are active at the start of the month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.models.features import (
    EDIT_SIGNALS,
    ORDER_SIGNALS,
    to_activity,
    edit_activity,
    order_activity,
    with_features,
)
from subsight.models.logistic import fit_logistic, outcome_to_counts
from subsight.operators.retention.islands import active_islands, island_months
from subsight.sources.scratch import materialize

STATUS_SIGNALS = ("ACTIVE", "PAUSED", "CANCELLED", "PAYMENT_FAILED")


def score_churn(
    history: DataFrame, orders: DataFrame, actions: DataFrame, month: date
) -> DataFrame:
    """Train on the opening subscribers of all earlier months, and score those of ``month``.

    Features use only data known at the start of each month. An island's region is excluded because
    its later windows can change it. The ``churned`` label is returned for evaluation.
    """
    month = month.replace(day=1)
    samples = (
        island_months(active_islands(history), as_of=month)
        .filter("is_opening")
        .select("customer_id", "month", "island_number", "tenure_days", "is_churned")
    )
    events = (
        order_activity(orders)
        .unionByName(edit_activity(actions))
        .unionByName(to_activity(history, "start_date", F.col("status")))
    )
    signals = (*ORDER_SIGNALS, *EDIT_SIGNALS, *STATUS_SIGNALS)
    extra_cols = [F.col("tenure_days"), F.col("island_number")]
    features_df = materialize(
        with_features(samples, events, signals, extra_cols), "churn-cases"
    )
    model = fit_logistic(
        features_df.filter(F.col("month") < month), *outcome_to_counts("is_churned")
    )
    return features_df.filter(F.col("month") == month).select(
        "customer_id",
        "tenure_days",
        F.col("is_churned").alias("churned"),
        model.probability().alias("churn_probability"),
    )
