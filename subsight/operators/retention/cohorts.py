"""Subscriber cohort retention and survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month, calendar_months_between
from subsight.functions.logic import is_true
from subsight.operators.core.intervals import cumulative_sum, fill_missing_periods
from subsight.operators.retention.subscriptions import ACQUIRED, build_boundary_events


def compute_cohort_retention(islands: DataFrame, as_of: date) -> DataFrame:
    """Compute month-end retention for each monthly cohort of new subscribers.

    ``active_customers`` includes reactivated customers; ``never_churned`` does not. Customers are
    assigned to the region of their first island.
    """
    cohort_keys = ("cohort_month", "region")
    # A customer has at most one island per calendar day, so window partitions stay small.
    customer_window = Window.partitionBy("customer_id").orderBy("island_number")
    cohort_islands = islands.withColumns(
        {
            "cohort_month": trunc_to_month(F.first("start_date").over(customer_window)),
            "region": F.first("region").over(customer_window),
        }
    )
    is_acquisition = F.col("flow") == ACQUIRED
    is_first_island = F.col("island_number") == 1
    delta = F.when(is_acquisition, 1).otherwise(-1)
    monthly_deltas = (
        build_boundary_events(cohort_islands, [*cohort_keys, "island_number"])
        .groupBy(*cohort_keys, trunc_to_month("flow_date").alias("month"))
        .agg(
            F.count_if(is_acquisition & is_first_island).alias("cohort_size"),
            F.sum(delta).alias("active_customers"),
            F.sum(F.when(is_first_island, delta).otherwise(0)).alias("never_churned"),
        )
    )
    cumulative_columns = ("cohort_size", "active_customers", "never_churned")
    return (
        fill_missing_periods(
            monthly_deltas, cohort_keys, "month", "month", trunc_to_month(F.lit(as_of))
        )
        .select(
            *cohort_keys,
            calendar_months_between("cohort_month", "month").alias("months_since"),
            *[
                cumulative_sum(name, cohort_keys, "month").alias(name)
                for name in cumulative_columns
            ],
        )
        .withColumn("retention_rate", F.col("active_customers") / F.col("cohort_size"))
    )


def compute_survival_curves(islands: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier survival by duration in days, per region, for first and later islands.

    Islands still open on ``as_of`` are right-censored: they count as at risk only up to their
    observed duration.
    """
    curve_keys = ("region", "island_kind")
    has_ended = is_true(F.col("end_date") <= as_of)
    outcome_counts = (
        islands.filter(F.col("start_date") <= as_of)
        .groupBy(
            "region",
            F.when(F.col("island_number") == 1, "new")
            .otherwise("returning")
            .alias("island_kind"),
            F.datediff(F.least("end_date", F.lit(as_of)), "start_date").alias(
                "duration_days"
            ),
        )
        .agg(
            F.count_if(has_ended).alias("churned"),
            F.count_if(~has_ended).alias("censored"),
        )
    )
    curve_window = Window.partitionBy(*curve_keys)
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        curve_window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk"))
    return outcome_counts.select(
        *curve_keys, "duration_days", at_risk.alias("at_risk"), "churned", "censored"
    ).withColumn("survival", survival.over(curve_window.orderBy("duration_days")))
