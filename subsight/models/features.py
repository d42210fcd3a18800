"""Point-in-time features built from a customer's activity before the start of a given month.

The activity schema is ``customer_id``, ``day`` and ``signal`` (the event type).
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_month
from subsight.functions.logic import all_not_null

ORDER_SIGNALS = ("one_time_order", "subscription_order")
EDIT_SIGNALS = ("added", "removed", "quantity_changed", "skipped")

# Each signal is counted over two lookback windows: the previous month and all prior history.
_HORIZONS = {"last_month": -1, "ever": Window.unboundedPreceding}


def to_activity(df: DataFrame, event_time: Column | str, signal: Column) -> DataFrame:
    """Project a DataFrame with a ``customer_id`` column onto the activity schema."""
    return df.select(
        "customer_id", F.to_date(event_time).alias("day"), signal.alias("signal")
    )


def order_activity(orders: DataFrame) -> DataFrame:
    """Convert orders to activity events.

    Uses the later of the timestamp's date and the local business date, so an order only counts
    once both have passed.
    """
    one_time, subscription = ORDER_SIGNALS
    day = F.greatest(F.to_date("order_created_ts"), "order_created_date")
    signal = F.when(F.isnull("subscription_id"), one_time).otherwise(subscription)
    return to_activity(orders.filter(all_not_null("order_created_ts")), day, signal)


def edit_activity(actions: DataFrame) -> DataFrame:
    """Convert subscription edits to activity events.

    The pending flag is ignored because it is set retroactively and would leak future data.
    """
    return to_activity(actions, "action_created_ts", F.col("action"))


def with_features(
    samples: DataFrame,
    events: DataFrame,
    signals: Sequence[str],
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Add ``features`` to ``samples``, which must be unique on ``customer_id`` and ``month``.

    The vector holds ``log1p`` of the sample's non-negative ``extra_cols`` and of each signal's
    counts before the month. Events are pre-aggregated by month to bound the window size.
    """
    monthly_counts = (
        events.filter(
            all_not_null("customer_id", "day") & F.col("signal").isin(*signals)
        )
        .groupBy("customer_id", trunc_to_month("day").alias("month"))
        .agg(
            *[F.count_if(F.col("signal") == signal).alias(signal) for signal in signals]
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_number")
    counts = {
        f"{signal}_{lookback}": F.sum(signal).over(
            customer_window.rangeBetween(start, -1)
        )
        for signal in signals
        for lookback, start in _HORIZONS.items()
    }
    features = [
        F.log1p(F.coalesce(value, F.lit(0))) for value in (*extra_cols, *counts)
    ]
    return (
        samples.withColumn("is_case", F.lit(True))
        .unionByName(monthly_counts, allowMissingColumns=True)
        .withColumn("month_number", F.year("month") * 12 + F.month("month"))
        .withColumns(counts)
        .filter("is_case")
        .select(*samples.columns, array_to_vector(F.array(*features)).alias("features"))
    )
