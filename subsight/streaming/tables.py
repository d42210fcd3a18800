"""Incrementally maintained live tables. Each accepts any stream with an input table's schema.

Static inputs are prepared once, when a table is opened. ``compact_every`` is the number of batches,
or of batch ranges, whose changes are compacted into one directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.logic import all_not_null, sum_columns
from subsight.operators.attribution import extract, last_touch
from subsight.operators.attribution.windows import (
    ORDER_KEYS,
    TOUCH_COLUMNS,
    DecisionWindows,
)
from subsight.operators.orders import portfolio, products
from subsight.operators.retention.islands import (
    filter_active_windows,
    merge_into_islands,
)
from subsight.sources.scratch import materialize
from subsight.streaming.change_log import COMPACTION_INTERVAL, ChangeLog, ReduceFunction
from subsight.streaming.live_table import LiveTable, create_foreach_batch_table


def live_daily_touches(
    touches: DataFrame, location: str, compact_every: int = COMPACTION_INTERVAL
) -> LiveTable:
    """Maintain the latest touch timestamp and event count per person, source and day."""

    def aggregate_daily_touches(rows: DataFrame) -> DataFrame:
        return rows.groupBy(
            "person_id", "attribution_source_sk", "event_occurred_date"
        ).agg(
            F.max("event_occurred_ts").alias("event_occurred_ts"),
            *sum_columns("delivered_rows"),
        )

    events = touches.filter(all_not_null("person_id", "event_occurred_ts")).select(
        *TOUCH_COLUMNS, F.lit(1).alias("delivered_rows")
    )
    return _create_reduced_table(
        events, location, aggregate_daily_touches, "event_occurred_date", compact_every
    )


def live_islands(
    history: DataFrame, location: str, compact_every: int = COMPACTION_INTERVAL
) -> LiveTable:
    """Maintain activity islands per customer. Late windows can extend, precede or merge them."""
    windows = filter_active_windows(history)
    return _create_reduced_table(
        windows, location, merge_into_islands, "customer_id", compact_every
    )


def live_converting_paths(
    order_paths: DataFrame,
    orders: DataFrame,
    location: str,
    compact_every: int = COMPACTION_INTERVAL,
) -> LiveTable:
    """Count distinct converting orders per day, region, order type and path.

    Conversions are logged alongside the counts to deduplicate them across batches.
    """

    def sum_conversions(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*extract.PATH_COLUMNS).agg(*sum_columns("converted"))

    spark = orders.sparkSession
    attributed_orders = materialize(
        extract.attributed_orders(orders), "attributed-orders"
    )
    seen_log = ChangeLog(
        spark, f"{location}/seen", _passthrough, "order_date", compact_every
    )
    count_log = ChangeLog(
        spark, f"{location}/data", sum_conversions, "order_date", compact_every
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        conversions = extract.extract_attributed_paths(batch_df).join(
            attributed_orders, "order_id"
        )
        new_conversions = seen_log.append_new(
            batch_id, materialize(conversions, "conversions")
        )
        count_log.append(batch_id, extract.count_conversions(new_conversions))

    return create_foreach_batch_table(
        order_paths, location, process_batch, count_log.read
    )


def live_cross_sell_alerts(
    actions: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    location: str,
    compact_every: int = COMPACTION_INTERVAL,
) -> LiveTable:
    """Emit one alert per pending-order edit that adds a product family new to the customer."""
    families = materialize(products.product_families(lines), "product-families")
    first_purchases = materialize(
        portfolio.family_debuts(orders, lines), "family-debuts"
    )
    alert_log = ChangeLog(
        actions.sparkSession,
        f"{location}/data",
        _passthrough,
        "action_created_ts",
        compact_every,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        tagged_actions = products.tag_actions(
            batch_df, families, products.PRODUCT_FAMILIES
        )
        alerts = portfolio.cross_sell_alerts(tagged_actions, first_purchases)
        alert_log.append_new(batch_id, materialize(alerts, "alerts"))

    return create_foreach_batch_table(actions, location, process_batch, alert_log.read)


def live_credited_touches(
    touches: DataFrame,
    transitions: DataFrame,
    identity: DataFrame,
    sources: DataFrame,
    location: str,
    compact_every: int = COMPACTION_INTERVAL,
) -> LiveTable:
    """Maintain each order's last non-Direct touch. Only a higher-ranked touch replaces it."""

    def select_top_ranked_touches(candidates: DataFrame) -> DataFrame:
        top_touch = F.min_by(
            F.struct(*candidates.columns), last_touch.touch_rank()
        ).alias("winner")
        return candidates.groupBy(*ORDER_KEYS).agg(top_touch).select("winner.*")

    order_windows = last_touch.select_order_windows(transitions)
    windows = DecisionWindows.of(
        order_windows, "max_action_timestamp", identity
    ).stored()
    touch_log = ChangeLog(
        touches.sparkSession,
        f"{location}/data",
        select_top_ranked_touches,
        "customer_id",
        compact_every,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        flagged_df = last_touch.flag_marketing_touches(batch_df, sources)
        credited_df = last_touch.select_credited_touches(
            windows, ORDER_KEYS, flagged_df
        )
        touch_log.append(
            batch_id, credited_df.select(*ORDER_KEYS, *TOUCH_COLUMNS, "is_marketing")
        )

    return create_foreach_batch_table(
        touches.select(*TOUCH_COLUMNS),
        location,
        process_batch,
        lambda: touch_log.read().drop("is_marketing"),
    )


def _create_reduced_table(
    stream: DataFrame,
    location: str,
    reduce_fn: ReduceFunction,
    cluster_by: str,
    compact_every: int,
) -> LiveTable:
    """Create a live table that incrementally aggregates the whole stream with ``reduce_fn``."""
    log = ChangeLog(
        stream.sparkSession, f"{location}/data", reduce_fn, cluster_by, compact_every
    )
    return create_foreach_batch_table(
        stream,
        location,
        lambda batch_id, batch_df: log.append(batch_id, reduce_fn(batch_df)),
        log.read,
    )


def _passthrough(rows: DataFrame) -> DataFrame:
    return rows
