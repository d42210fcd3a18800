"""Registry of live tables by name, each connected to the static shop tables it needs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from subsight.jobs.transition_marts import TransitionMarts
from subsight.sources.scratch import new_scratch_folder
from subsight.sources.shop import Shop
from subsight.streaming import tables
from subsight.streaming.live_table import LiveTable


@dataclass(frozen=True)
class Feed:
    """A live table's source table and factory, ``connect(shop, stream, location, compact_every)``."""

    source: str
    connect: Callable[[Shop, DataFrame, str, int], LiveTable]


def _connect_daily_touches(
    _: Shop, stream: DataFrame, location: str, compact_every: int
) -> LiveTable:
    return tables.live_daily_touches(stream, location, compact_every)


def _connect_credited_touches(
    shop: Shop, stream: DataFrame, location: str, compact_every: int
) -> LiveTable:
    marts = TransitionMarts(shop, new_scratch_folder(shop.spark, "marts"))
    static_tables = (
        marts.table("order_transitions"),
        shop["identity_map"],
        shop["attribution_sources"],
    )
    return tables.live_credited_touches(stream, *static_tables, location, compact_every)


def _connect_cross_sell_alerts(
    shop: Shop, stream: DataFrame, location: str, compact_every: int
) -> LiveTable:
    orders = shop["shop_orders"]
    lines = shop["order_lines"]
    return tables.live_cross_sell_alerts(stream, orders, lines, location, compact_every)


def _connect_converting_paths(
    shop: Shop, stream: DataFrame, location: str, compact_every: int
) -> LiveTable:
    return tables.live_converting_paths(
        stream, shop["shop_orders"], location, compact_every
    )


def _connect_active_islands(
    _: Shop, stream: DataFrame, location: str, compact_every: int
) -> LiveTable:
    return tables.live_islands(stream, location, compact_every)


FEEDS = {
    "daily_touches": Feed("web_touches", _connect_daily_touches),
    "credited_touches": Feed("web_touches", _connect_credited_touches),
    "cross_sell_alerts": Feed("subscription_actions", _connect_cross_sell_alerts),
    "converting_paths": Feed("order_paths", _connect_converting_paths),
    "active_islands": Feed("status_history", _connect_active_islands),
}
