"""Build the order flag, transition and last-touch attribution marts from order lines."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.paths import DIRECT
from subsight.operators.attribution import last_touch
from subsight.operators.attribution.identity import filter_buyer_links
from subsight.operators.orders import products
from subsight.operators.orders.flags import FLAGS_START_DATE, order_flags
from subsight.operators.orders.transitions import order_transitions, unpivot_transitions
from subsight.sources.files import read_text_file, write_text_file
from subsight.sources.scratch import materialize, scratch_scope
from subsight.sources.shop import Shop
from subsight.sources.tables import rebuild_table

log = logging.getLogger(__name__)

# Published tables, in dependency order.
MART_TABLES = (
    "order_flags",
    "order_transitions",
    "last_non_direct_by_order",
    "last_non_direct_by_action",
)


class ClassifiedShop:
    """A shop's orders and edits tagged by product class. The class lookup is computed only once."""

    def __init__(self, shop: Shop):
        self.shop = shop

    def baskets(self) -> DataFrame:
        """Return each order's product classes by purchase mode."""
        return products.build_order_baskets(self.shop["order_lines"], self._classes)

    def tagged_actions(self) -> DataFrame:
        """Return subscription edits tagged with their action type for each product class."""
        return products.tag_actions(self.shop["subscription_actions"], self._classes)

    def flags(self, since: date = FLAGS_START_DATE) -> DataFrame:
        """Flag each order's transitions relative to the previous order."""
        return order_flags(self.shop["shop_orders"], self.baskets(), since)

    @cached_property
    def _classes(self) -> DataFrame:
        # Materialize this small lookup so the optimizer has accurate size statistics for joins.
        classes = products.product_classes(self.shop["order_lines"])
        return materialize(classes, "product-classes", scoped=False)


class LastTouchInputs(NamedTuple):
    """Leading positional arguments shared by the last-touch operators."""

    decisions: DataFrame
    identity: DataFrame
    touches: DataFrame
    sources: DataFrame


class TransitionMarts:
    """Builds one run's marts under ``output`` on demand, writing upstream dependencies first.

    Each table gets a completion marker containing ``run_id``. Rerunning with the same id skips
    completed tables and writes the rest; a new id (the default) rebuilds them all.
    """

    def __init__(
        self,
        shop: Shop,
        output: str,
        since: date = FLAGS_START_DATE,
        run_id: str | None = None,
        direct: str = DIRECT,
    ):
        self.shop = shop
        self._classified = ClassifiedShop(shop)
        self._output = output
        self._since = since
        self._direct = direct
        self._stamp = f"{run_id or uuid4().hex} since {since}, direct {direct!r}"

    def rebuild(self, through: str = MART_TABLES[-1]) -> dict[str, DataFrame]:
        """Build this run's marts up to and including ``through`` and return them keyed by name."""
        table_names = MART_TABLES[: MART_TABLES.index(through) + 1]
        return {name: self.table(name) for name in table_names}

    def table(self, name: str) -> DataFrame:
        """Read one of the ``MART_TABLES``, building it first if this run has not completed it."""
        spark = self.shop.spark
        location = f"{self._output}/{name}"
        if read_text_file(spark, self._stamp_note(name)) == self._stamp:
            return spark.read.parquet(location)
        # Invalidate this table and all later ones so none looks complete if the write fails.
        for marker_path in map(
            self._stamp_note, reversed(MART_TABLES[MART_TABLES.index(name) :])
        ):
            if read_text_file(spark, marker_path):
                write_text_file(spark, marker_path, "")
        with scratch_scope(spark):
            published = rebuild_table(self._compute(name), location)
        write_text_file(spark, self._stamp_note(name), self._stamp)
        log.info("rebuilt %s", location)
        return published

    def order_credit_inputs(self) -> LastTouchInputs:
        """Return the inputs for order-level last-touch attribution."""
        return LastTouchInputs(
            self.table("order_transitions"),
            self.shop["identity_map"],
            self.shop["web_touches"],
            self.shop["attribution_sources"],
        )

    def action_credit_inputs(self) -> LastTouchInputs:
        """Return the inputs for action-level attribution, limited to customers with an order."""
        order_inputs = self.order_credit_inputs()
        return order_inputs._replace(
            decisions=unpivot_transitions(order_inputs.decisions),
            identity=filter_buyer_links(
                order_inputs.identity, self.shop["shop_orders"]
            ),
        )

    def _compute(self, name: str) -> DataFrame:
        match name:
            case "order_flags":
                return self._classified.flags(self._since)
            case "order_transitions":
                flags = self.table("order_flags")
                return order_transitions(flags, self._classified.tagged_actions())
            case "last_non_direct_by_order":
                inputs = self.order_credit_inputs()
                return last_touch.last_non_direct_by_order(*inputs, self._direct)
            case "last_non_direct_by_action":
                inputs = self.action_credit_inputs()
                return last_touch.last_non_direct_by_action(*inputs, self._direct)
        raise ValueError(f"the table must be one of {MART_TABLES}, not {name!r}")

    def _stamp_note(self, name: str) -> str:
        return f"{self._output}/{name}/_completed_run"


def summarize_marts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct order and customer counts, and latest order time."""
    return reduce(
        DataFrame.unionByName,
        (
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct("order_id").alias("order_count"),
                F.count_distinct("customer_id").alias("customer_count"),
                F.max("order_created_ts").alias("latest_order_ts"),
            )
            for name, df in tables.items()
        ),
    )
