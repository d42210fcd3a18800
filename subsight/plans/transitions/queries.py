"""Queries that compare each order with the customer's previous order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subsight.jobs.transition_marts import ClassifiedShop
from subsight.operators.orders import flags, products, reports, sequence, transitions
from subsight.operators.orders.flags import FLAGS_START_DATE
from subsight.plans.defaults import open_marts
from subsight.sources.scratch import materialize
from subsight.sources.shop import Shop


def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify variants sold as full-size original, full-size flavored or full-size family B."""
    return products.product_classes(Shop.from_folder(spark, data_dir)["order_lines"])


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically and link each to its previous order."""
    return sequence.build_order_sequence(
        Shop.from_folder(spark, data_dir)["shop_orders"]
    )


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order into its one-time and subscription product classes."""
    return _classified(spark, data_dir).baskets()


def tag_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each subscription edit with the class of the affected product."""
    return _classified(spark, data_dir).tagged_actions()


def order_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: date = FLAGS_START_DATE
) -> DataFrame:
    """Rebuild the table that flags each order as an upsell, downgrade or cross-sell."""
    return open_marts(spark, data_dir, output, since).table("order_flags")


def placed_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit timestamp of each upsell, downgrade and cross-sell on placed orders."""
    classified = _classified(spark, data_dir)
    return transitions.compute_placed_transition_times(
        classified.flags(), classified.tagged_actions()
    )


def pending_transition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct edits to pending orders, flagged with the transitions they would cause."""
    return _flag_pending_edits(spark, data_dir).distinct()


def pending_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upsells, downgrades and cross-sells on pending orders, with their timestamps."""
    return transitions.compute_pending_transition_times(
        _flag_pending_edits(spark, data_dir)
    )


def order_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: date = FLAGS_START_DATE
) -> DataFrame:
    """Rebuild the table of transitions and decision times for placed and pending orders."""
    return open_marts(spark, data_dir, output, since).table("order_transitions")


def order_transitions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date transitions by actual additions only; compare pending orders to their own prior order."""
    classified = _classified(spark, data_dir)
    orders = classified.shop["shop_orders"]
    baskets = materialize(classified.baskets(), "baskets")
    return transitions.build_order_transitions_strict(
        flags.order_flags(orders, baskets),
        classified.tagged_actions(),
        transitions.get_priors_from_orders(orders, baskets),
    )


def unpivot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per upsell, downgrade and cross-sell, with its decision time."""
    return transitions.unpivot_transitions(
        open_marts(spark, data_dir).table("order_transitions")
    )


def basket_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer migration between combinations of product classes."""
    classified = _classified(spark, data_dir)
    basket_pairs = flags.build_basket_pairs(
        classified.shop["shop_orders"], classified.baskets()
    )
    return reports.basket_migration_matrix(basket_pairs)


def monthly_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upsell, downgrade and cross-sell rates among repeat orders, by month and region."""
    classified = _classified(spark, data_dir)
    return reports.monthly_transition_rates(
        classified.flags(), classified.shop["shop_orders"]
    )


def _classified(spark: SparkSession, data_dir: str) -> ClassifiedShop:
    return ClassifiedShop(Shop.from_folder(spark, data_dir))


def _flag_pending_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = _classified(spark, data_dir)
    prior_orders = transitions.get_priors_from_flags(classified.flags())
    return transitions.flag_pending_transitions(
        classified.tagged_actions(), prior_orders
    )
