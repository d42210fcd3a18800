"""Queries on customer portfolios of product families."""

from pyspark.sql import DataFrame, SparkSession

from subsight.functions.paths import DIRECT
from subsight.jobs.portfolio_marts import (
    PORTFOLIO_INPUTS,
    get_edits_by_family,
    rebuild_portfolio_marts,
)
from subsight.jobs.transition_marts import ClassifiedShop
from subsight.operators.orders import portfolio, products, reports, sequence
from subsight.plans.defaults import resolve_output_location
from subsight.sources.scratch import materialize
from subsight.sources.shop import Shop


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the variants sold as family A or family B."""
    return products.product_families(Shop.from_folder(spark, data_dir)["order_lines"])


def customer_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's families, previously purchased families and first cross-sell flags."""
    return _build_portfolios(Shop.from_folder(spark, data_dir))


def first_family_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order per family and the time to that order."""
    shop = Shop.from_folder(spark, data_dir)
    return portfolio.first_family_orders(shop["shop_orders"], shop["order_lines"])


def actions_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each non-pending edit to the customer's two consecutive orders it falls between."""
    shop = Shop.from_folder(spark, data_dir)
    orders = sequence.build_order_sequence(shop["shop_orders"]).select(
        *sequence.ORDER_AND_PRIOR_COLUMNS
    )
    return portfolio.match_actions_to_orders(orders, get_edits_by_family(shop))


def placed_cross_sell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-sell timestamps for placed orders from the edits since the previous order."""
    shop = Shop.from_folder(spark, data_dir)
    return portfolio.compute_placed_cross_sell_times(
        _build_portfolios(shop), get_edits_by_family(shop)
    )


def portfolio_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each customer's latest pending edits to their last prior order and portfolio."""
    shop = Shop.from_folder(spark, data_dir)
    return portfolio.join_portfolio_as_of(
        _materialize_portfolios(shop), get_edits_by_family(shop)
    )


def pending_cross_sell_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pending edit that adds a family, with its cross-sell flags."""
    return portfolio.flag_pending_cross_sells(
        portfolio_as_of(spark, data_dir)
    ).distinct()


def pending_cross_sell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timestamps for pending orders that add a new family to a portfolio with the other."""
    shop = Shop.from_folder(spark, data_dir)
    return portfolio.compute_pending_cross_sell_times(
        _materialize_portfolios(shop), get_edits_by_family(shop)
    )


def portfolio_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cross-sells in placed and pending orders based on all prior purchases."""
    shop = Shop.from_folder(spark, data_dir)
    return portfolio.portfolio_cross_sell(
        _materialize_portfolios(shop), get_edits_by_family(shop)
    )


def portfolio_cross_sell_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date cross-sells only by a matching edit, evaluating each pending edit as of its timestamp."""
    shop = Shop.from_folder(spark, data_dir)
    edits = get_edits_by_family(shop)
    return portfolio.portfolio_cross_sell(
        _materialize_portfolios(shop), edits, strict=True
    )


def portfolio_cross_sell_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    direct_label: str = DIRECT
) -> DataFrame:
    """Rebuild the portfolio tables and attribute each cross-sell to a marketing touch.

    The job reads its inputs by catalog name, so the tables are registered as views while it runs.
    """
    with Shop.from_folder(spark, data_dir).as_views(PORTFOLIO_INPUTS) as view_names:
        shop = Shop.from_tables(spark, view_names)
        return rebuild_portfolio_marts(
            shop, resolve_output_location(spark, output), direct_label
        )


def cross_sell_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly agreement between the previous-order and portfolio cross-sell definitions."""
    shop = Shop.from_folder(spark, data_dir)
    return reports.cross_sell_definition_gap(
        ClassifiedShop(shop).flags(), _build_portfolios(shop)
    )


def _build_portfolios(shop: Shop) -> DataFrame:
    return portfolio.customer_portfolios(shop["shop_orders"], shop["order_lines"])


def _materialize_portfolios(shop: Shop) -> DataFrame:
    return materialize(_build_portfolios(shop), "portfolios")
