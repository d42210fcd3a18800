"""Build the portfolio, cross-sell and cross-sell attribution marts from order lines."""

from pyspark.sql import DataFrame

from subsight.functions.paths import DIRECT
from subsight.operators.attribution.last_touch import (
    ACTION_KEYS,
    flag_marketing_touches,
    select_credited_touches,
)
from subsight.operators.attribution.windows import DecisionWindows
from subsight.operators.orders import portfolio, products
from subsight.operators.orders.rules import PORTFOLIO_RULES
from subsight.operators.orders.transitions import unpivot_transitions
from subsight.sources.scratch import materialize, scratch_scope
from subsight.sources.shop import Shop
from subsight.sources.tables import rebuild_table

PORTFOLIO_INPUTS = (
    "shop_orders",
    "order_lines",
    "subscription_actions",
    "identity_map",
    "web_touches",
    "attribution_sources",
)
# A transition can appear once for a placed order, and once per possible prior order while pending.
_PORTFOLIO_CHANGE_COLUMNS = (*ACTION_KEYS, "is_order_pending", "prior_order_id")


def get_edits_by_family(shop: Shop) -> DataFrame:
    """Return subscription edits tagged with their action type for each product family."""
    families = materialize(
        products.product_families(shop["order_lines"]), "product-families"
    )
    return products.tag_actions(
        shop["subscription_actions"], families, products.PRODUCT_FAMILIES
    )


def rebuild_portfolio_marts(shop: Shop, output: str, direct: str = DIRECT) -> DataFrame:
    """Rebuild three tables under ``output`` in dependency order and return the last.

    The tables are ``customer_portfolios``, ``portfolio_cross_sell`` and
    ``portfolio_cross_sell_attribution``, which attributes each first-time adoption of a product
    family to the last non-Direct touch before it. All inputs are validated before any write.
    """
    orders, lines, _, identity, touches, sources = (
        shop[name] for name in PORTFOLIO_INPUTS
    )
    with scratch_scope(shop.spark):
        portfolios = rebuild_table(
            portfolio.customer_portfolios(orders, lines),
            f"{output}/customer_portfolios",
        )
        cross_sells = rebuild_table(
            portfolio.portfolio_cross_sell(portfolios, get_edits_by_family(shop)),
            f"{output}/portfolio_cross_sell",
        )
        transitions = unpivot_transitions(cross_sells, PORTFOLIO_RULES)
        windows = DecisionWindows.of(transitions, "action_ts", identity)
        credited_touches = select_credited_touches(
            windows,
            _PORTFOLIO_CHANGE_COLUMNS,
            flag_marketing_touches(touches, sources, direct),
        )
        return rebuild_table(
            credited_touches.drop("is_marketing"),
            f"{output}/portfolio_cross_sell_attribution",
        )
