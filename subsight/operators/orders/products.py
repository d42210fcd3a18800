"""Derive product classes and families from order lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.logic import is_true
from subsight.operators.orders.rules import PURCHASE_MODES

# Order line values for free gifts, the base flavor, and the flavors that count as an upsell.
FREE_GIFT = "Free Gift"
ORIGINAL_FLAVOR = "Original"
PREMIUM_FLAVORS = ("Citrus", "Tropical", "Berry")

# Map each class or family to its flag column in the product map.
PRODUCT_CLASSES = {
    "original": "is_original",
    "flavor": "is_flavor",
    "b": "is_full_size_b",
}
PRODUCT_FAMILIES = {"a": "is_a", "b": "is_b"}


def product_classes(
    lines: DataFrame, premium_flavors: Sequence[str] = PREMIUM_FLAVORS
) -> DataFrame:
    """Return the full-size class flags of each variant sold. Conflicting lines yield multiple rows."""
    is_full_size_a = F.col("is_full_size_a")
    flavor = F.coalesce("flavor", F.lit(ORIGINAL_FLAVOR))
    return (
        lines.filter(F.col("is_qualified_product") & _is_paid())
        .select(
            "product_variant_id",
            is_true(is_full_size_a & (flavor == ORIGINAL_FLAVOR)).alias("is_original"),
            is_true(is_full_size_a & flavor.isin(*premium_flavors)).alias("is_flavor"),
            "is_full_size_b",
        )
        .distinct()
    )


def product_families(lines: DataFrame) -> DataFrame:
    """Return the family flags of each variant. Variants used as free gifts also get an all-false row."""
    flag_columns = [
        is_true(_is_paid() & cond).alias(PRODUCT_FAMILIES[f])
        for f, cond in _build_family_conditions().items()
    ]
    return lines.select("product_variant_id", *flag_columns).distinct()


def build_order_baskets(lines: DataFrame, class_map: DataFrame) -> DataFrame:
    """Flag the product classes present, by purchase mode, in each order with a qualified line."""
    classified_lines = (
        lines.filter("is_qualified_product")
        .select("order_id", "product_variant_id", "line_item_purchase_type")
        .join(class_map, "product_variant_id", "left")
    )
    return _aggregate_product_flags(
        classified_lines, {name: F.col(flag) for name, flag in PRODUCT_CLASSES.items()}
    )


def flag_order_families(lines: DataFrame) -> DataFrame:
    """Flag the product families present, by purchase mode, for each order in ``lines``."""
    return _aggregate_product_flags(
        lines, {f"has_{f}": cond for f, cond in _build_family_conditions().items()}
    )


def tag_actions(
    actions: DataFrame,
    product_map: DataFrame,
    product_flags: Mapping[str, str] = PRODUCT_CLASSES,
) -> DataFrame:
    """Tag subscription edits with a ``<product>_action`` column per product, null if unaffected.

    Edits store the variant as a string, which must match the variant id exactly. The left join
    returns one row per match in ``product_map``, or a single row if the edit has no match.
    """
    join_condition = F.col("product_variant") == F.col("product_variant_id").cast(
        "string"
    )
    return actions.join(product_map, join_condition, "left").select(
        "customer_id",
        "action_created_ts",
        "order_type",
        "order_id_adjusted",
        "is_order_pending",
        "prior_order_id",
        *[
            F.when(F.col(flag), F.col("action")).alias(f"{product}_action")
            for product, flag in product_flags.items()
        ],
    )


def _is_paid() -> Column:
    return F.col("line_item_purchase_type") != FREE_GIFT


def _build_family_conditions() -> dict[str, Column]:
    return {"a": F.col("is_a") & F.col("is_qualified_product"), "b": F.col("is_b")}


def _aggregate_product_flags(
    lines: DataFrame, product_conditions: Mapping[str, Column]
) -> DataFrame:
    purchase_type = F.col("line_item_purchase_type")
    return lines.groupBy("order_id").agg(
        *[
            F.bool_or(is_true(cond & (purchase_type == mode.on_lines))).alias(
                f"{name}_{mode.name}"
            )
            for name, cond in product_conditions.items()
            for mode in PURCHASE_MODES
        ]
    )
