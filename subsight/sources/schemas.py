"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "shop_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "subscription_id": "bigint",
        "order_created_ts": "timestamp_ntz",
        "order_created_date": "date",
        "unified_region": "string",
        "sales_channel": "string",
        "is_winback_order": "boolean",
        "is_first_b_order": "boolean",
    },
    "order_lines": {
        "order_id": "bigint",
        "product_variant_id": "bigint",
        "line_item_purchase_type": "string",
        "flavor": "string",
        "is_qualified_product": "boolean",
        "is_a": "boolean",
        "is_b": "boolean",
        "is_full_size_a": "boolean",
        "is_full_size_b": "boolean",
    },
    "subscription_actions": {
        "customer_id": "bigint",
        "product_variant": "string",
        "action": "string",
        "order_type": "string",
        "action_created_ts": "timestamp_ntz",
        "order_id_adjusted": "bigint",
        "is_order_pending": "boolean",
        "prior_order_id": "bigint",
    },
    "identity_map": {
        "customer_id": "bigint",
        "person_id": "bigint",
    },
    "web_touches": {
        "person_id": "bigint",
        "event_occurred_ts": "timestamp_ntz",
        "event_occurred_date": "date",
        "attribution_source_sk": "string",
        "order_id": "bigint",
        "received_ts": "timestamp_ntz",
    },
    "attribution_sources": {
        "attribution_source_sk": "string",
        "marketing_channel": "string",
    },
    "order_paths": {
        "order_id": "bigint",
        "mta_order_type": "string",
        "unified_attribution_key_touchpoints": "string",
        "marketing_channel_touchpoints": "string",
        "loaded_date": "date",
    },
    "open_paths": {
        "person_id": "bigint",
        "last_touch_date": "date",
        "unified_attribution_key_touchpoints": "string",
        "marketing_channel_touchpoints": "string",
        "loaded_date": "date",
    },
    "campaign_paths": {
        "journey_id": "bigint",
        "order_date": "date",
        "region": "string",
        "mta_order_type": "string",
        "campaign_touchpoints": "string",
        "is_converted": "boolean",
    },
    "status_history": {
        "subscription_id": "bigint",
        "customer_id": "bigint",
        "status": "string",
        "start_date": "date",
        "end_date": "date",
        "region": "string",
        "loaded_date": "date",
    },
    "credit_target": {
        "order_date": "date",
        "region": "string",
        "mta_order_type": "string",
        "unified_attribution_key": "string",
        "markov_conversions": "double",
        "first_touch_conversions": "double",
        "last_touch_conversions": "double",
        "linear_touch_conversions": "double",
        "last_updated": "date",
    },
}

# Optional input tables. Each is validated by the only job that reads it.
OPTIONAL_TABLES = ("campaign_paths",)


class SchemaError(ValueError):
    """Raised when a table is missing or does not match its expected schema."""


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table``, or raise listing all missing or mistyped ones."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in SCHEMAS[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.select(*SCHEMAS[table])
