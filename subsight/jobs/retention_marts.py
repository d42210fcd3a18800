"""Build the two customer-level tables for the subscriber reports, always as a full refresh."""

from datetime import date

from pyspark.sql import DataFrame

from subsight.operators.retention.islands import (
    VALIDATED_FROM,
    active_islands,
    island_months,
)
from subsight.sources.shop import Shop
from subsight.sources.tables import rebuild_table


def rebuild_islands(shop: Shop, output: str) -> DataFrame:
    """Rebuild ``<output>/active_islands`` and read it back."""
    return rebuild_table(
        active_islands(shop["status_history"]), f"{output}/active_islands"
    )


def rebuild_island_months(
    shop: Shop, output: str, as_of: date, validated_from: date = VALIDATED_FROM
) -> DataFrame:
    """Rebuild the islands table, then rebuild ``<output>/island_months`` and read it back."""
    months = island_months(rebuild_islands(shop, output), as_of, validated_from)
    return rebuild_table(months, f"{output}/island_months")
