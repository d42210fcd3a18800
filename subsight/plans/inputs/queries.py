"""Queries that validate the input tables before any model runs."""

from pyspark.sql import DataFrame, SparkSession

from subsight.operators.quality import profile_columns
from subsight.sources.schemas import OPTIONAL_TABLES, SCHEMAS
from subsight.sources.shop import Shop


def source_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema of each required table, and count rows, nulls and empty strings."""
    shop = Shop.from_folder(spark, data_dir)
    return profile_columns(
        {name: shop[name] for name in SCHEMAS if name not in OPTIONAL_TABLES}
    )
