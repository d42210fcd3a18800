"""The shop's input tables, each validated against its declared schema on first access."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Self
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.session import enable_skew_join_optimization
from subsight.sources.schemas import SchemaError, enforce_schema


class Shop:
    """Lazily loaded input tables, accessed by name: ``shop["order_lines"]``.

    ``loader`` maps a table name to a DataFrame, so any Spark connector can be used as the source.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Self:
        """Load tables from ``<folder>/<table>.<format>``. The format must be self-describing."""
        return cls(
            spark,
            lambda table: spark.read.load(
                f"{folder}/{table}.{file_format}", file_format
            ),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Self:
        """Load tables from ``<namespace>.<table>``. The namespace may include a catalog."""
        return cls(spark, lambda table: spark.table(f"{namespace}.{table}"))

    @classmethod
    def from_tables(cls, spark: SparkSession, catalog_names: Mapping[str, str]) -> Self:
        """Load tables by their mapped catalog names. Unmapped tables use their own name."""
        return cls(spark, lambda table: spark.table(catalog_names.get(table, table)))

    @contextmanager
    def as_views(self, tables: Iterable[str]) -> Iterator[dict[str, str]]:
        """Register tables as temp views until the block exits, yielding view names by table."""
        view_names = {table: f"{table}_{uuid4().hex}" for table in tables}
        try:
            for table, view_name in view_names.items():
                self[table].createTempView(view_name)
            yield view_names
        finally:
            for view_name in view_names.values():
                self.spark.catalog.dropTempView(view_name)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            try:
                df = self._load(table)
            except AnalysisException as error:
                raise SchemaError(
                    f"table {table} cannot be read: {error.getMessage()}"
                ) from error
            self._opened[table] = enforce_schema(df, table)
        return self._opened[table]

    def as_loaded_on(self, as_of: date) -> Self:
        """Return a snapshot as of the given date. Tables without ``loaded_date`` are unfiltered."""

        def load_snapshot(table: str) -> DataFrame:
            df = self[table]
            if "loaded_date" not in df.columns:
                return df
            return df.filter(F.col("loaded_date") <= as_of)

        return type(self)(self.spark, load_snapshot)
