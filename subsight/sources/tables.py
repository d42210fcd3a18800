"""Parquet output tables, written by full rebuild or partition-level merge."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subsight.sources.files import (
    REPLACED,
    new_draft,
    read_text_file,
    remove_owned_folder,
    replacing,
    list_subfolders,
    swap_in,
    write_text_file,
)
from subsight.sources.schemas import SchemaError

# Takes a table's existing rows and an incoming batch, and returns the replacement rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def rebuild_table(rows: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` with ``rows``, then read it back.

    The old table stays in place until the new one is complete.
    """
    with replacing(rows.sparkSession, location) as staging_dir:
        rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class PartitionedTable:
    """A single-writer Parquet table whose merges rewrite only the affected partitions.

    Plain Parquet has no transactions, so a merge writes the new partitions to a staging folder and
    then moves them into ``<location>/data``. If the move is interrupted, the next access to the
    table completes it without losing or duplicating rows.

    ``partition_by`` computes the partition value, stored in the ``partition_name`` column. It must
    have low cardinality (e.g. months) and be equal for rows that a merge needs to match.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_name: str,
        partition_by: Column,
    ):
        self.location = location
        self._spark = spark
        self._data = f"{location}/data"
        # Records the staging folder and new schema until the staged partitions are committed.
        self._pending_note = f"{location}/_pending.json"
        self._schema_note = f"{location}/_schema.json"
        self._partition_name = partition_name
        self._partition = F.coalesce(partition_by.cast("string"), F.lit("none"))

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been merged into the table."""
        self._move_pending_partitions()
        return bool(read_text_file(self._spark, self._schema_note))

    def read(self) -> DataFrame:
        """Read the current rows. Columns added by a later merge are null in older partitions."""
        return self._read_with_partition().drop(self._partition_name)

    def merge(self, batch_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the partitions present in ``batch_df`` with ``merge_fn(existing_df, batch_df)``.

        The first batch is written as is. Later batches are evaluated more than once.
        """
        if not self.exists():
            self._write_partitions(batch_df)
            return
        affected_partitions = [
            value for (value,) in batch_df.select(self._partition).distinct().collect()
        ]
        if affected_partitions:
            existing_df = self._read_with_partition().filter(
                F.col(self._partition_name).isin(affected_partitions)
            )
            self._write_partitions(
                merge_fn(existing_df.drop(self._partition_name), batch_df)
            )

    def _read_with_partition(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.location}")
        schema = StructType.fromJson(
            json.loads(read_text_file(self._spark, self._schema_note))
        )
        if schema.names[-1] != self._partition_name:
            raise SchemaError(f"{self.location} is partitioned by {schema.names[-1]}")
        return self._spark.read.schema(schema).parquet(self._data)

    def _write_partitions(self, rows: DataFrame) -> None:
        output_df = rows.withColumn(self._partition_name, self._partition)
        # Rebalancing writes a small partition as one file and spreads a large one over many tasks.
        rebalanced_df = output_df.hint("rebalance", self._partition_name)
        with new_draft(self._spark, self.location) as staging_dir:
            rebalanced_df.write.partitionBy(self._partition_name).parquet(staging_dir)
        write_text_file(
            self._spark,
            self._pending_note,
            json.dumps([staging_dir, output_df.schema.json()]),
        )
        self._move_pending_partitions()
        remove_owned_folder(self._spark, staging_dir)

    def _move_pending_partitions(self) -> None:
        pending_commit = read_text_file(self._spark, self._pending_note)
        if not pending_commit:
            return
        staging_dir, schema_json = json.loads(pending_commit)
        write_text_file(self._spark, f"{self._data}/_SUCCESS", "")
        for name in list_subfolders(self._spark, staging_dir):
            archive_dir = f"{self.location}/{REPLACED}/{name}"
            swap_in(
                self._spark,
                f"{staging_dir}/{name}",
                f"{self._data}/{name}",
                archive_dir,
            )
        write_text_file(self._spark, self._schema_note, schema_json)
        write_text_file(self._spark, self._pending_note, "")
