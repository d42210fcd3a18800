"""File stream sources and restart-safe ``foreachBatch`` sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from subsight.sources.schemas import get_schema_ddl
from subsight.sources.scratch import materialize, scratch_scope

FILES_PER_BATCH = 100


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream with the schema of ``table``."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@dataclass(frozen=True)
class LiveTable:
    """A stored table maintained by a streaming query that resumes from its checkpoint."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def create_foreach_batch_table(
    stream: DataFrame,
    location: str,
    write_batch: Callable[[int, DataFrame], object],
    read_table: Callable[[], DataFrame],
) -> LiveTable:
    """Create a live table that passes each micro-batch and its ID to ``write_batch``.

    Each batch is materialized and read back in the stream's own session, where its size is known
    and adaptive query execution is enabled. Joins can then broadcast a small batch and split skewed
    keys in a large one. Spark replays the last batch if the query stopped before committing it.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_id, materialize(batch_df, "arrivals", reader=spark))

    writer = stream.writeStream.option("checkpointLocation", f"{location}/checkpoint")
    return LiveTable(writer.foreachBatch(process_batch), read_table)
