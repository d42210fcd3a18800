"""A merge-on-read table stored as one Parquet folder of changes per micro-batch.

Each batch writes only its own changes to a folder named after its batch ID, so a replayed batch is
detected and skipped. Consecutive folders are periodically compacted into one named after the whole
batch range. A row is rewritten once per compaction level, not once per batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators.core.joins import null_safe_join
from subsight.sources.files import remove_owned_folder, replacing, list_subfolders

# Reduces changes to one row per key. It must accept its own output mixed with other changes.
ReduceFunction = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL = 8


class ChangeLog:
    """A change log under ``location``, sorted by ``cluster_by`` to enable data skipping.

    Each segment is a folder covering a range of batch IDs. Compaction deletes superseded segments
    only if this instance wrote them. Those from earlier runs stay in place but are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        reduce_fn: ReduceFunction,
        cluster_by: str,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        if compact_every < 2:
            raise ValueError("compact_every must be 2 or more")
        self._spark = spark
        self._location = location
        self._fold = reduce_fn
        self._cluster_by = cluster_by
        self._compact_every = compact_every
        self._written: set[range] = set()

    def read(self) -> DataFrame:
        """Return the table's current rows by reducing the stored changes."""
        segments = self._current_runs()
        if not segments:
            raise FileNotFoundError(f"no batch has been written to {self._location}")
        return self._fold(self._rows(segments))

    def append(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Write a batch's changes idempotently and return the stored rows."""
        segments = self._current_runs()
        batch_segment = range(batch_id, batch_id + 1)
        if batch_segment not in segments[-1:]:
            if segments and segments[-1].stop != batch_id:
                raise ValueError(
                    f"{self._location} was written from another checkpoint"
                )
            self._compact(segments, batch_id)
            self._write(batch_segment, changes_df)
        return self._rows([batch_segment])

    def append_new(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` against earlier batches, then ``append`` the remaining rows.

        ``df`` is evaluated several times. Only stored rows within the batch's ``cluster_by`` range
        are searched, so that column must not be null.
        """
        if segments := self._current_runs():
            key = F.col(self._cluster_by)
            dtype = df.schema[self._cluster_by].dataType
            bounds = df.agg(
                F.min(key).cast("string"), F.max(key).cast("string")
            ).first()
            candidates_df = self._rows(segments).filter(
                key.between(*[F.lit(b).cast(dtype) for b in bounds])
            )
            duplicates_df = null_safe_join(candidates_df, df, df.columns, "left_semi")
            df = null_safe_join(df, duplicates_df, df.columns, "left_anti")
        return self.append(batch_id, df)

    def _compact(self, segments: list[range], batch_count: int) -> None:
        """Compact the last n completed batches into one segment.

        n is the largest power of ``compact_every`` that divides ``batch_count``.
        """
        span = 1
        while batch_count and batch_count % (span * self._compact_every) == 0:
            span *= self._compact_every
        input_segments = [
            segment for segment in segments if segment.start >= batch_count - span
        ]
        if len(input_segments) < 2:
            return
        reduced_df = self._fold(self._rows(input_segments))
        clustered_df = reduced_df.repartitionByRange(
            self._cluster_by, F.hash(*reduced_df.columns)
        )
        self._write(range(input_segments[0].start, batch_count), clustered_df)
        for segment in self._written.intersection(input_segments):
            remove_owned_folder(self._spark, self._folder(segment))
            self._written.remove(segment)

    def _current_runs(self) -> list[range]:
        """Return the batch ranges of segments not superseded by compaction, oldest first."""
        names = [
            name
            for name in list_subfolders(self._spark, self._location)
            if name[0] != "_"
        ]
        all_segments = [range(*map(int, name.split("-until-"))) for name in names]
        active_segments: list[range] = []
        for segment in sorted(all_segments, key=lambda s: (s.start, -s.stop)):
            if not active_segments or segment.start >= active_segments[-1].stop:
                active_segments.append(segment)
        return active_segments

    def _write(self, segment: range, df: DataFrame) -> None:
        with replacing(self._spark, self._folder(segment)) as staging_dir:
            df.sortWithinPartitions(self._cluster_by).write.parquet(staging_dir)
        self._written.add(segment)

    def _rows(self, segments: list[range]) -> DataFrame:
        return self._spark.read.parquet(*map(self._folder, segments))

    def _folder(self, segment: range) -> str:
        return f"{self._location}/{segment.start}-until-{segment.stop}"
