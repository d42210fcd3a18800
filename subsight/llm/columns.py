"""Column expressions and partitioning helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Roughly the most tasks Spark schedules well in one stage. Above this, a task processes several
# groups sequentially.
_MAX_TASKS = 100_000


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.coalesce(
        F.trim(F.regexp_replace(text, whitespace_pattern, " ")), F.lit("")
    )


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions unlikely among trillions of values."""
    return F.struct(
        F.xxhash64(value).alias("low"), F.xxhash64(F.lit(1), value).alias("high")
    )


def document_key() -> Column:
    """Return a document join key that works even if the id is null or reused for another text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(df["*"]).alias("row")


def compute_num_partitions(total: float | None, target_size: float) -> int:
    """Return the number of ``target_size`` partitions needed for ``total``, at least one."""
    return max(1, math.ceil((total or 0) / target_size))


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    Triggers a count and ignores row width, so ``df`` should be materialized and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def group_by_balanced_partition(
    df: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Group by an int column from 0 to ``num_groups - 1``, spreading groups evenly across tasks."""
    return df.repartitionById(min(num_groups, _MAX_TASKS), group_col).groupBy(group_col)
