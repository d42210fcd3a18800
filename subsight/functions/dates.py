"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``start`` to ``end``. None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self):
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end {self.end}"
            )

    def covers(self, col_name: str) -> Column:
        """Return whether a date or timestamp column falls within the range."""
        day = F.col(col_name).cast("date")
        on_or_after_start = day >= self.start if self.start else F.lit(True)
        return on_or_after_start & (day <= self.end) if self.end else on_or_after_start


def trunc_to_month(col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(col), "month")


def trunc_to_week(col: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday that starts its week."""
    return F.trunc(F.to_date(col), "week")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal to allow predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")
