"""Null-aware logic, ordering and arithmetic."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def nulls_last_sort_fields(*names: str) -> list[Column]:
    """Build struct fields that sort by the named columns in ascending order, nulls last."""
    return [
        field
        for name in names
        for field in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(part * 100, total)


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Zero out values with a magnitude below ``tolerance`` to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
