"""Column expressions for journey paths: delimited strings of marketing touches in time order."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Touch delimiter and labels for direct (no referrer) and untracked visits in the path feeds.
SEPARATOR = " > "
DIRECT = "Direct"
MISSING = "MISSING"
# Placeholder left when an exporter serializes a null path as a string.
NONE_AS_TEXT = "None"


class Labels(NamedTuple):
    """Labels that a feed uses for untracked and direct visits."""

    missing: str = MISSING
    direct: str = DIRECT


def split_path(path: Column) -> Column:
    """Split a path into an array of touches, keeping empty ones. A null path yields ``[null]``."""
    # split() compiles a regex for every row, so skip it for the common single-touch case.
    return F.when(path.contains(SEPARATOR), F.split(path, SEPARATOR)).otherwise(
        F.array(path)
    )


def get_non_direct_touches(path: Column, labels: Labels = Labels()) -> Column:
    """Return a path's non-Direct touches. Only exact matches of the Direct label are removed."""
    return F.array_remove(split_path(path), labels.direct)


def fill_blank_label(text: Column, labels: Labels = Labels()) -> Column:
    """Replace null or empty text with the MISSING label."""
    return F.when(text != "", text).otherwise(labels.missing)


def fill_missing_path(path: Column, labels: Labels = Labels()) -> Column:
    """Replace a null, empty or "None" path with the MISSING label."""
    return F.when(~path.isin("", NONE_AS_TEXT), path).otherwise(labels.missing)


def is_missing(path: Column, labels: Labels = Labels()) -> Column:
    """Return whether any part of the journey is untracked."""
    return fill_missing_path(path, labels).contains(labels.missing)


def is_direct_only(path: Column, labels: Labels = Labels()) -> Column:
    """Return whether every touch in the journey is Direct."""
    return F.size(get_non_direct_touches(fill_missing_path(path, labels), labels)) == 0


def get_bypass_label(path: Column, labels: Labels = Labels()) -> Column:
    """Return MISSING or Direct for a journey with no usable channel data, otherwise null."""
    missing_case = F.when(is_missing(path, labels), labels.missing)
    return missing_case.when(is_direct_only(path, labels), labels.direct)


def trim_trailing_direct(path: Column, labels: Labels = Labels()) -> Column:
    """Remove trailing Direct touches from a path. Direct-only paths are left unchanged."""
    touches = split_path(path)
    pos_from_end = F.array_position(
        F.transform(F.reverse(touches), lambda t: t != labels.direct), True
    )
    trimmed = F.slice(touches, 1, F.size(touches) - pos_from_end + 1)
    return F.when(pos_from_end > 1, F.array_join(trimmed, SEPARATOR)).otherwise(path)
