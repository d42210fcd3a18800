"""Default dates and output locations for queries."""

from datetime import date

from pyspark.sql import SparkSession

from subsight.functions.paths import DIRECT
from subsight.jobs.transition_marts import TransitionMarts
from subsight.operators.orders.flags import FLAGS_START_DATE
from subsight.sources.scratch import new_scratch_folder
from subsight.sources.shop import Shop

# The current reporting date: the as-of date of reports and the run date of jobs.
REPORT_DATE = date(2025, 6, 30)
# The date of the baseline extract that restatements are measured against.
PREVIOUS_EXTRACT_DATE = date(2025, 6, 15)
# The start of the holdout quarter used for model evaluation.
HOLDOUT_START_DATE = date(2025, 4, 1)
# The first and last day of a backfill.
DEFAULT_BACKFILL = (date(2025, 3, 1), date(2025, 4, 1))


def resolve_output_location(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if set, otherwise a new scratch location."""
    return output or new_scratch_folder(spark, "output")


def open_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = FLAGS_START_DATE,
    direct: str = DIRECT,
) -> TransitionMarts:
    """Create a new transition marts run that builds tables on demand."""
    shop = Shop.from_folder(spark, data_dir)
    return TransitionMarts(
        shop, resolve_output_location(spark, output), since, direct=direct
    )
