"""Multi-touch attribution job: extract, model, reconcile, export and load.

To handle late-arriving paths, each weekly run recomputes a lookback window and overwrites those
dates in the published table. A backfill is the same run with an explicit window.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import Days, trunc_to_month
from subsight.functions.paths import Labels
from subsight.operators.attribution import extract, reconciliation
from subsight.operators.attribution.credit import attribute
from subsight.operators.attribution.steps import CHANNEL_COLUMN, build_journey_steps
from subsight.operators.core.merge import replace_slices, upsert
from subsight.operators.quality import require_non_empty
from subsight.sources.csv_files import read_csv, write_csv
from subsight.sources.files import read_text_file, write_text_file
from subsight.sources.schemas import SCHEMAS, get_schema_ddl
from subsight.sources.scratch import materialize, scratch_scope
from subsight.sources.shop import Shop
from subsight.sources.tables import MergeFunction, PartitionedTable, rebuild_table

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "prod")
# MERGE_KEYS identify a published row; SLICE_KEYS identify the coarser slice that a run overwrites.
# Overwriting whole slices removes stale rows for channels that no longer appear on a given day.
MERGE_KEYS = (*extract.DAILY_GROUP_KEYS, CHANNEL_COLUMN)
SLICE_KEYS = ("order_date", "region")


@dataclass(frozen=True, kw_only=True)
class RunWindow(Days):
    """The range of order dates that a run processes, plus its run date."""

    run_date: date

    @classmethod
    def of(
        cls, run_date: date, start: date | None = None, end: date | None = None
    ) -> Self:
        """Create the lookback window ending on ``run_date``. Backfills can set either bound."""
        default_start = run_date - timedelta(days=reconciliation.LOOKBACK_DAYS)
        return cls(start or default_start, end or run_date, run_date=run_date)


def extract_path_counts(
    shop: Shop, date_range: Days = Days(), labels: Labels = Labels()
) -> DataFrame:
    """Count conversions and non-conversions per day, region, order type and path."""
    orders = shop["shop_orders"]
    touches = shop["web_touches"]
    open_paths = shop["open_paths"].filter(date_range.covers("last_touch_date"))
    if date_range != Days():
        # A checkout on any date can determine a person's region, so filter by person, not by date.
        touches = touches.join(
            open_paths.select("person_id").distinct(), "person_id", "left_semi"
        )
    orders_in_range = orders.filter(date_range.covers("order_created_date"))
    return extract.path_counts(
        extract.converting_paths(orders_in_range, shop["order_paths"], labels),
        extract.count_non_converting_paths(
            open_paths, extract.person_regions(touches, orders), labels
        ),
    )


def compute_daily_credit(
    path_counts: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Compute the four credits and the removal effect per day, region, order type and channel."""
    steps = materialize(
        build_journey_steps(path_counts, extract.DAILY_GROUP_KEYS, labels=labels),
        "steps",
    )
    return attribute(steps, extract.DAILY_GROUP_KEYS, labels)


def to_publish_batch(credit: DataFrame, run_date: date) -> DataFrame:
    """Add ``last_updated`` and project daily credit onto the published table's schema."""
    return credit.withColumn("last_updated", F.lit(run_date)).select(
        *SCHEMAS["credit_target"]
    )


class AttributionJob:
    """Publishes a shop's daily attribution credit under ``<output>/<environment>``.

    The published table is initialized from the shop's ``credit_target``, which is never modified.
    """

    def __init__(
        self,
        shop: Shop,
        output: str,
        environment: str = "dev",
        labels: Labels = Labels(),
    ):
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"the environment must be one of {ENVIRONMENTS}, not {environment!r}"
            )
        self.shop = shop
        self._labels = labels
        self._root = f"{output}/{environment}"
        self._table = PartitionedTable(
            shop.spark,
            f"{self._root}/daily_attribution",
            "order_month",
            trunc_to_month("order_date"),
        )

    def run(self, window: RunWindow) -> DataFrame:
        """Compute and publish a window, then read back and return the full table.

        If a previous attempt for this window stopped after exporting, resume from that export.
        """
        marker_path = self._awaiting_load_note(window)
        if read_text_file(self.shop.spark, marker_path) == repr(window):
            log.info("resuming the run of %s from its export", window.run_date)
        else:
            self.prepare(window)
        published = self.replace_slices(self.read_export(window.run_date))
        write_text_file(self.shop.spark, marker_path, "")
        return published

    def prepare(self, window: RunWindow) -> None:
        """Compute, reconcile and export the window's credit, then mark it as ready to load."""
        with scratch_scope(self.shop.spark):
            path_counts = extract_path_counts(self.shop, window, self._labels)
            credit = compute_daily_credit(path_counts, self._labels)
            batch = materialize(to_publish_batch(credit, window.run_date), "credit")
            require_non_empty(batch, f"the extract from {window.start} to {window.end}")
            self._review(batch, window)
            self.export(batch, window.run_date)
        write_text_file(self.shop.spark, self._awaiting_load_note(window), repr(window))

    def export(self, batch: DataFrame, run_date: date) -> None:
        """Overwrite the CSV export for ``run_date``. Exports for other dates are unaffected."""
        write_csv(batch, self._export_location(run_date))

    def read_export(self, run_date: date) -> DataFrame:
        """Read the CSV export for ``run_date``."""
        location = self._export_location(run_date)
        return read_csv(self.shop.spark, location, get_schema_ddl("credit_target"))

    def read_review(self, run_date: date) -> DataFrame:
        """Read the monthly reconciliation report for ``run_date``, including its overall status."""
        return self.shop.spark.read.parquet(self._review_location(run_date))

    def replace_slices(self, batch: DataFrame) -> DataFrame:
        """Overwrite each (date, region) slice present in the batch and read the table back."""
        return self._publish(batch, partial(replace_slices, keys=SLICE_KEYS))

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert the batch on the merge keys without deleting rows and read the table back."""
        return self._publish(batch, partial(upsert, keys=MERGE_KEYS))

    def published_keys(self) -> DataFrame:
        """Return a snapshot of the table's merge keys that is unaffected by later merges."""
        if not self._table.exists():
            return self.shop["credit_target"].select(*MERGE_KEYS)
        return materialize(self._table.read().select(*MERGE_KEYS), "published-keys")

    def _publish(self, batch: DataFrame, merge_fn: MergeFunction) -> DataFrame:
        if not self._table.exists():
            self._table.merge(self.shop["credit_target"], merge_fn)
        self._table.merge(batch, merge_fn)
        return self._table.read()

    def _review(self, batch: DataFrame, window: RunWindow) -> None:
        """Write the reconciliation report. Mismatches only warn, since orders can lack a path."""
        orders = self.shop["shop_orders"].filter(window.covers("order_created_ts"))
        reconciled = reconciliation.reconcile_attribution(
            batch, reconciliation.monthly_order_counts(orders)
        )
        report = rebuild_table(
            reconciliation.discrepancy_report(reconciled),
            self._review_location(window.run_date),
        )
        flagged_lines = "\n".join(
            row.report_line for row in report.filter("is_flagged").collect()
        )
        if flagged_lines:
            log.warning(
                "credit differs from orders on %s:\n%s", window.run_date, flagged_lines
            )

    def _export_location(self, run_date: date) -> str:
        return f"{self._root}/exports/daily_attribution_{run_date}.csv"

    def _review_location(self, run_date: date) -> str:
        return f"{self._root}/reviews/reconciliation_{run_date}"

    def _awaiting_load_note(self, window: RunWindow) -> str:
        return f"{self._export_location(window.run_date)}/_awaiting_load"
