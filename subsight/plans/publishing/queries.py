"""Queries that reconcile multi-touch attribution results and load them into the published table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.dates import Days
from subsight.jobs.attribution import (
    MERGE_KEYS,
    SLICE_KEYS,
    AttributionJob,
    RunWindow,
    to_publish_batch,
    compute_daily_credit,
    extract_path_counts,
)
from subsight.operators.attribution import reconciliation
from subsight.operators.attribution.credit import MARKOV
from subsight.operators.core.merge import (
    summarize_slice_changes,
    classify_upsert_outcomes,
)
from subsight.plans.defaults import (
    DEFAULT_BACKFILL,
    REPORT_DATE,
    resolve_output_location,
)
from subsight.sources.scratch import materialize
from subsight.sources.shop import Shop


def weekly_attribution_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    environment: str = "dev",
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Recompute, review, export and publish the last 35 days, and return the full table."""
    return _create_job(spark, data_dir, output, environment).run(RunWindow.of(run_date))


def attribution_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    environment: str = "dev",
    run_date: date = REPORT_DATE,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run the weekly job for the dates from ``start`` to ``end``, which defaults to the run date.

    Uses ``DEFAULT_BACKFILL`` if neither is given.
    """
    if start is None and end is None:
        start, end = DEFAULT_BACKFILL
    return _create_job(spark, data_dir, output, environment).run(
        RunWindow.of(run_date, start, end)
    )


def attribution_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    environment: str = "dev",
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Replay the last three weekly runs, each using the paths loaded as of its run date.

    The middle run stops after its export and is then restarted, resuming at the load step.
    """
    shop, output = Shop.from_folder(spark, data_dir), resolve_output_location(
        spark, output
    )
    first, middle, last = (
        RunWindow.of(run_date - timedelta(weeks=weeks_ago)) for weeks_ago in (2, 1, 0)
    )

    def create_job_as_of(window: RunWindow) -> AttributionJob:
        return AttributionJob(shop.as_loaded_on(window.run_date), output, environment)

    create_job_as_of(first).run(first)
    create_job_as_of(middle).prepare(middle)
    create_job_as_of(middle).run(middle)
    return create_job_as_of(last).run(last)


def attribution_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Export all daily credit to the CSV for ``run_date``, then read it back and return it."""
    job = _create_job(spark, data_dir, output)
    job.export(to_publish_batch(_compute_daily_credit(job.shop), run_date), run_date)
    return job.read_export(run_date)


def attribution_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Upsert all daily credit by merge key and label each row with its upsert outcome."""
    job = _create_job(spark, data_dir, output)
    batch = materialize(
        to_publish_batch(_compute_daily_credit(job.shop), run_date), "credit"
    )
    before = job.published_keys()
    after = job.upsert(batch)
    return classify_upsert_outcomes(before, batch, after, MERGE_KEYS)


def attribution_replace_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Overwrite each (date, region) slice that has credit, and summarize the changes per slice."""
    job = _create_job(spark, data_dir, output)
    batch = materialize(
        to_publish_batch(_compute_daily_credit(job.shop), run_date), "credit"
    )
    before = job.published_keys()
    after = job.replace_slices(batch)
    credit_after = F.sum(MARKOV).alias("markov_after")
    return summarize_slice_changes(
        before, batch, after, SLICE_KEYS, MERGE_KEYS, [credit_after]
    )


def attribution_schema_change_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Upsert all daily credit, adding the removal effect column through schema evolution."""
    job = _create_job(spark, data_dir, output)
    batch = _compute_daily_credit(job.shop).withColumn("last_updated", F.lit(run_date))
    return job.upsert(materialize(batch, "credit"))


def monthly_order_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = reconciliation.REVIEW_REGION,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Count raw winback and first family-B orders per month, as the baseline for credit totals."""
    orders = Shop.from_folder(spark, data_dir)["shop_orders"]
    orders_in_range = orders.filter(Days(start, end).covers("order_created_ts"))
    return reconciliation.monthly_order_counts(orders_in_range, region)


def reconcile_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = reconciliation.REVIEW_REGION,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Reconcile a region's monthly Markov credit against its raw order counts."""
    counts = extract_path_counts(Shop.from_folder(spark, data_dir), Days(start, end))
    credit = compute_daily_credit(counts.filter(F.col("region") == region))
    order_counts = monthly_order_counts(
        spark, data_dir, region=region, start=start, end=end
    )
    return reconciliation.reconcile_attribution(credit, order_counts, region)


def reconciliation_gap_causes(
    spark: SparkSession, data_dir: str, *, region: str = reconciliation.REVIEW_REGION
) -> DataFrame:
    """Break down monthly reconciliation gaps by cause: missing paths, tags, duplicates or dates."""
    shop = Shop.from_folder(spark, data_dir)
    orders = shop["shop_orders"]
    paths = shop["order_paths"]
    return reconciliation.reconciliation_gap_causes(orders, paths, region)


def discrepancy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = reconciliation.REVIEW_REGION,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Format the reconciliation for review: one line per month and type, and an overall status."""
    reconciled = reconcile_attribution(
        spark, data_dir, region=region, start=start, end=end
    )
    report = reconciliation.discrepancy_report(reconciled)
    return report.select(
        "month", "mta_order_type", "is_flagged", "overall_status", "report_line"
    )


def late_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving path rows that missed the weekly window and need a backfill, by month."""
    shop = Shop.from_folder(spark, data_dir)
    return reconciliation.late_path_audit(
        shop["order_paths"], shop["open_paths"], shop["shop_orders"]
    )


def _create_job(
    spark: SparkSession, data_dir: str, output: str | None, environment: str = "dev"
) -> AttributionJob:
    shop = Shop.from_folder(spark, data_dir)
    return AttributionJob(shop, resolve_output_location(spark, output), environment)


def _compute_daily_credit(shop: Shop) -> DataFrame:
    return compute_daily_credit(extract_path_counts(shop))
