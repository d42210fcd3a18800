"""Tests for the date range, grouping and path label options of the built-in queries."""

from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from subsight.functions.paths import Labels
from subsight.jobs.attribution import compute_daily_credit, extract_path_counts
from subsight.plans.catalog import discover_queries
from subsight.sources.shop import Shop
from tests.helpers import assert_same_rows, run_reference_sql, get_physical_plan, values

SPRING_DATE_RANGE = {"start": date(2025, 3, 1), "end": date(2025, 4, 30)}


@pytest.fixture
def run(spark, awkward_dir):
    return lambda name, **options: discover_queries()[name](
        spark, awkward_dir, **options
    )


@pytest.mark.parametrize(
    ("name", "day", "scanned"),
    [
        ("path_counts", "order_date", "last_touch_date"),
        ("daily_attribution", "order_date", "order_created_date"),
        ("monthly_order_counts", "month", "order_created_ts"),
        ("reconcile_attribution", "month", "order_created_date"),
        ("discrepancy_report", "month", "order_created_ts"),
    ],
)
def test_date_range_filter_is_pushed_down_to_scan(
    run, awkward_dir, writes, name, day, scanned
):
    result_df = run(name, **SPRING_DATE_RANGE)
    in_range = (pc.field(day) >= SPRING_DATE_RANGE["start"]) & (
        pc.field(day) <= SPRING_DATE_RANGE["end"]
    )
    assert_same_rows(
        result_df.toArrow(), run_reference_sql(awkward_dir, name).filter(in_range)
    )
    plans = "".join([get_physical_plan(result_df), *[plan for _, plan in writes]])
    assert f"GreaterThanOrEqual({scanned},2025-03-01" in plans


@pytest.mark.parametrize(("by", "slice_by"), [([], "total"), (["tenure_band"], "band")])
def test_subscriber_reports_support_custom_grouping(run, awkward_dir, by, slice_by):
    cube = run_reference_sql(awkward_dir, "subscriber_metrics_cube").filter(
        pc.field("slice_by") == slice_by
    )
    is_monthly = pc.field("grain") == "month"
    monthly_df = run("subscriber_monthly_metrics", by=by).withColumnRenamed(
        "month", "period_start"
    )
    monthly_df = monthly_df.drop("is_validated_month")
    assert_same_rows(
        monthly_df.toArrow(), cube.filter(is_monthly).select(monthly_df.columns)
    )
    rollup_df = run("subscriber_period_rollup", by=by)
    assert_same_rows(
        rollup_df.toArrow(), cube.filter(~is_monthly).select(rollup_df.columns)
    )


@pytest.mark.parametrize(
    ("name", "measure"),
    [
        ("tenure_band_churn", "churned"),
        ("starter_churn", "started"),
        ("subscriber_year_over_year", "value"),
    ],
)
def test_company_wide_total_equals_sum_of_regions(run, awkward_dir, name, measure):
    result_df = run(name, by=[])
    assert "region" not in result_df.columns
    regional_values = run_reference_sql(awkward_dir, name)[measure].to_pylist()
    assert values(result_df.agg(F.sum(measure))) == [(sum(regional_values),)]


def test_rejects_unknown_grain(run):
    with pytest.raises(ValueError, match="month, quarter, year, all"):
        run("subscriber_metrics_cube", grains=["week"])


def test_custom_path_labels_produce_same_credit(shop, awkward_dir):
    def replace_labels(column, old_labels, new_labels):
        for old_label, new_label in zip(old_labels, new_labels, strict=True):
            column = F.replace(column, F.lit(old_label), F.lit(new_label))
        return column

    def load_relabeled_table(name):
        path_col = "unified_attribution_key_touchpoints"
        if path_col not in shop[name].columns:
            return shop[name]
        return shop[name].withColumn(
            path_col, replace_labels(path_col, Labels(), labels)
        )

    labels = Labels(missing="(not set)", direct="(typed)")
    channel_col = "unified_attribution_key"
    credit_df = compute_daily_credit(
        extract_path_counts(Shop(shop.spark, load_relabeled_table), labels=labels),
        labels,
    )
    restored_df = credit_df.withColumn(
        channel_col, replace_labels(channel_col, labels, Labels())
    )
    assert_same_rows(
        restored_df.toArrow(), run_reference_sql(awkward_dir, "daily_attribution")
    )
