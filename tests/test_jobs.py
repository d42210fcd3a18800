"""Tests for running, interrupting and restarting the batch jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from subsight.jobs import transition_marts
from subsight.jobs.attribution import AttributionJob, RunWindow, extract_path_counts
from subsight.jobs.transition_marts import MART_TABLES, TransitionMarts
from subsight.operators.quality import EmptyExtractError
from subsight.plans.catalog import discover_queries
from subsight.sources import tables
from subsight.sources.tables import rebuild_table
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    values,
    write_shop,
)

RUN_DATE = date(2025, 6, 30)
RUN_WINDOW = RunWindow.of(RUN_DATE)


def list_data_files(directory):
    return set(directory.rglob("part-*"))


class TestTransitionMarts:
    def test_restart_skips_completed_tables_and_rebuilds_partial_table(
        self, shop, awkward_dir, tmp_path, monkeypatch
    ):
        def fail_on_third_table(df, location):
            if not location.endswith(MART_TABLES[2]):
                return rebuild_table(df, location)
            rebuild_table(df.limit(1), location)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(transition_marts, "rebuild_table", fail_on_third_table)
            TransitionMarts(shop, str(tmp_path), run_id="monday").rebuild()
        completed_files = list_data_files(tmp_path / MART_TABLES[0]) | list_data_files(
            tmp_path / MART_TABLES[1]
        )

        rebuilt_tables = TransitionMarts(shop, str(tmp_path), run_id="monday").rebuild()
        assert completed_files <= list_data_files(tmp_path)
        for name in MART_TABLES:
            assert_same_rows(
                rebuilt_tables[name].toArrow(), run_reference_sql(awkward_dir, name)
            )

    def test_rebuilding_table_invalidates_downstream_tables(self, shop, tmp_path):
        TransitionMarts(shop, str(tmp_path), run_id="monday").rebuild(
            "order_transitions"
        )
        first_run_files = list_data_files(tmp_path)
        TransitionMarts(shop, str(tmp_path), run_id="tuesday").rebuild("order_flags")
        TransitionMarts(shop, str(tmp_path), run_id="monday").rebuild(
            "order_transitions"
        )
        assert first_run_files.isdisjoint(list_data_files(tmp_path))


class TestAttributionJob:
    def test_run_window_defaults_to_35_days_and_rejects_start_after_end(self):
        assert (RUN_WINDOW.start, RUN_WINDOW.end) == (date(2025, 5, 26), RUN_DATE)
        assert RunWindow.of(RUN_DATE, start=date(2025, 3, 1)).end == RUN_DATE
        with pytest.raises(ValueError, match="after its end"):
            RunWindow.of(RUN_DATE, end=date(2025, 3, 1))

    def test_run_window_filter_is_pushed_down_to_file_scans(self, shop, configure):
        configure({"spark.sql.maxMetadataStringLength": "1000"})
        plan = get_physical_plan(extract_path_counts(shop, RUN_WINDOW))
        assert "GreaterThanOrEqual(order_created_date,2025-05-26)" in plan
        assert "GreaterThanOrEqual(last_touch_date,2025-05-26)" in plan
        assert "ReadSchema: struct<person_id:bigint,order_id:bigint>" in plan
        assert "LeftSemi" in plan

    def test_rerun_reviews_exports_and_publishes_idempotently(
        self, shop, awkward_dir, tmp_path
    ):
        job = AttributionJob(shop, str(tmp_path), "prod")
        export_files = set()
        for _ in range(2):
            published_df = job.run(RUN_WINDOW)
            assert_same_rows(
                published_df.toArrow(),
                run_reference_sql(awkward_dir, "weekly_attribution_run"),
            )
            assert export_files.isdisjoint(list_data_files(tmp_path))
            export_files = list_data_files(
                tmp_path / "prod/exports/daily_attribution_2025-06-30.csv"
            )

        assert export_files and not (tmp_path / "dev").exists()
        updated_df = published_df.filter(F.col("last_updated") == RUN_DATE)
        assert_same_rows(job.read_export(RUN_DATE).toArrow(), updated_df.toArrow())
        review_df = (
            job.read_review(RUN_DATE).select("month", "overall_status").distinct()
        )
        assert values(review_df) == [
            ("2025-05-01", "warning"),
            ("2025-06-01", "warning"),
        ]

    def test_empty_extract_fails_before_any_write(self, shop, tmp_path):
        with pytest.raises(EmptyExtractError, match="2020-01-01"):
            AttributionJob(shop, str(tmp_path)).run(RunWindow.of(date(2020, 1, 1)))
        assert not list(tmp_path.iterdir())

    def test_interrupted_load_resumes_from_existing_export(
        self, shop, awkward_dir, tmp_path, monkeypatch
    ):
        original_swap_in = tables.swap_in

        def fail_after_first_partition_swap(*args):
            original_swap_in(*args)
            if list(tmp_path.rglob("_replaced")):
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(tables, "swap_in", fail_after_first_partition_swap)
            AttributionJob(shop, str(tmp_path)).run(RUN_WINDOW)
        export_files = list_data_files(tmp_path / "dev" / "exports")

        published_df = AttributionJob(shop, str(tmp_path)).run(RUN_WINDOW)
        assert list_data_files(tmp_path / "dev" / "exports") == export_files
        assert_same_rows(
            published_df.toArrow(),
            run_reference_sql(awkward_dir, "weekly_attribution_run"),
        )

    def test_split_backfill_matches_single_backfill(self, shop, awkward_dir, tmp_path):
        job = AttributionJob(shop, str(tmp_path))
        job.run(RunWindow.of(RUN_DATE, date(2025, 3, 1), date(2025, 3, 14)))
        published_df = job.run(
            RunWindow.of(RUN_DATE, date(2025, 3, 15), date(2025, 4, 1))
        )
        assert_same_rows(
            published_df.toArrow(),
            run_reference_sql(awkward_dir, "attribution_backfill"),
        )

    def test_export_overwrites_only_its_own_run_date(self, shop, tmp_path):
        job = AttributionJob(shop, str(tmp_path))
        credit_df = shop["credit_target"]
        job.export(credit_df.limit(3), date(2025, 6, 23))
        job.export(credit_df.limit(5), RUN_DATE)
        job.export(credit_df.limit(2), RUN_DATE)
        assert [
            job.read_export(day).count() for day in (date(2025, 6, 23), RUN_DATE)
        ] == [3, 2]


def test_repeated_merge_logs_no_inserts_or_orphans(spark, awkward_dir, tmp_path):
    def run_query(name):
        return discover_queries()[name](spark, awkward_dir, output=str(tmp_path))

    assert (
        not run_query("attribution_replace_slices")
        .filter("orphans_removed > 0")
        .isEmpty()
    )
    rerun_df = run_query("attribution_replace_slices")
    assert rerun_df.filter("orphans_removed > 0 OR rows_before != rows_after").isEmpty()
    assert set(values(run_query("attribution_upsert"), "outcome")) == {
        ("kept",),
        ("updated",),
    }


def test_gap_causes_sum_to_reconciliation_diff(spark, awkward_dir):
    causes_df = discover_queries()["reconciliation_gap_causes"](spark, awkward_dir)
    totals_df = causes_df.groupBy("month", "mta_order_type").agg(
        F.sum("diff").alias("diff")
    )
    expected_rows = run_reference_sql(awkward_dir, "reconcile_attribution").to_pylist()
    assert {row[:2]: row.diff for row in totals_df.collect() if row.diff} == {
        (row["month"], row["mta_order_type"]): row["diff"]
        for row in expected_rows
        if row["diff"]
    }


class TestEmptyShop:
    @pytest.fixture
    def run(self, spark, tmp_path):
        write_shop(tmp_path, {})
        return lambda name: discover_queries()[name](spark, str(tmp_path))

    @pytest.mark.parametrize(
        "name",
        [
            "portfolio_cross_sell",
            "portfolio_cross_sell_attribution",
            "subscriber_metrics_cube",
            "churn_after_transition",
            "path_conversion_model",
            "identity_clusters",
            "attribution_from_raw_touches",
            "attribution_upsert",
            "discrepancy_report",
            "compare_grain_reports",
            "churn_propensity",
        ],
    )
    def test_reports_are_empty(self, run, name):
        assert run(name).isEmpty()

    @pytest.mark.parametrize(
        ("name", "rows"),
        [("source_contract_check", 62), ("transition_marts_rebuild", 4)],
    )
    def test_summaries_report_zero_row_counts(self, run, name, rows):
        assert values(run(name), "row_count") == [(0,)] * rows

    @pytest.mark.parametrize("name", ["path_counts", "campaign_level_attribution"])
    def test_empty_extract_raises(self, run, name):
        with pytest.raises(EmptyExtractError):
            run(name)
