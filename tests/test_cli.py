"""Tests for the CLI, run in-process with the test Spark session."""

import shutil

import pyarrow.parquet as pq
import pytest

from subsight.cli import main
from subsight.jobs.portfolio_marts import PORTFOLIO_INPUTS
from subsight.plans.catalog import discover_queries
from tests.helpers import assert_same_rows, run_reference_sql


@pytest.fixture
def run(spark, awkward_dir):
    return lambda command: main([*command.split(), "--data", awkward_dir])


def stored(table_dir):
    return pq.read_table(table_dir, partitioning=None)


def test_marts_stops_after_requested_table(run, awkward_dir, tmp_path, capsys):
    run(f"marts --output {tmp_path} --through order_flags")
    assert [path.name for path in tmp_path.iterdir()] == ["order_flags"]
    assert_same_rows(
        stored(tmp_path / "order_flags"), run_reference_sql(awkward_dir, "order_flags")
    )
    assert "order_flags" in capsys.readouterr().out


def test_retention_writes_both_tables_and_the_report(run, awkward_dir, tmp_path):
    run(f"retention --output {tmp_path} --as-of 2025-06-30")
    for name in ("active_islands", "island_months", "subscriber_monthly_metrics"):
        assert_same_rows(stored(tmp_path / name), run_reference_sql(awkward_dir, name))


def test_attribute_backfills_target_environment(run, awkward_dir, tmp_path):
    date_args = "--run-date 2025-06-30 --start 2025-03-01 --end 2025-04-01"
    run(f"attribute --output {tmp_path} {date_args} --environment prod")
    published = stored(tmp_path / "prod" / "daily_attribution" / "data")
    assert_same_rows(published, run_reference_sql(awkward_dir, "attribution_backfill"))


def test_stream_processes_available_files(run, awkward_dir, tmp_path):
    (tmp_path / "arrivals").mkdir()
    shutil.copy(f"{awkward_dir}/status_history.parquet", tmp_path / "arrivals")
    run(f"stream active_islands --arrivals {tmp_path}/arrivals --output {tmp_path}")
    islands = stored(tmp_path / "active_islands" / "data")
    assert_same_rows(islands, run_reference_sql(awkward_dir, "active_islands"))


def test_portfolio_reads_catalog_tables_with_name_overrides(
    shop, awkward_dir, tmp_path
):
    for name in PORTFOLIO_INPUTS:
        shop[name].createOrReplaceGlobalTempView(
            "clicks" if name == "web_touches" else name
        )
    source_args = "--catalog global_temp --renamed web_touches global_temp.clicks"
    main(f"portfolio {source_args} --output {tmp_path}".split())
    for name in (
        "customer_portfolios",
        "portfolio_cross_sell",
        "portfolio_cross_sell_attribution",
    ):
        assert_same_rows(stored(tmp_path / name), run_reference_sql(awkward_dir, name))


def test_campaigns_overwrites_table_with_requested_date_range(run, tmp_path):
    run(f"campaigns --output {tmp_path} --end 2024-01-01")
    run(f"campaigns --output {tmp_path} --start 2025-07-01 --missing-label untracked")
    credit = stored(tmp_path / "campaign_credit")
    assert [str(day) for day in credit["order_date"].unique()] == ["2025-07-01"]
    assert "untracked" in credit["campaign_key"].to_pylist()


def test_list_option_accepts_multiple_values(run, tmp_path):
    run(
        f"query subscriber_metrics_cube --grains year all --slices total --save {tmp_path}"
    )
    cube = stored(tmp_path / "subscriber_metrics_cube").to_pylist()
    grouping_sets = {(row["grain"], row["slice_by"]) for row in cube}
    assert grouping_sets == {("year", "total"), ("all", "total")}


def test_query_exposes_keyword_arguments_as_options(run, tmp_path):
    run(f"query winback_orders --gap-days 400 --save {tmp_path}")
    assert min(stored(tmp_path / "winback_orders")["gap_days"].to_pylist()) >= 400


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())
