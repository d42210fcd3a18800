"""Check that live tables match their batch equivalents regardless of input order or batching."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from subsight.functions.logic import sum_columns
from subsight.sources import files
from subsight.sources.schemas import SCHEMAS
from subsight.streaming import change_log
from subsight.streaming.feeds import FEEDS
from subsight.streaming.live_table import read_file_stream
from tests.helpers import make_arrow_table, assert_same_rows, run_reference_sql, values


class LandingZone:
    """Input directory for one live table, which reads one file per micro-batch."""

    def __init__(self, shop, name, base_dir):
        self.shop = shop
        self.feed = FEEDS[name]
        self.folder = base_dir
        self.numbers = count()
        (base_dir / "arrivals").mkdir()

    def deliver(self, arrow_table):
        pq.write_table(
            arrow_table, self.folder / "arrivals" / f"{next(self.numbers)}.parquet"
        )

    def open(self):
        stream_df = read_file_stream(
            self.shop.spark, self.feed.source, f"{self.folder}/arrivals", 1
        )
        return self.feed.connect(self.shop, stream_df, f"{self.folder}/table", 2)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
        commits_dir = self.folder / "table" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", FEEDS)
def test_handles_out_of_order_input_with_restart_and_batch_replay(
    shop, awkward_dir, tmp_path, name
):
    landing = LandingZone(shop, name, tmp_path)
    rows = pq.read_table(f"{awkward_dir}/{FEEDS[name].source}.parquet")
    midpoint = rows.num_rows // 2

    landing.deliver(rows[:0])
    landing.deliver(rows[midpoint:])
    landing.open().catch_up()
    landing.forget_last_commit()
    landing.deliver(rows[:midpoint])

    assert_same_rows(
        landing.open().catch_up().toArrow(), run_reference_sql(awkward_dir, name)
    )


@pytest.mark.parametrize("name", FEEDS)
def test_small_batch_is_written_incrementally_without_state_store(
    shop, awkward_dir, tmp_path, writes, name
):
    def count_rows_by_file():
        return {
            f: pq.read_metadata(f).num_rows
            for f in (tmp_path / "table").rglob("*.parquet")
        }

    landing = LandingZone(shop, name, tmp_path)
    rows = pq.read_table(f"{awkward_dir}/{FEEDS[name].source}.parquet")
    landing.deliver(rows[60:])
    live_table = landing.open()
    live_table.catch_up()
    initial_counts = count_rows_by_file()
    writes.clear()

    # Only daily_touches counts redelivered rows, so don't send it duplicates.
    duplicate_rows = rows[:0] if name == "daily_touches" else rows[60:120]
    landing.deliver(pa.concat_tables([rows[:60], duplicate_rows]))
    assert_same_rows(
        live_table.catch_up().toArrow(), run_reference_sql(awkward_dir, name)
    )
    assert initial_counts.items() < count_rows_by_file().items()
    # A single touch can be credited to many orders when customers share a person ID.
    assert (
        name == "credited_touches"
        or sum(count_rows_by_file().values()) - sum(initial_counts.values()) <= 120
    )
    assert not list((tmp_path / "table").rglob("state"))
    for static_table in (
        "shop_orders",
        "order_lines",
        "identity_map",
        "order_transitions",
    ):
        assert not any(static_table in plan for _, plan in writes)


def test_change_log_compacts_consecutive_batches_by_level(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(*sum_columns("seen"))

    def append_batches(log, batch_ids):
        for batch_id in batch_ids:
            log.append(batch_id, spark.range(3).selectExpr("id", "1L as seen"))

    append_batches(change_log.ChangeLog(spark, str(tmp_path), sum_by_id, "id", 2), [0])
    log = change_log.ChangeLog(spark, str(tmp_path), sum_by_id, "id", 2)
    append_batches(log, [0, 1, 2, 3, 4, 4, 5, 6])
    assert values(log.read()) == [(0, 7), (1, 7), (2, 7)]
    first_run_dir = "0-until-1"
    expected_dirs = [first_run_dir, "0-until-4", "4-until-6", "6-until-7"]
    assert sorted(path.name for path in tmp_path.iterdir()) == expected_dirs
    with pytest.raises(ValueError, match="another checkpoint"):
        append_batches(log, [0])


def test_retry_after_merge_failure_does_not_double_count(
    shop, awkward_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    landing = LandingZone(shop, "daily_touches", tmp_path)
    rows = pq.read_table(f"{awkward_dir}/web_touches.parquet")
    landing.deliver(rows[:500])
    landing.open().catch_up()
    landing.deliver(rows[500:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "swap_in", simulate_crash)
        landing.open().catch_up()

    assert_same_rows(
        landing.open().catch_up().toArrow(),
        run_reference_sql(awkward_dir, "daily_touches"),
    )


def test_late_touch_preserves_existing_files_and_latest_timestamp(shop, tmp_path):
    def make_touches(*timestamps):
        rows = [
            {"person_id": 1, "event_occurred_ts": ts, "event_occurred_date": ts[:10]}
            for ts in timestamps
        ]
        return make_arrow_table(SCHEMAS["web_touches"], rows)

    landing = LandingZone(shop, "daily_touches", tmp_path)
    daily_touches = landing.open()
    landing.deliver(make_touches("2024-01-01 12:00", "2024-01-02 12:00"))
    daily_touches.catch_up()
    original_files = set((tmp_path / "table/data").rglob("*.parquet"))

    landing.deliver(make_touches("2024-01-01 08:00"))
    assert values(daily_touches.catch_up(), "event_occurred_ts", "delivered_rows") == [
        ("2024-01-01 12:00", 2),
        ("2024-01-02 12:00", 1),
    ]
    assert original_files and all(path.exists() for path in original_files)


def test_late_window_merges_two_islands_and_renumbers_the_next(shop, tmp_path):
    def make_windows(*date_ranges):
        rows = [
            {"customer_id": 1, "status": "ACTIVE", "start_date": start, "end_date": end}
            for start, end in date_ranges
        ]
        return make_arrow_table(SCHEMAS["status_history"], rows)

    landing = LandingZone(shop, "active_islands", tmp_path)
    landing.deliver(
        make_windows(
            ("2024-01-01", "2024-02-01"),
            ("2024-03-01", "2024-04-01"),
            ("2024-06-01", None),
        )
    )
    islands = landing.open()
    assert islands.catch_up().count() == 3

    landing.deliver(make_windows(("2024-02-01", "2024-03-01")))
    query = islands.follow("1 second")
    query.processAllAvailable()
    query.stop()
    assert values(islands.read(), "island_number", "start_date", "end_date") == [
        (1, "2024-01-01", "2024-04-01"),
        (2, "2024-06-01", None),
    ]
