"""Tests for reading source tables and writing output tables, CSV exports and scratch tables."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from subsight.operators.core.components import find_connected_components
from subsight.operators.core.merge import upsert
from subsight.sources import files
from subsight.sources.csv_files import read_csv, write_csv
from subsight.sources.schemas import SCHEMAS, SchemaError
from subsight.sources.scratch import (
    CHECKPOINT_SETTING,
    keep,
    materialize,
    new_scratch_folder,
    scratch_scope,
    replace_materialized,
)
from subsight.sources.shop import Shop
from subsight.sources.tables import PartitionedTable, rebuild_table
from tests.helpers import make_df, values

UPSERT_BY_KEY = partial(upsert, keys=["part", "key"])


def get_source_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table order_lines"):
        Shop.from_folder(spark, str(tmp_path))["order_lines"]


def test_schema_error_reports_all_missing_or_mistyped_columns(spark):
    shop = Shop(spark, lambda _: make_df(spark, "customer_id string", []))
    error_pattern = "identity_map.*customer_id is string.*person_id is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        shop["identity_map"]


def test_extra_columns_are_ignored_in_any_format(spark, tmp_path):
    identity_df = make_df(
        spark, "note string, person_id bigint, CUSTOMER_ID bigint", [("x", 2, 1)]
    )
    identity_df.write.orc(f"{tmp_path}/identity_map.orc")
    loaded_df = Shop.from_folder(spark, str(tmp_path), "orc")["identity_map"]
    assert loaded_df.columns == list(SCHEMAS["identity_map"])
    assert values(loaded_df) == [(1, 2)]


def test_reads_tables_from_catalog(spark, shop):
    shop["identity_map"].createOrReplaceGlobalTempView("identity_map")
    catalog_tables = Shop.from_catalog(spark, "global_temp")
    assert values(catalog_tables["identity_map"]) == values(shop["identity_map"])


def test_snapshot_excludes_only_rows_loaded_after_cutoff(shop):
    snapshot = shop.as_loaded_on(date(2025, 3, 1))
    assert values(snapshot["order_paths"].agg(F.max("loaded_date"))) == [
        ("2025-03-01",)
    ]
    assert snapshot["web_touches"].count() == shop["web_touches"].count()


def test_rebuild_overwrites_all_existing_rows(spark, tmp_path):
    rebuild_table(spark.range(5), f"{tmp_path}/numbers")
    assert values(rebuild_table(spark.range(7, 8), f"{tmp_path}/numbers")) == [(7,)]


def test_failed_rebuild_preserves_table_and_leaves_no_staging_files(spark, tmp_path):
    rebuild_table(spark.range(3), f"{tmp_path}/numbers")
    failing_df = spark.range(100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        rebuild_table(failing_df, f"{tmp_path}/numbers")
    assert values(spark.read.parquet(f"{tmp_path}/numbers")) == [(0,), (1,), (2,)]
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]


def test_rebuild_backs_up_replaced_table(spark, tmp_path):
    rebuild_table(spark.range(1), f"{tmp_path}/numbers")
    rebuild_table(spark.range(7, 8), f"{tmp_path}/numbers")
    (backup_dir,) = (tmp_path / "_replaced" / "numbers").iterdir()
    assert values(spark.read.parquet(str(backup_dir))) == [(0,)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NA",
        "NULL",
        '""',
        ' a, "b" \\ ',
        "\\",
        "#x",
        "a\nb",
        "a\r\nb",
        "c\r",
    ]
    texts += ["\t", "\\N", "\u00e9", "\u00e9", "\U0001f33f", "\ufeff", "\0", "x" * 5000]
    df = make_df(
        spark,
        "first string, day date, credit double, last string",
        [
            (text, "2025-06-30", (0.1 + 0.2) / 10**index, text)
            for index, text in enumerate(texts)
        ],
    )
    write_csv(df, f"{tmp_path}/export.csv")
    assert values(read_csv(spark, f"{tmp_path}/export.csv", df.schema)) == values(df)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(make_df(spark, "a int, b int", [(1, 2)]), f"{tmp_path}/export.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, f"{tmp_path}/export.csv", "b int, a int").collect()


class TestPartitionedTable:
    @pytest.fixture
    def batch(self, spark):
        return lambda *rows: make_df(spark, "part string, key int, amount int", rows)

    @pytest.fixture
    def stored(self, spark, tmp_path, batch):
        table = PartitionedTable(spark, str(tmp_path), "label", F.col("part"))
        table.merge(
            batch(("a", 1, 1), ("a", 2, 2), ("b", 3, 3), (None, 4, 4)), UPSERT_BY_KEY
        )
        return table

    def test_merge_does_not_rewrite_unaffected_partitions(
        self, stored, batch, tmp_path
    ):
        original_files = set(tmp_path.glob("data/label=b/*"))
        stored.merge(batch(("a", 1, 9), (None, 5, 5)), UPSERT_BY_KEY)
        assert values(stored.read(), "key", "amount") == [
            (1, 9),
            (2, 2),
            (3, 3),
            (4, 4),
            (5, 5),
        ]
        assert original_files and set(tmp_path.glob("data/label=b/*")) == original_files

    def test_merge_writes_once(self, stored, batch, writes):
        stored.merge(batch(("a", 1, 9), ("b", 5, 5)), UPSERT_BY_KEY)
        assert len(writes) == 1

    def test_recovers_from_crash_after_partition_drop(
        self, stored, batch, tmp_path, monkeypatch
    ):
        def drop_partition_and_crash(*args, original_move=files._move):
            original_move(*args)
            assert not (tmp_path / "data" / "label=a").exists()
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "_move", drop_partition_and_crash)
            stored.merge(batch(("a", 1, 9)), UPSERT_BY_KEY)
        assert values(stored.read(), "key", "amount") == [
            (1, 9),
            (2, 2),
            (3, 3),
            (4, 4),
        ]

    def test_staging_failure_leaves_table_unchanged(self, stored, batch):
        original_rows = values(stored.read())
        failing_df = batch(("a", 1, 9)).withColumn(
            "amount", F.raise_error("part").cast("int")
        )
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            stored.merge(batch(("a", 1, 9)), lambda *_: failing_df)
        assert values(stored.read()) == original_rows

    def test_added_column_is_preserved_when_later_batches_omit_it(self, stored, batch):
        stored.merge(batch(("a", 1, 9)).withColumn("note", F.lit("new")), UPSERT_BY_KEY)
        stored.merge(batch(("a", 1, 10)), UPSERT_BY_KEY)
        assert values(stored.read(), "key", "amount", "note")[:3] == [
            (1, 10, "new"),
            (2, 2, None),
            (3, 3, None),
        ]

    def test_merge_rejects_mismatched_partition_column(self, spark, stored, batch):
        reopened_table = PartitionedTable(
            spark, stored.location, "parity", F.col("key") % 2
        )
        with pytest.raises(SchemaError, match="partitioned by label"):
            reopened_table.merge(batch(("a", 1, 9)), UPSERT_BY_KEY)

    def test_creates_table_from_empty_batch(self, spark, batch, tmp_path):
        table = PartitionedTable(spark, str(tmp_path), "label", F.col("part"))
        assert not table.exists()
        table.merge(batch(), UPSERT_BY_KEY)
        assert values(table.read()) == []
        table.merge(batch(("a", 1, 1)), UPSERT_BY_KEY)
        assert values(table.read()) == [("a", 1, 1)]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    conf = {CHECKPOINT_SETTING: tmp_path.as_uri()}
    monkeypatch.setattr(spark.conf, "get", lambda key, default: conf.get(key, default))
    assert get_source_folder(materialize(spark.range(3), "numbers")).is_relative_to(
        tmp_path
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_dir = get_source_folder(materialize(spark.range(3), "kept"))
    with scratch_scope(spark):
        scoped_dir = get_source_folder(materialize(spark.range(3), "freed"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_keep_transfers_table_to_enclosing_scope(spark):
    with scratch_scope(spark):
        with scratch_scope(spark):
            first_df = materialize(spark.range(3), "first")
            superseded_dir = get_source_folder(first_df)
            retained_dir = get_source_folder(
                keep(replace_materialized(first_df, first_df.limit(2), "second"))
            )
            assert not superseded_dir.exists()
        assert retained_dir.exists()
    assert not retained_dir.exists()


def test_iterative_algorithm_retains_only_final_scratch_table(spark, writes):
    edges_df = spark.range(40).withColumn("next", F.col("id") + 1)
    final_dir = get_source_folder(find_connected_components(edges_df, "id", "next"))
    written_dirs = [Path(urlparse(location).path) for location, _ in writes]
    assert len(written_dirs) > 3 and [
        path for path in written_dirs if path.exists()
    ] == [final_dir]
