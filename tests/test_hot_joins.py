"""Joins on potentially skewed keys must keep a plan that AQE skew join optimization can split."""

import pytest
from pyspark.sql import functions as F

from subsight.operators.attribution import extract, windows
from subsight.operators.core.joins import null_safe_join, spread_join
from subsight.operators.core.scan import HOT_KEY_SETTING
from subsight.operators.orders import portfolio, products, transitions
from subsight.operators.orders.rules import UPSELLS
from subsight.sources.scratch import materialize
from tests.helpers import count_max_partition_and_total_rows, get_physical_plan

NUM_ROWS = 100_000
HOT_KEY_EXPR = f"if(id < {NUM_ROWS * 3 // 4}, 0, id)"
TIMESTAMP_EXPR = "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id)"


@pytest.fixture(autouse=True)
def small_thresholds(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr


def get_executed_plan(df):
    checksum_df = df.agg(F.bit_xor(F.xxhash64(*df.columns)))
    checksum_df.collect()
    return get_physical_plan(checksum_df)


def test_join_to_own_aggregate_uses_skew_join(rows):
    skewed_df = rows("id", f"{HOT_KEY_EXPR} as key")
    assert "skew=true" in get_executed_plan(
        null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_touches_with_hot_person_id_use_skew_join(rows):
    decisions_df = rows(
        "id as customer_id",
        "timestamp_ntz'2023-01-01' as prior_order_created_ts",
        "timestamp_ntz'2025-01-01' as decided_at",
    )
    identity_df = rows("id as customer_id", "id as person_id")
    touches_df = rows(
        f"{HOT_KEY_EXPR} as person_id", f"{TIMESTAMP_EXPR} as event_occurred_ts"
    )
    join_inputs = windows.DecisionWindows.of(
        decisions_df, "decided_at", identity_df
    ).meet(touches_df)
    assert "skew=true" in get_executed_plan(join_inputs.touches)


def test_hot_person_touches_are_balanced_across_partitions_below_skew_threshold(
    rows, configure
):
    configure(
        {
            HOT_KEY_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        }
    )
    decisions_df = rows(
        "id as customer_id",
        "timestamp_ntz'2023-01-01' as prior_order_created_ts",
        "timestamp_ntz'2025-01-01' as decided_at",
    )
    identity_df = rows("id as customer_id", "id as person_id")
    touches_df = rows(
        f"{HOT_KEY_EXPR} as person_id", f"{TIMESTAMP_EXPR} as event_occurred_ts"
    )
    decision_windows = windows.DecisionWindows.of(
        decisions_df, "decided_at", identity_df
    )
    matched_df = decision_windows.meet(touches_df.union(touches_df)).touches
    assert matched_df.toArrow().num_rows == NUM_ROWS
    partition_bytes = max(
        get_shuffle_partition_bytes(matched_df._jdf.queryExecution().executedPlan()),
        key=sum,
    )
    assert max(partition_bytes) < 2 * sum(partition_bytes) / len(partition_bytes)


def get_shuffle_partition_bytes(node):
    """Return the partition sizes in bytes for each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_partition_bytes(node.executedPlan())
    if node.nodeName() == "ShuffleQueryStage":
        return [
            list(node.mapStats().get().bytesByPartitionId()),
            *get_shuffle_partition_bytes(node.plan()),
        ]
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_partition_bytes(node.plan())
    children = map(node.children().apply, range(node.children().size()))
    return [sizes for child in children for sizes in get_shuffle_partition_bytes(child)]


def test_non_converting_paths_with_hot_person_id_use_skew_join(rows):
    open_paths_df = rows(
        f"{HOT_KEY_EXPR} as person_id",
        "date'2024-01-01' as last_touch_date",
        "string(id) as unified_attribution_key_touchpoints",
        "'Email' as marketing_channel_touchpoints",
    )
    regions_df = rows("-id as person_id", "if(id = 0, 'NA', 'EU') as region")
    assert "skew=true" in get_executed_plan(
        extract.count_non_converting_paths(open_paths_df, regions_df)
    )


def test_pending_edits_with_null_prior_order_id_use_skew_join(rows):
    tagged_edits_df = rows(
        "id as customer_id",
        "id as order_id_adjusted",
        f"nullif({HOT_KEY_EXPR}, 0) as prior_order_id",
        f"{TIMESTAMP_EXPR} as action_created_ts",
        "true as is_order_pending",
        "'Sub' as order_type",
        "'added' as flavor_action",
    )
    flag_columns = [
        f"prior_{name}_{mode}"
        for name in ("original", "flavor")
        for mode in ("otp", "sub")
    ]
    prior_orders_df = rows(
        "-id as prior_order_id", f"{TIMESTAMP_EXPR} as prior_order_created_ts"
    ).withColumns(dict.fromkeys(flag_columns, F.col("prior_order_id") == 0))
    flagged_df = transitions.flag_pending_transitions(
        tagged_edits_df, prior_orders_df, moves=UPSELLS
    )
    assert "skew=true" in get_executed_plan(flagged_df)


@pytest.mark.parametrize(
    ("variants", "join"), [(100, "BroadcastHashJoin"), (NUM_ROWS, "skew=true")]
)
def test_product_lookup_is_broadcast_only_when_small(rows, variants, join):
    lines_df = rows(
        "id as order_id",
        f"least({HOT_KEY_EXPR}, {variants}) as product_variant_id",
        "'OTP' as line_item_purchase_type",
        "'Berry' as flavor",
        "true as is_qualified_product",
        "true as is_full_size_a",
        "false as is_full_size_b",
    )
    classes_df = materialize(products.product_classes(lines_df), "classes")
    assert join in get_executed_plan(products.build_order_baskets(lines_df, classes_df))


def make_pending_additions(select_expr, customer_id_expr):
    return select_expr(
        f"{customer_id_expr} as customer_id",
        "1L as order_id_adjusted",
        f"{TIMESTAMP_EXPR} as action_created_ts",
        "true as is_order_pending",
        "'Sub' as order_type",
        "string(null) as a_action",
        "'added' as b_action",
    )


def make_tied_orders(spark, num_orders):
    """Build family A orders for a single customer, all with the same timestamp."""
    false_columns = ("has_a_otp", "has_b_otp", "has_b_sub", "held_a", "held_b")
    return spark.range(num_orders).selectExpr(
        "id % 1 as customer_id",
        "id as order_id",
        "timestamp_ntz'2023-01-01' as order_created_ts",
        "true as has_a_sub",
        *[f"false as {name}" for name in false_columns],
    )


def test_cross_sell_alerts_with_hot_customer_id_use_skew_join(rows, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    edits_df = make_pending_additions(rows, "if(id % 3 = 0, 0, id)")
    first_purchases_df = rows(
        "id as customer_id", "timestamp_ntz'2023-01-01' as first_a_ts"
    ).withColumn("first_b_ts", F.lit(None).cast("timestamp_ntz"))
    assert "skew=true" in get_executed_plan(
        portfolio.cross_sell_alerts(edits_df, first_purchases_df)
    )


def get_join_output_row_counts(node):
    """Return the output row count of each join in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_join_output_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_join_output_row_counts(node.plan())
    node_counts = (
        [node.metrics().apply("numOutputRows").value()]
        if "Join" in node.nodeName()
        else []
    )
    children = map(node.children().apply, range(node.children().size()))
    return node_counts + [
        count for child in children for count in get_join_output_row_counts(child)
    ]


def test_edits_are_aggregated_before_joining_tied_orders(spark):
    edits_df = materialize(
        make_pending_additions(spark.range(16_000).selectExpr, "0L"), "edits"
    )
    orders_df = materialize(make_tied_orders(spark, 16_000), "orders")
    result_df = portfolio.compute_pending_cross_sell_times(orders_df, edits_df)
    assert result_df.toArrow()["is_b_crossell_sub"].to_pylist() == [True] * 16_000
    assert (
        max(get_join_output_row_counts(result_df._jdf.queryExecution().executedPlan()))
        == 16_000
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
class TestFewRowsThatMakeManyPairs:
    TASKS = 32

    @pytest.fixture(autouse=True)
    def usual_thresholds(self, small_thresholds, configure, broadcast_limit):
        configure(
            {
                "spark.sql.shuffle.partitions": str(self.TASKS),
                "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
            }
        )

    def test_as_of_join_fan_out_is_balanced_across_partitions(self, spark):
        edits_df = materialize(
            make_pending_additions(spark.range(1500).selectExpr, "0L"), "edits"
        )
        orders_df = materialize(make_tied_orders(spark, 1500), "orders")
        max_rows, total_rows = count_max_partition_and_total_rows(
            portfolio.join_portfolio_as_of(orders_df, edits_df)
        )
        assert total_rows == 1500 * 1500 and max_rows <= 2 * total_rows / self.TASKS

    def test_daily_touch_join_fan_out_is_balanced_across_partitions(
        self, spark, monkeypatch
    ):
        def spy_spread_join(*args):
            joined_dfs.append(spread_join(*args))
            return joined_dfs[-1]

        joined_dfs = []
        monkeypatch.setattr(windows, "spread_join", spy_spread_join)
        orders_df = spark.range(800).selectExpr(
            "id as customer_id",
            "id as order_id",
            "timestamp_ntz'2023-12-31' as prior_order_created_ts",
            "timestamp_ntz'2024-02-01' as max_action_timestamp",
        )
        touches_df = spark.range(4200).selectExpr(
            "id % 1 as person_id",
            f"{TIMESTAMP_EXPR} as event_occurred_ts",
            "date'2024-01-01' as event_occurred_date",
            "string(id) as attribution_source_sk",
        )
        identity_df = orders_df.selectExpr(
            "customer_id", "customer_id % 1 as person_id"
        )
        assert (
            windows.dedupe_daily_touches(orders_df, identity_df, touches_df).count()
            == 800 * 4200
        )
        max_rows, total_rows = count_max_partition_and_total_rows(joined_dfs[0])
        assert total_rows == 800 * 4200 and max_rows <= 2 * total_rows / self.TASKS
