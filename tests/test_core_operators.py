"""Test the core operators against brute-force references, with and without hot keys."""

import random
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subsight.operators.core.components import find_connected_components
from subsight.operators.core.intervals import fill_missing_periods, merge_intervals
from subsight.operators.core.joins import null_safe_join
from subsight.operators.core.merge import replace_slices, upsert
from subsight.operators.core.scan import (
    CHUNK_COLUMN,
    WEIGHT_COLUMN,
    ChunkedTimeline,
    asof_join,
    running_max,
    running_min,
    running_sum,
    salted_join,
)
from subsight.sources.schemas import SchemaError
from tests.helpers import HOT_KEY_TEST_SETTINGS, make_df, values

AGGREGATES = {
    "low": (running_min, min),
    "high": (running_max, max),
    "total": (running_sum, sum),
}


def make_running_aggregates():
    return {
        name: running_agg(F.col("amount"))
        for name, (running_agg, _) in AGGREGATES.items()
    }


def compute_expected_aggregates(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return tuple(
        python_agg(non_null) if non_null else None
        for _, python_agg in AGGREGATES.values()
    )


def make_skewed_rows(seed, count):
    """Generate (id, key, time, amount) rows with 0 and null as hot keys."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice([0, 0, None, rng.randrange(40)]),
            rng.choice([None, *range(25)]),
            rng.choice([None, rng.randrange(-99, 99)]),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("cut", [False, True])
def test_scan_aggregates_exactly_the_preceding_rows(spark, configure, cut, backward):
    configure(HOT_KEY_TEST_SETTINGS if cut else {})
    rows = make_skewed_rows(1, 400)
    unordered_df = make_df(spark, "id int, key int, time int, amount int", rows)
    scanned_df = ChunkedTimeline.of(unordered_df, ["key"], ["time", "id"]).scan(
        make_running_aggregates(), backward
    )

    rows.sort(
        key=lambda row: (-1 if row[2] is None else row[2], row[0]), reverse=backward
    )
    expected = [
        (
            row[0],
            *compute_expected_aggregates(
                prior[3] for prior in rows[:index] if prior[1] == row[1]
            ),
        )
        for index, row in enumerate(rows)
    ]
    assert values(scanned_df, "id", *AGGREGATES) == sorted(expected)
    assert (scanned_df.select(CHUNK_COLUMN).distinct().count() > 4) == cut


def test_scan_splits_hot_key_across_chunks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = F.when(F.col("id") < 100_000, -1).otherwise(F.col("id"))
    skewed_df = spark.range(300_000).withColumn("key", key)
    scanned_df = ChunkedTimeline.of(skewed_df, ["key"], ["id"]).scan(
        {"before": running_sum(F.lit(1))}
    )

    (max_chunk_rows,) = (
        scanned_df.groupBy("key", CHUNK_COLUMN).count().agg(F.max("count")).first()
    )
    assert max_chunk_rows < 25_000
    assert scanned_df.filter("key = -1 and coalesce(before, 0) != id").isEmpty()


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_matches_range_join(spark, configure, inclusive, forward):
    configure(HOT_KEY_TEST_SETTINGS)
    left = make_skewed_rows(2, 200)
    right = make_skewed_rows(3, 200)
    joined_df = asof_join(
        make_df(spark, "id int, key int, asked int, unused int", left),
        make_df(spark, "id int, key int, time int, amount int", right),
        ["key"],
        "asked",
        "time",
        make_running_aggregates(),
        inclusive=inclusive,
        forward=forward,
    )

    def is_in_range(time, as_of):
        if time is None or as_of is None:
            return False
        return inclusive if time == as_of else (time > as_of) == forward

    expected = [
        (
            row_id,
            *compute_expected_aggregates(
                r[3] for r in right if r[1] == key and is_in_range(r[2], as_of)
            ),
        )
        for row_id, key, as_of, _ in left
    ]
    assert values(joined_df, "id", *AGGREGATES) == expected


@pytest.mark.parametrize("sizes", [[], [(0, 150), (None, 80), (1, 999), (2, 1)]])
def test_salted_join_matches_inner_join_regardless_of_size_estimates(
    spark, configure, sizes
):
    configure(HOT_KEY_TEST_SETTINGS)
    skewed_df = make_df(
        spark, "id int, key int, time int, amount int", make_skewed_rows(4, 300) * 2
    )
    labels_df = make_df(
        spark, "key int, label int", [(0, 1), (0, 1), (0, 2), (None, 3), (1, 4), (7, 5)]
    )
    joined_df = salted_join(
        skewed_df,
        labels_df,
        ["key"],
        make_df(spark, f"key int, {WEIGHT_COLUMN} bigint", sizes),
    )
    assert values(joined_df) == values(skewed_df.join(labels_df, "key"))


def test_null_safe_join_matches_nulls_without_duplicating_key_columns(spark):
    left_df = make_df(spark, "key int, a int", [(None, 1), (0, 2)])
    right_df = make_df(spark, "key int, b int", [(None, 3), (5, 4)])
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert values(joined_df) == [(0, 2, None), (5, None, 4), (None, 1, 3)]


INTERVAL = "key int, start_date date, end_date date"
INTERVALS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 30), st.none() | st.integers(0, 5)),
    max_size=40,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(INTERVALS_STRATEGY)
def test_merge_intervals_preserves_coverage_with_fewest_intervals(spark, intervals):
    def offset_to_date(offset):
        return None if offset is None else date(2024, 2, 1) + timedelta(days=offset)

    def get_points(start, end):
        """Return half-day points, end inclusive, so only touching or overlapping intervals connect."""
        end_ordinal = (end or offset_to_date(99)).toordinal()
        return set(range(2 * start.toordinal(), 2 * end_ordinal + 1))

    rows = [
        (k, offset_to_date(s), offset_to_date(None if length is None else s + length))
        for k, s, length in intervals
    ]
    merged_df = merge_intervals(make_df(spark, INTERVAL, rows), ["key"])
    merged_rows = sorted(merged_df.collect())

    for key in range(4):
        covered = set().union(
            *[get_points(start, end) for k, start, end in rows if k == key]
        )
        point_sets = [
            get_points(s.start_date, s.end_date) for s in merged_rows if s.key == key
        ]
        assert set().union(*point_sets) == covered
        assert list(map(min, point_sets)) == sorted(
            p for p in covered if p - 1 not in covered
        )
        assert [s.stretch for s in merged_rows if s.key == key] == list(
            range(1, len(point_sets) + 1)
        )


def test_far_future_end_date_is_not_treated_as_open_ended(spark):
    intervals_df = make_df(spark, INTERVAL, [(1, "2024-01-01", "9999-12-31")])
    assert values(merge_intervals(intervals_df, ["key"]), "end_date") == [
        ("9999-12-31",)
    ]


def test_fill_missing_periods_zero_fills_and_stops_at_last_period(spark):
    counts_df = make_df(
        spark,
        "key string, month date, n int",
        [(None, "2024-01-01", 5), (None, "2024-03-01", 7), (None, "2024-09-01", 9)],
    )
    filled_df = fill_missing_periods(
        counts_df, ["key"], "month", "month", F.lit(date(2024, 4, 1))
    )
    assert values(filled_df, "month", "n") == [
        ("2024-01-01", 5),
        ("2024-02-01", 0),
        ("2024-03-01", 7),
        ("2024-04-01", 0),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(2500, leaf) for leaf in range(2000, 3000)],
        *[(rng.randrange(200), rng.randrange(200)) for _ in range(120)],
    ]
    root_by_node = {node: node for edge in edges for node in edge}
    while pending_edges := [
        (a, b) for a, b in edges if root_by_node[a] != root_by_node[b]
    ]:
        for a, b in pending_edges:
            root_by_node[a] = root_by_node[b] = min(root_by_node[a], root_by_node[b])

    roots_df = find_connected_components(
        make_df(spark, "a int, b int", [*edges, (7, None)]), "a", "b"
    )
    assert values(roots_df) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )


STORED_ROWS = [(1, "A", 1), (1, "B", 2), (2, "A", 3), (None, "A", 4)]


@pytest.mark.parametrize(
    ("merge", "keys", "wanted"),
    [
        (
            upsert,
            ["day", "channel"],
            [(1, "A", 9), (1, "B", 2), (2, "A", 3), (None, "A", 8)],
        ),
        (replace_slices, ["day"], [(1, "A", 9), (2, "A", 3), (None, "A", 8)]),
    ],
)
def test_merges_are_null_safe_and_idempotent(spark, merge, keys, wanted):
    target_df = make_df(spark, "day int, channel string, credit int", STORED_ROWS)
    batch_df = make_df(
        spark, "day int, channel string, credit int", [(1, "A", 9), (None, "A", 8)]
    )
    merged_df = merge(target_df, batch_df, keys)
    assert values(merged_df) == wanted
    assert values(merge(merged_df, batch_df, keys)) == wanted


def test_upsert_adds_new_columns_and_preserves_target_only_columns(spark):
    target_df = make_df(spark, "key int, old int", [(1, 10), (2, 20)])
    batch_df = make_df(spark, "key int, new string", [(2, "b"), (3, "c")])
    assert values(upsert(target_df, batch_df, ["key"])) == [
        (1, 10, None),
        (2, 20, "b"),
        (3, None, "c"),
    ]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [("key int, old string", "old is string"), ("old int", "key is missing")],
)
def test_upsert_rejects_type_mismatch_or_missing_key(spark, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        upsert(
            make_df(spark, "key int, old int", []), make_df(spark, columns, []), ["key"]
        )
