"""Tests for last-touch attribution, including join fan-out on hot customer and person keys."""

from datetime import datetime, timedelta

import pytest

from subsight.operators.attribution import last_touch, windows
from subsight.operators.attribution.identity import identity_clusters
from subsight.operators.core.scan import HOT_KEY_SETTING
from subsight.plans.last_touch import queries
from subsight.plans.sql_checks import check_sql
from tests.helpers import make_df, run_sql, table, values

DECISION_SCHEMA = (
    "customer_id bigint, order_id bigint, is_order_pending boolean, prior_order_id bigint,"
    " prior_order_created_ts timestamp_ntz, max_action_timestamp timestamp_ntz"
)
JOURNEY = [
    ("01-01 00:00", "Search"),
    ("01-03 09:00", "Email"),
    ("01-03 17:00", "Email"),
    ("01-08 00:00", "Unknown"),
    ("01-10 12:00", "Direct"),
    ("01-11 00:00", "Social"),
]
CREDIT_COLUMNS = ("event_occurred_ts", "attribution_source_sk")


@pytest.fixture
def decision(spark):
    return make_df(
        spark,
        DECISION_SCHEMA,
        [(7, 2, False, 1, "2024-01-01 00:00", "2024-01-10 12:00")],
    )


@pytest.fixture
def sources(spark):
    known_sources = ("Search", "Email", "Social", "Direct")
    return table(
        spark,
        "attribution_sources",
        [{"attribution_source_sk": name} for name in known_sources],
    )


def links(spark, *pairs):
    return make_df(spark, "customer_id bigint, person_id bigint", pairs)


def touches(spark, journey, person=1):
    rows = [
        {
            "person_id": person,
            "event_occurred_ts": f"2024-{time}",
            "event_occurred_date": f"2024-{time[:5]}",
            "attribution_source_sk": source,
        }
        for time, source in journey
    ]
    return table(spark, "web_touches", rows)


def test_prefers_marketing_touch_over_later_direct_and_unknown_touches(
    spark, decision, sources
):
    attributed_df = last_touch.last_non_direct_by_order(
        decision, links(spark, (7, 1)), touches(spark, JOURNEY), sources
    )
    assert values(attributed_df, *CREDIT_COLUMNS) == [("2024-01-03 17:00", "Email")]


def test_falls_back_to_latest_touch_without_marketing_touch_in_window(
    spark, decision, sources
):
    journey = [touch for touch in JOURNEY if touch[1] != "Email"]
    attributed_df = last_touch.last_non_direct_by_order(
        decision, links(spark, (7, 1)), touches(spark, journey), sources
    )
    assert values(attributed_df, *CREDIT_COLUMNS) == [("2024-01-10 12:00", "Direct")]


def test_last_touch_any_source_breaks_ties_by_source_then_person(spark, decision):
    tied_touches = [("01-05 00:00", None), ("01-05 00:00", "b")]
    touches_df = touches(spark, tied_touches).union(
        touches(spark, [("01-05 00:00", "B")], person=3)
    )
    touches_df = touches_df.union(touches(spark, [("01-05 00:00", "B")], person=2))
    identity_df = links(spark, (7, 1), (7, 2), (7, 3))
    attributed_df = last_touch.last_touch_any_source(decision, identity_df, touches_df)
    assert values(attributed_df, "attribution_source_sk", "person_id") == [("B", 2)]


@pytest.mark.parametrize(
    ("times", "credited"),
    [
        (["01-01 00:00", "01-10 12:00:00.000001"], []),
        (["01-01 00:00", "01-10 12:00"], [("2024-01-10 12:00", "Email")]),
    ],
)
def test_window_excludes_start_and_includes_end(spark, decision, times, credited):
    identity_df = links(spark, (7, 1), (7, 1))
    touches_df = touches(spark, [(t, "Email") for t in times] * 2)
    assert (
        values(
            last_touch.last_touch_any_source(decision, identity_df, touches_df),
            *CREDIT_COLUMNS,
        )
        == credited
    )


def test_direct_label_is_configurable(spark, decision, sources):
    attributed_df = last_touch.last_non_direct_by_order(
        decision, links(spark, (7, 1)), touches(spark, JOURNEY), sources, direct="Email"
    )
    assert values(attributed_df, *CREDIT_COLUMNS) == [("2024-01-10 12:00", "Direct")]


@pytest.mark.parametrize("hot_key_rows", [50_000, 30])
def test_pushes_down_time_bounds_and_writes_timeline_only_for_hot_keys(
    spark, awkward_dir, configure, writes, hot_key_rows
):
    configure({HOT_KEY_SETTING: str(hot_key_rows)})
    queries.last_non_direct_by_order(spark, awkward_dir)
    scans = [
        line
        for _, plan in writes
        for line in plan.splitlines()
        if "web_touches" in line
    ]
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(event_occurred_ts" in scan
        assert "LessThanOrEqual(event_occurred_ts" in scan
    assert any("/timeline-" in location for location, _ in writes) == (
        hot_key_rows == 30
    )


def test_dedupe_daily_touches_keeps_latest_within_window(spark, decision):
    journey = [*JOURNEY, ("01-10 11:00", "Social"), ("01-10 13:00", "Social")]
    deduped_df = windows.dedupe_daily_touches(
        decision, links(spark, (7, 1)), touches(spark, journey)
    )
    assert values(deduped_df, *CREDIT_COLUMNS) == [
        ("2024-01-03 17:00", "Email"),
        ("2024-01-08", "Unknown"),
        ("2024-01-10 11:00", "Social"),
        ("2024-01-10 12:00", "Direct"),
    ]


@pytest.mark.parametrize(
    ("lookback", "wanted"),
    [
        (timedelta(days=6, hours=19), ("Email", False)),
        (timedelta(days=6, hours=19, microseconds=-1), ("Direct", True)),
    ],
)
def test_lookback_boundary_is_inclusive(spark, decision, sources, lookback, wanted):
    action_df = decision.selectExpr(
        "*", "'upsell' as product_action", "max_action_timestamp as action_ts"
    )
    attributed_df = last_touch.last_non_direct_with_lookback(
        action_df, links(spark, (7, 1)), touches(spark, JOURNEY), sources, lookback
    )
    assert values(attributed_df, "attribution_source_sk", "source_changed") == [wanted]


def test_hot_customer_and_hot_person_do_not_fan_out_across_identity_links(spark):
    other_ids = range(1, 201)
    timestamps = [datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(202)]
    decision_rows = [
        (0, n, False, 0, timestamps[n - 1], timestamps[n]) for n in other_ids
    ]
    decision_rows += [
        (n, 1000 + n, False, 0, timestamps[0], timestamps[-1]) for n in other_ids
    ]
    touch_rows = [
        {"person_id": p, "event_occurred_ts": timestamps[n]}
        for n in other_ids
        for p in (0, n)
    ]
    identity_df = links(
        spark, (0, 0), *[(0, n) for n in other_ids], *[(n, 0) for n in other_ids]
    )

    decisions_df = make_df(spark, DECISION_SCHEMA, decision_rows)
    join_inputs = windows.DecisionWindows.of(
        decisions_df, "max_action_timestamp", identity_df
    ).meet(table(spark, "web_touches", touch_rows))
    assert join_inputs.windows.count() <= 2 * len(decision_rows)
    assert join_inputs.touches.count() <= 2 * len(touch_rows)


def test_identity_clusters_link_transitively_but_not_via_nulls_or_id_collisions(spark):
    identity_df = links(
        spark, (3, 1), (2, 1), (2, 9), (5, 9), (5, 9), (1, None), (9, None), (None, 1)
    )
    assert values(identity_clusters(identity_df)) == [
        (1, 1, 1, 0, 0),
        (2, 2, 3, 2, 2),
        (3, 2, 3, 2, 1),
        (5, 2, 3, 2, 1),
        (9, 9, 1, 0, 0),
    ]


def test_approx_reach_is_close_to_exact_count(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_rows = run_sql(
        data_dir,
        """
        SELECT marketing_channel, month, count(*) AS touch_rows,
            count(DISTINCT person_id) AS persons
        FROM (SELECT *, date_trunc('month', event_occurred_date)::DATE AS month FROM web_touches)
        LEFT JOIN attribution_sources USING (attribution_source_sk)
        WHERE person_id IS NOT NULL AND event_occurred_date IS NOT NULL
        GROUP BY marketing_channel, ROLLUP (month)
        """,
    ).to_pylist()
    estimates = {
        row[:2]: row for row in queries.approx_source_reach(spark, data_dir).collect()
    }

    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["marketing_channel"], row["month"]]
        assert estimate.touch_rows == row["touch_rows"]
        assert estimate.approx_persons == pytest.approx(row["persons"], rel=0.04, abs=1)


def test_approx_age_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    ages = {}
    for row in run_sql(data_dir, check_sql("last_non_direct_by_action")).to_pylist():
        age = (row["action_ts"] - row["event_occurred_ts"]) // timedelta(seconds=1)
        ages.setdefault(row["product_action"], []).append(age)
    estimates = queries.approx_touch_age_quantiles(spark, data_dir).collect()

    assert len(estimates) == 4 * len(ages)
    for action, percentile, count, estimate in estimates:
        assert count == len(ages[action]) and estimate in ages[action]
        assert (
            sum(age < estimate for age in ages[action]) <= percentile / 100 * count + 1
        )
        assert (
            sum(age <= estimate for age in ages[action]) >= percentile / 100 * count - 1
        )
