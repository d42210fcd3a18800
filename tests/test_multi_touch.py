"""Tests for path cleaning and the four attribution models against hand-computed and brute-force results."""

import random
import tracemalloc
from collections import Counter
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from subsight.functions import paths
from subsight.operators.attribution import chain_math, journeys, markov, reconciliation
from subsight.operators.attribution.chain_solver import STATES_SETTING
from subsight.operators.attribution.credit import CREDITS, attribute
from subsight.operators.attribution.extract import (
    extract_campaign_journeys,
    model_paths,
)
from subsight.operators.attribution.steps import CHANNEL_COLUMN, build_journey_steps
from subsight.plans.multi_touch import queries
from subsight.sources.shop import Shop
from tests.helpers import (
    HOT_KEY_TEST_SETTINGS,
    assert_same_rows,
    run_reference_sql,
    make_df,
    table,
    values,
)

PATH_COUNTS_SCHEMA = (
    "region string, key_path string, converted bigint, non_converted bigint"
)


def make_journey_steps(spark, path_counts):
    return build_journey_steps(
        make_df(spark, PATH_COUNTS_SCHEMA, path_counts), ["region"]
    )


def collect_channel_credit(spark, path_counts):
    rows = attribute(make_journey_steps(spark, path_counts), ["region"]).collect()
    return {(row.region, row[CHANNEL_COLUMN]): row for row in rows}


def make_random_path_counts(seed, channels_by_region):
    rng = random.Random(seed)
    return [
        (
            region,
            " > ".join(rng.choices(channels, k=rng.randint(2, 7))),
            rng.randint(0, 3),
            rng.randint(1, 3),
        )
        for region, channels in channels_by_region.items()
        for _ in range(25)
    ]


def compute_conversion_probability(path_counts, without=None):
    """Compute the conversion probability by raising the transition matrix to a high power.

    Journeys that enter the ``without`` channel count as non-converting.
    """
    weights = Counter()
    for _, path, converted, non_converted in path_counts:
        states = [0, *path.split(" > ")]
        for edge in pairwise(states):
            weights[edge] += converted + non_converted
        weights[states[-1], 1] += converted
        weights[states[-1], 2] += non_converted
    state_index = {
        s: n
        for n, s in enumerate(dict.fromkeys([0, 1, 2, *[dst for _, dst in weights]]))
    }
    transition_matrix = np.zeros((len(state_index), len(state_index)))
    for (src, dst), weight in weights.items():
        transition_matrix[state_index[src], state_index[dst]] = weight
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    if without is not None:
        transition_matrix[:, state_index[without]] = 0
    transition_matrix[1, 1] = 1
    return np.linalg.matrix_power(transition_matrix, 2**20)[0, 1]


def test_paths_are_labelled_and_trimmed(spark):
    cases = [
        (None, "MISSING", "MISSING"),
        ("", "MISSING", "MISSING"),
        ("None", "MISSING", "MISSING"),
        ("A > MISSING > Direct", "A > MISSING", "MISSING"),
        ("A > missing", "A > missing", None),
        ("Direct > Direct", "Direct > Direct", "Direct"),
        ("A > Direct > Direct", "A", None),
        ("Direct > A > Direct > B > Direct", "Direct > A > Direct > B", None),
        ("A > Paid Direct", "A > Paid Direct", None),
        ("Direct > None", "Direct > None", None),
        (" > Direct", "", None),
        ("A > > > Direct", "A > >", None),
    ]
    raw_df = make_df(
        spark, "id int, path string", [(n, case[0]) for n, case in enumerate(cases)]
    )
    path = F.col("path")
    cleaned_df = raw_df.select(
        "id",
        path,
        paths.trim_trailing_direct(paths.fill_missing_path(path)).alias("clean"),
        paths.get_bypass_label(path).alias("label"),
    )
    assert [row[1:] for row in values(cleaned_df)] == cases


def test_attribution_matches_hand_computed_example(spark):
    path_counts = [
        ("A > B", 2, 1),
        ("A", 1, 2),
        ("B > Direct > A > C", 1, 0),
        ("C", 0, 1),
        ("Direct", 5, 0),
    ]
    credit = collect_channel_credit(spark, [(None, *row) for row in path_counts])
    expected = {
        "A": (56 / 29, 3, 1, 7 / 3, 3 / 4),
        "B": (124 / 87, 1, 2, 4 / 3, 31 / 56),
        "C": (56 / 87, 0, 1, 1 / 3, 1 / 4),
        "Direct": (5, 5, 5, 5, None),
        "MISSING": (0, 0, 0, 0, None),
    }
    assert {channel: row[2:] for (_, channel), row in credit.items()} == {
        channel: pytest.approx(metrics) for channel, metrics in expected.items()
    }


def test_non_converting_group_gets_zero_credit_and_null_removal_effects(spark):
    credit = collect_channel_credit(
        spark, [("EU", "A > B", 0, 4), ("EU", None, 2, 0), ("UK", "Direct", 0, 1)]
    )
    assert credit["EU", "A"][2:] == (0, 0, 0, 0, None)
    assert credit["EU", "MISSING"][2:] == (2, 2, 2, 2, None)
    assert {channel for region, channel in credit if region == "UK"} == {
        "Direct",
        "MISSING",
    }


@pytest.mark.parametrize("states_per_task", ["1024", "8"])
def test_removal_effects_match_brute_force(spark, configure, states_per_task):
    configure({STATES_SETTING: states_per_task})
    channels = {
        None: "ABCDEFG",
        "EU": ["START", "CONVERSION", "NULL", ""],
        "NA": "ABCDEFGHIJKL",
    }
    path_counts = make_random_path_counts(5, channels) + [
        ("NA", " > ".join("AB" * 700), 1, 0),
        ("NA", "Z", 0, 3),
    ]
    credit = collect_channel_credit(spark, path_counts)

    for region, names in channels.items():
        region_rows = [row for row in path_counts if row[0] == region]
        for name in names:
            effect = 1 - compute_conversion_probability(
                region_rows, without=name
            ) / compute_conversion_probability(region_rows)
            assert credit[region, name].removal_effect == pytest.approx(
                effect, abs=1e-9
            )
        for column in CREDITS:
            total = sum(row[column] for row in credit.values() if row.region == region)
            assert total == pytest.approx(sum(row[2] for row in region_rows))
    assert credit["NA", "Z"].removal_effect == 0


@pytest.mark.parametrize("states_per_task", ["1024", "2"])
def test_channel_probabilities_with_self_loop(spark, configure, states_per_task):
    configure({STATES_SETTING: states_per_task})
    steps_df = make_journey_steps(spark, [("NA", "A > A > B", 1, 0), ("NA", "A", 0, 1)])
    edges_df = markov.build_markov_transitions(steps_df, ["region"])
    probabilities = values(markov.compute_channel_probabilities(edges_df, ["region"]))
    assert [row[2:] for row in probabilities] == [
        pytest.approx((1, 0.5, 2)),
        pytest.approx((0.5, 1, 1)),
    ]


def test_single_task_solver_peak_memory_is_close_to_matrix_size(spark):
    def profile_solver(chains):
        # Warm up the worker so that first-call module imports are excluded from the measurement.
        chain_math.solve_chains(chains)
        tracemalloc.start()
        try:
            return (
                chain_math.solve_chains(chains).flatten(),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    states = [f"{i:04}" for i in range(2000)]
    edges = [(*step, 1, False) for step in pairwise([None, *states, *states, None])]
    edge_fields = {
        "origin": pa.string(),
        "target": pa.string(),
        "weight": pa.int64(),
        "lost": pa.bool_(),
    }
    chains = pa.array([edges], pa.list_(pa.struct(edge_fields)))
    [(solution, peak_bytes)] = (
        spark.sparkContext.parallelize([chains], 1).map(profile_solver).collect()
    )
    assert solution.field("from_itself").to_pylist() == pytest.approx([2] * len(states))
    assert peak_bytes < 1.5 * 8 * len(states) ** 2


def test_large_chains_are_written_with_one_tile_per_row_group(
    spark, configure, monkeypatch
):
    def spy_parquet(writer, location):
        original_parquet(writer, location)
        if "/tiles-" in location:
            files = ds.dataset(location).get_fragments()
            row_group_sizes.extend(
                group.num_rows for file in files for group in file.row_groups
            )

    rng, path_counts = random.Random(3), []
    for region, num_channels in {None: 1700, "EU": 1200, "NA": 5}.items():
        touches = rng.sample(
            [str(i) for i in range(num_channels)] * 4, 4 * num_channels
        )
        path_counts += [
            (region, " > ".join(touches[n::10]), n % 3, 1) for n in range(10)
        ]
    edges_df = markov.build_markov_transitions(
        make_journey_steps(spark, path_counts), ["region"]
    )
    untiled_result = markov.compute_channel_probabilities(
        edges_df, ["region"]
    ).toArrow()

    row_group_sizes = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    configure({STATES_SETTING: "1024"})
    assert_same_rows(
        markov.compute_channel_probabilities(edges_df, ["region"]).toArrow(),
        untiled_result,
    )
    assert set(row_group_sizes) == {1}
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") != "1"


def test_touches_are_assigned_to_next_checkout(spark):
    events = [
        ("01-01", "b", None),
        ("01-01", "B", None),
        ("01-01", "B", None),
        ("01-02", "", None),
        ("01-02", None, None),
        ("01-02", "x", 8),
        ("01-02", "x", 5),
        ("01-03", "C", None),
        ("01-04", "x", 5),
    ]
    rows = [
        {
            "person_id": 1,
            "event_occurred_ts": f"2024-{day}",
            "attribution_source_sk": source,
            "order_id": order_id,
        }
        for day, source, order_id in events
    ]
    paths_df = journeys.collect_paths(table(spark, "web_touches", rows))
    assert values(paths_df, "order_id", "key_path", "touch_count") == [
        (5, "B > b > MISSING", 3),
        (8, None, 0),
        (None, "C", 1),
    ]


def assert_steps_match_collected_paths(touches_df):
    path_counts_df = journeys.collect_paths(touches_df).selectExpr(
        "trunc(coalesce(date(conversion_ts), last_touch_date), 'month') as month",
        "key_path",
        "bigint(order_id is not null) as converted",
        "bigint(order_id is null) as non_converted",
    )
    actual_df = journeys.build_monthly_journey_steps(touches_df)
    assert_same_rows(
        actual_df.toArrow(), build_journey_steps(path_counts_df, ["month"]).toArrow()
    )


def test_steps_from_touches_match_steps_from_collected_paths(shop, configure):
    configure(HOT_KEY_TEST_SETTINGS)
    assert_steps_match_collected_paths(shop["web_touches"])


def test_steps_match_collected_paths_when_sources_contain_partial_separators(
    spark, configure
):
    configure(HOT_KEY_TEST_SETTINGS)
    rng = random.Random(3)
    sources = [
        "A >",
        "> B",
        ">",
        "Direct >",
        "> >",
        " >",
        "A > ",
        "> > >",
        "B",
        "Direct",
    ]
    rows = [
        {
            "person_id": max(rng.randrange(-20, 40), 0),
            "event_occurred_ts": f"2024-01-{rng.randrange(10, 29)}",
            "attribution_source_sk": rng.choice(sources),
            "order_id": i if rng.random() < 0.1 else None,
        }
        for i in range(500)
    ]
    assert_steps_match_collected_paths(table(spark, "web_touches", rows))


def test_campaign_attribution_matches_reference_sql(spark, awkward_dir):
    actual = queries.campaign_level_attribution(spark, awkward_dir).toArrow()
    expected = run_reference_sql(awkward_dir, "campaign_level_attribution")
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("states_per_task", ["4096", "1024"])
def test_removal_effects_match_brute_force_with_over_1000_campaigns(
    spark, data_root, configure, states_per_task
):
    configure({STATES_SETTING: states_per_task})
    data_dir = str(data_root / "sf0.01")
    sale_date = date(2025, 6, 14)
    group_filter = "region = 'NA' AND mta_order_type = 'winback'"
    credit_df = queries.campaign_level_attribution(
        spark, data_dir, start=sale_date, end=sale_date
    ).filter(group_filter)
    effects = values(credit_df.dropna(), "removal_effect", "campaign_key")
    journeys_df = extract_campaign_journeys(
        Shop.from_folder(spark, data_dir)["campaign_paths"]
    )
    path_counts = model_paths(
        journeys_df.filter(F.col("order_date") == sale_date).filter(group_filter),
        ["region"],
    ).collect()

    assert len(effects) > 1200
    baseline = compute_conversion_probability(path_counts)
    for effect, campaign in (effects[-1], effects[len(effects) // 2]):
        assert effect == pytest.approx(
            1 - compute_conversion_probability(path_counts, campaign) / baseline,
            abs=1e-9,
        )


class TestReview:
    @pytest.fixture
    def review(self, spark):
        def build_report(credit_by_month, orders_by_month):
            credit_df = make_df(
                spark,
                "order_date date, region string, mta_order_type string, markov_conversions double",
                [
                    (date(2024, month, 9), "NA", "winback", total)
                    for month, total in credit_by_month.items()
                ],
            )
            order_counts_df = make_df(
                spark,
                "month date, mta_order_type string, raw_orders bigint",
                [
                    (date(2024, month, 1), "winback", total)
                    for month, total in orders_by_month.items()
                ],
            )
            reconciled_df = reconciliation.reconcile_attribution(
                credit_df, order_counts_df
            )
            return reconciliation.discrepancy_report(reconciled_df)

        return build_report

    def test_flags_discrepancies_including_unmatched_months(self, review):
        report_df = review({1: 12.0, 2: 1234.0, 4: 33.0}, {1: 16, 3: 2, 4: 32})
        assert values(report_df, "overall_status") == [("warning",)] * 4
        assert values(report_df, "report_line", "pct_diff") == [
            (
                "  2024-01  winback   markov:       12  raw:       16  diff: -4 :warning:",
                -25,
            ),
            (
                "  2024-02  winback   markov:    1,234  raw:        0  diff: +1234 :warning:",
                None,
            ),
            (
                "  2024-03  winback   markov:        0  raw:        2  diff: -2 :warning:",
                -100,
            ),
            (
                "  2024-04  winback   markov:       33  raw:       32  diff: +1 :warning:",
                3.12,
            ),
        ]

    def test_ignores_floating_point_error(self, review):
        assert values(
            review({1: 16 - 1e-11}, {1: 16}), "report_line", "overall_status"
        ) == [("  2024-01  winback   markov:       16  raw:       16  diff: +0", "ok")]
