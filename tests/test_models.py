"""The propensity models: held-out quality, and that the future cannot reach a score."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from subsight.models.churn import score_churn
from subsight.models.cross_sell import score_cross_sell
from subsight.models.logistic import fit_logistic, outcome_to_counts, evaluate_scores
from subsight.models.path_conversion import score_paths
from subsight.plans.propensity import queries
from subsight.plans.sql_checks import check_sql
from subsight.sources.shop import Shop
from tests.helpers import assert_same_rows, make_df, run_sql, values


def brute_force_auc(scores, positives, negatives):
    """Compare every positive case with every negative one."""
    wins = (np.sign(np.subtract.outer(scores, scores)) + 1) / 2
    return positives @ wins @ negatives / positives.sum() / negatives.sum()


@pytest.fixture
def scored(spark, data_root, tmp_path):
    """Runs a model on the largest sample, and returns its scores and its own quality report."""

    def run(query):
        scores = query(spark, str(data_root / "sf0.1"), output=str(tmp_path)).toArrow()
        (quality,) = pq.read_table(tmp_path / query.__name__ / "quality").to_pylist()
        probabilities = scores.columns[-1].to_numpy()
        assert ((probabilities > 0) & (probabilities < 1)).all()
        return scores, quality

    return run


@pytest.fixture
def sample(spark, data_root):
    return Shop.from_folder(spark, str(data_root / "sf0.01"))


def test_churn_scores_rank_and_calibrate_on_the_held_out_month(scored, data_root):
    scores, quality = scored(queries.churn_propensity)
    population = f"""
        SELECT customer_id, tenure_days, is_churned AS churned FROM ({check_sql("island_months")})
        WHERE is_opening AND month = '2025-06-01'
    """
    assert_same_rows(
        scores.drop("churn_probability"), run_sql(data_root / "sf0.1", population)
    )

    churned = scores["churned"].to_numpy().astype(float)
    probability = scores["churn_probability"].to_numpy()
    area = brute_force_auc(probability, churned, 1 - churned)
    assert area >= 0.6 and quality["auc"] == pytest.approx(area, abs=1e-3)
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.02)


def test_cross_sell_scores_rank_the_held_out_quarter(scored, data_root):
    scores, quality = scored(queries.cross_sell_propensity)
    population = f"""
        SELECT customer_id, bool_or(family = 'b' AND order_created_ts < '2025-07-01') AS bought_b
        FROM ({check_sql("first_family_orders")})
        GROUP BY customer_id
        HAVING list(family) FILTER (order_created_ts < '2025-04-01') = ['a']
    """
    assert_same_rows(
        scores.drop("buy_probability"), run_sql(data_root / "sf0.1", population)
    )
    assert quality["auc"] >= 0.62


def test_path_scores_rank_the_held_out_journeys(scored, data_root):
    scores, quality = scored(queries.path_conversion_model)
    population = f"""
        SELECT model_path, sum(COLUMNS('converted'))::BIGINT FROM ({check_sql("model_paths")})
        WHERE mta_order_type = 'winback' AND region IS NOT NULL AND order_date >= '2025-04-01'
        GROUP BY model_path
    """
    held_out = run_sql(data_root / "sf0.1", population)
    assert_same_rows(scores.drop("conversion_probability"), held_out)
    assert quality["auc"] >= 0.72


def test_churn_scores_ignore_everything_from_the_scored_month_on(sample):
    month = date(2025, 6, 1)
    history, orders, actions = (
        sample[name]
        for name in ("status_history", "shop_orders", "subscription_actions")
    )
    known_end = F.when(F.col("end_date") < month, F.col("end_date"))
    blind = score_churn(
        history.filter(F.col("start_date") < month)
        .withColumn("end_date", known_end)
        .repartition(3),
        orders.filter(F.col("order_created_ts") < month),
        actions.filter(F.col("action_created_ts") < month),
        month,
    )
    sighted = score_churn(history, orders, actions, month)
    assert values(blind.drop("churned")) == values(sighted.drop("churned"))


def test_cross_sell_scores_ignore_everything_from_the_cut_on(sample):
    cut = date(2025, 4, 1)
    orders, lines, actions = (
        sample[name] for name in ("shop_orders", "order_lines", "subscription_actions")
    )
    earlier = orders.filter(F.col("order_created_ts") < cut)
    blind = score_cross_sell(
        earlier,
        lines.join(earlier, "order_id", "left_semi"),
        actions.filter(F.col("action_created_ts") < cut),
        cut,
    )
    sighted = score_cross_sell(orders, lines, actions, cut)
    assert values(blind.drop("bought_b")) == values(sighted.drop("bought_b"))


def test_path_scores_cover_unseen_channels_and_ignore_held_out_outcomes(spark):
    columns = "order_date date, model_path string, converted int, non_converted int"

    def scores(*outcomes):
        rows = [("2025-01-01", "Good", 90, 10), ("2025-01-01", "Bad", 10, 90)]
        rows += [("2025-05-01", path, *outcomes) for path in ("Good", "Bad", "New", "")]
        paths = make_df(spark, columns, rows)
        winbacks = paths.selectExpr(
            "*", "'NA' as region", "'winback' as mta_order_type"
        )
        scored_paths = score_paths(winbacks, date(2025, 4, 1))
        return dict(values(scored_paths, "model_path", "conversion_probability"))

    chance = scores(1, 0)
    assert chance["Bad"] < chance["New"] == chance[""] < chance["Good"]
    assert scores(0, 50) == chance


def test_no_two_channels_share_a_weight(spark):
    good = "Paid Social | salt meadow"
    bad = "Podcast | quiet harbor"
    unseen = [f"unseen {number}" for number in range(30_000)]
    rows = [("2025-01-01", good, 90, 10), ("2025-01-01", bad, 10, 90)]
    rows += [("2025-05-01", path, 1, 1) for path in (good, bad, *unseen)]
    columns = "order_date date, model_path string, converted int, non_converted int"
    paths = make_df(spark, columns, rows)
    winbacks = paths.selectExpr("*", "'NA' as region", "'winback' as mta_order_type")
    scored_paths = score_paths(winbacks, date(2025, 4, 1))
    chance = dict(values(scored_paths, "model_path", "conversion_probability"))
    (neutral,) = {chance[name] for name in unseen}
    assert chance[bad] < neutral < chance[good]


def test_with_only_one_outcome_the_model_is_the_smoothed_base_rate(spark):
    cases = spark.range(8).select(
        array_to_vector(F.array("id")).alias("features"), F.lit(False).alias("outcome")
    )
    model = fit_logistic(cases, *outcome_to_counts("outcome"))
    assert (
        values(cases.select(model.probability().alias("p")))
        == [(pytest.approx(0.1),)] * 8
    )


def test_quality_counts_every_case_and_ties_as_half(spark):
    scores = make_df(
        spark, "p double, yes int, no int", [(0.2, 1, 3), (0.8, 2, 0), (0.8, 0, 2)]
    )
    report = evaluate_scores(scores, "p", F.col("yes"), F.col("no"))
    assert values(report) == [pytest.approx((8, 3 / 8, 0.5, (1.5 + 2 * 4) / 15))]
