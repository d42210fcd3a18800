"""Randomly allocate per-source block quotas across shards, using only the DataFrame API.

If all blocks were shuffled and split into equal shards, each shard's per-source counts would follow
a multivariate hypergeometric distribution. These counts can be sampled without reading any blocks:
split the shards in two, sample how many of each source's blocks go to the left half, and recurse
into both halves. See Sanders, Lamm,
Hübschle-Schneider, Schrade and Dachsbacher, "Efficient Parallel Random Sampling" (2018).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each tree node is a single row, so each group of this many sources gets a separate tree.
SOURCES_PER_TREE = 256

# Repartition the nodes across all tasks after this many tree levels.
_LEVELS_PER_STAGE = 6


def split_quotas(quotas_df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each ``shard`` the draws ``first`` to ``first + blocks - 1`` of each ``source``.

    ``quotas_df`` has one row per source, with columns ``source`` and ``blocks``. A source's ranges
    cover its quota without gaps or overlaps, and shard totals differ by at most one per tree. Empty
    ranges are omitted.
    """
    rank = F.row_number().over(Window.orderBy("source")) - 1
    quota = F.struct("source", F.lit(0).cast("long").alias("first"), "blocks")
    nodes_df = (
        quotas_df.select(
            F.floor(rank / SOURCES_PER_TREE).alias("tree"), quota.alias("quota")
        )
        .groupBy("tree")
        .agg(F.sort_array(F.collect_list("quota")).alias("quotas"))
        .withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes_df = _split_nodes(nodes_df, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition("tree", "shard")
    return nodes_df.select("shard", F.inline("quotas")).filter(F.col("blocks") > 0)


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of good items in ``draws`` draws without replacement, using ``seed``.

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log probability and take the
    argmax. Outcomes more than 6 * sqrt(good) from the mean have probability below 1e-30 and are
    skipped.
    """
    mean = F.coalesce(F.try_divide(draws * good.cast("double"), good + bad), F.lit(0.0))
    max_deviation = 6 * F.sqrt(good)
    lower_bound = F.greatest(F.floor(mean - max_deviation), draws - bad, F.lit(0))
    upper_bound = F.least(F.ceil(mean + max_deviation), draws, good)

    def build_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2**52
        score = acc["log_chance"] - F.ln(-F.ln(uniform))
        pmf_ratio = (
            (good - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (bad - draws + outcome + 1)
        )
        next_state = build_state(acc["log_chance"] + F.ln(pmf_ratio), score, outcome)
        return next_state.withField("best", F.greatest(acc["best"], next_state["best"]))

    initial_state = build_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["best"]["outcome"]


def _split_nodes(nodes_df: DataFrame, seed: int) -> DataFrame:
    """Replace each node with its two children. Single-shard nodes are unchanged."""

    def build_child(shard: Column, width: Column, quota_fn) -> Column:
        quotas = F.zip_with("quotas", "left_counts", quota_fn)
        return F.struct(
            shard.alias("shard"), width.alias("width"), quotas.alias("quotas")
        )

    def get_left_quota(quota: Column, left_count: Column) -> Column:
        return quota.withField("blocks", left_count)

    def get_right_quota(quota: Column, left_count: Column) -> Column:
        shifted_quota = quota.withField("first", quota["first"] + left_count)
        return shifted_quota.withField("blocks", quota["blocks"] - left_count)

    total_blocks = F.aggregate(
        "quotas.blocks", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    left_width = F.shiftright("width", 1)
    node_seed = F.xxhash64(F.lit(seed), "tree", "shard", "width")
    children = F.array(
        build_child(F.col("shard"), left_width, get_left_quota),
        build_child(
            F.col("shard") + left_width, F.col("width") - left_width, get_right_quota
        ),
    )
    return (
        nodes_df.withColumns({"total": total_blocks, "left_width": left_width})
        .withColumn("left_total", F.expr("total * left_width DIV width"))
        .withColumn(
            "left_counts",
            _sample_multivariate_hypergeometric(
                F.col("total"), F.col("left_total"), node_seed
            ),
        )
        .select("tree", F.inline(children))
        .filter(F.col("width") > 0)
    )


def _sample_multivariate_hypergeometric(
    total: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-source counts from ``quotas``, drawing each source against all later sources."""

    def build_state(
        remaining_items: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            remaining_items.alias("items"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        remaining_items = acc["items"] - quota["blocks"]
        remaining_draws = acc["wanted"] - F.coalesce(
            F.try_element_at(acc["counts"], F.lit(-1)), F.lit(0)
        )
        count = hypergeometric(
            quota["blocks"],
            remaining_items,
            remaining_draws,
            F.xxhash64(seed, quota["source"]),
        )
        return build_state(
            remaining_items, remaining_draws, F.concat(acc["counts"], F.array(count))
        )

    return F.aggregate(
        "quotas",
        build_state(total, draws, F.array().cast("array<long>")),
        sample_source,
    )["counts"]
