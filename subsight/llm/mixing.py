"""Mix sources to target weights using only DataFrame functions.

Each source is treated as a stream of words: its documents in seeded random order, reshuffled for
each epoch. The stream is truncated at the source's target and divided into blocks. A splitting tree
allocates the exact block count across shards. Each shard takes its own range of a permutation of
the blocks, then shuffles those blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm.columns import compute_num_partitions, row_as_struct, word_count
from subsight.llm.splitting_tree import split_quotas
from subsight.operators.core.joins import null_safe_join
from subsight.session import enable_skew_join_optimization
from subsight.sources.scratch import keep, materialize, scratch_scope

# A prime larger than any block count, so multiplying by it modulo that count is a permutation.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``weight`` is evaluated on one row per ``source`` with its ``source_size``.

    A budget of ``volume`` times the corpus word count is allocated to sources by weight. Each
    source is capped at ``max_passes`` times its own word count, and the excess is redistributed by
    weight. Sources with a null or non-positive weight contribute nothing. With ``whole_documents``,
    a source stops at the document boundary nearest its target; otherwise its last document is
    truncated to meet the target. The output has at least ``least_shards`` shards, with a target
    size of ``shard_words`` words each.
    """

    weight: Column
    volume: float = 1.0
    max_passes: int = 2
    whole_documents: bool = False
    block_words: int = 2048
    shard_words: int = 10_000_000
    least_shards: int = 16
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan and shard assignments for a mix.

    * ``documents``: each distinct document's ``key``, ``source`` and ``size`` in words.
    * ``sources``: each ``source`` with its ``source_size`` and ``target``.
    * ``picks``: per document ``key`` and ``epoch``, the number of words ``taken`` and their output
      position: the ``shard``, the ``block_slot`` within it, and the ``block_offset`` in words.
    """

    documents: DataFrame
    sources: DataFrame
    picks: DataFrame

    def taken_per_document(self) -> DataFrame:
        """Return each document's ``size``, source size and target, and total words ``taken``."""
        totals = self.picks.groupBy("key").agg(
            F.sum("taken").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        documents = self.documents.join(totals, "key", "left")
        return null_safe_join(documents, self.sources, ["source"]).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("shards", F.array()).alias("shards"),
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Join each row of ``picks`` to its document, returned as the struct ``row``."""
        # Split into words, keeping each word's leading whitespace.
        words = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
        truncated = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
        text = F.when(F.col("taken") < F.col("size"), truncated).otherwise(
            F.col("row.text")
        )
        return (
            docs.select(_mix_document_key(), row_as_struct(docs))
            .dropDuplicates(["key"])
            .join(self.picks, "key")
            .withColumn("row", F.col("row").withField("text", text))
            .drop("key")
        )


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([float(weight) for weight in weights]), rank % len(weights))


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Build a sampling plan for documents with ``doc_id``, ``source`` and ``text`` columns.

    Sizes are shuffled instead of text. The plan depends on the rows and config, not on partitioning.

    Null sources and ids are treated as regular values. Texts that are null or have no words get
    size 0 and are never sampled; very long texts are counted in full. Rows are deduplicated on id,
    source and text. Ordering ties are broken by id. Empty input produces an empty mix.
    """
    if (
        config.volume < 0
        or min(config.max_passes, config.block_words, config.shard_words) < 1
    ):
        raise ValueError(
            "volume must not be negative, and passes and sizes must be positive"
        )
    enable_skew_join_optimization(docs.sparkSession)
    doc_sizes = docs.select(
        _mix_document_key(), "source", word_count("text").alias("size")
    )
    documents = materialize(doc_sizes.distinct(), "documents")
    sources = materialize(compute_source_targets(documents, config), "sources")
    with scratch_scope(docs.sparkSession):
        sampled = _truncate_to_targets(documents, sources, config)
        picks = null_safe_join(
            sampled, _assign_blocks_to_shards(sources, config), ["source", "block"]
        )
        return MixPlan(
            documents,
            sources,
            keep(materialize(picks.drop("source", "block"), "picks")),
        )


def compute_source_targets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``n_documents``, ``target`` and ``blocks`` quota.

    Uses water-filling: a target is the smaller of ``level * weight`` and the source's cap. Capping
    any prefix of the sources in saturation order gives a lower bound on the level, and the largest
    bound is exact.
    """
    sources = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
        .withColumn("weight", F.greatest(config.weight.cast("double"), F.lit(0.0)))
    )
    cap = F.when(
        F.col("weight") > 0, config.max_passes * F.col("source_size")
    ).otherwise(0)
    saturation_window = Window.orderBy(F.try_divide(cap, "weight"), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    remaining_words = config.volume * F.sum("source_size").over(
        full_window
    ) - sum_preceding(cap)
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding(
        F.col("weight")
    )
    return (
        sources.withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", F.least(cap, F.max("level").over(full_window) * F.col("weight"))
        )
        .withColumn("blocks", F.ceil(F.round("target") / config.block_words))
        .drop("level", "weight")
    )


def _mix_document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def _truncate_to_targets(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the documents within their source's target, each with its starting ``block``.

    The cumulative sum over a source's n documents is split into sqrt(n) runs of about sqrt(n)
    documents, so no single task processes an entire source.
    """
    num_epochs = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    candidates = materialize(
        null_safe_join(
            documents.filter("size > 0"), sources.filter("blocks > 0"), ["source"]
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", "key"))
        .withColumn("run", F.pmod("draw", F.ceil(F.sqrt("n_documents"))))
        .select("key", "source", "size", "target", "epoch", "run", "draw"),
        "drawn",
    )
    run_keys = ["source", "epoch", "run"]
    source_window = Window.partitionBy("source").orderBy("epoch", "run")
    run_starts = (
        candidates.groupBy(*run_keys)
        .agg(F.sum("size").alias("words"))
        .select(
            *run_keys,
            (F.sum("words").over(source_window) - F.col("words")).alias("run_start"),
        )
    )
    run_window = Window.partitionBy(*run_keys).orderBy("draw", "key")
    start = F.col("run_start") + F.sum("size").over(run_window) - F.col("size")
    remaining_words = F.round("target").cast("long") - F.col("start")
    if config.whole_documents:
        sampled_words = F.when(2 * remaining_words >= F.col("size"), F.col("size"))
    else:
        sampled_words = F.least(remaining_words, F.col("size"))
    return (
        null_safe_join(candidates, run_starts, run_keys)
        .withColumn("start", start)
        .select(
            "key",
            "source",
            "size",
            "epoch",
            sampled_words.alias("taken"),
            F.expr(f"start DIV {config.block_words}").alias("block"),
            (F.col("start") % config.block_words).alias("block_offset"),
        )
        .filter(F.col("taken") > 0)
    )


def _assign_blocks_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``shard`` and ``block_slot`` to each ``source`` and ``block`` pair."""
    (total_words,) = sources.agg(F.sum("target")).first()
    quotas = sources.filter("blocks > 0").select("source", "blocks")
    num_shards = max(
        config.least_shards, compute_num_partitions(total_words, config.shard_words)
    )
    ranges = split_quotas(quotas, num_shards, config.seed)
    ranges = null_safe_join(
        ranges, quotas.withColumnRenamed("blocks", "quota"), ["source"]
    )

    block_indices = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    shift = F.xxhash64(F.lit(config.seed), "source")
    permuted = F.pmod(
        F.col("draw").cast("decimal(18)") * _PRIME + shift, F.col("quota")
    )
    sort_key = F.xxhash64(F.lit(config.seed), "source", "block")
    shard_window = Window.partitionBy("shard").orderBy(sort_key, "source", "block")
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        materialize(ranges, "block-ranges")
        .repartition(num_partitions, "shard")
        .withColumn("draw", F.explode(block_indices))
        .select("shard", "source", permuted.cast("long").alias("block"))
        .withColumn("block_slot", F.row_number().over(shard_window) - 1)
    )
