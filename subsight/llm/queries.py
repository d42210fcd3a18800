"""Run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.columns import normalize_whitespace
from subsight.llm.jaccard_join import cluster_near_duplicates
from subsight.llm.mixing import MixConfig, plan_mix, round_robin_weights
from subsight.llm.neighbors import build_index, find_nearest_neighbors
from subsight.llm.packing import pack_documents
from subsight.llm.quality import evaluate_quality
from subsight.llm.sharding import write_shards
from subsight.llm.substring_dedup import remove_repeated_passages
from subsight.llm.token_counts import line_sections, count_tokens_by_section
from subsight.llm.tokenizer import Tokenizer
from subsight.llm.toxicity import score_toxicity
from subsight.sources.scratch import new_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_recipe(whole_documents: bool = False) -> MixConfig:
    """Return the mix config: round-robin weights 5, 2, 1, 150% volume, up to 2 passes per source."""
    weight = round_robin_weights([5, 2, 1])
    return MixConfig(weight, volume=1.5, max_passes=2, whole_documents=whole_documents)


def tokens_per_line(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens attributed to each line of each document."""
    docs = read_table(spark, folder, "documents")
    return count_tokens_by_section(
        docs, line_sections("text"), Tokenizer.load(spark, tokenizer)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels from training."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return score_toxicity(read_table(spark, folder, "documents"), train_labels).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return plan_mix(
        read_table(spark, folder, "documents"), training_recipe()
    ).taken_per_document()


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, Tokenizer.load(spark, tokenizer)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicate 35-word spans, and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def shard_assignment(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write 16 shuffled shards with equal row counts and read back each document's position."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    return write_shards(
        docs, output_path or new_scratch_folder(spark, "shards"), shards=16
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbors of each vector whose id is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbors(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
