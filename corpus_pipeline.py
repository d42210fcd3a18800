"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. All but the last return the ``documents`` schema.
The stages handle nulls, empty and very long texts, duplicate rows, extra columns and empty tables.

Run it with ``spark-submit corpus_pipeline.py DATA OUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.jaccard_join import drop_near_duplicates
from subsight.llm.mixing import plan_mix
from subsight.llm.packing import pack_documents
from subsight.llm.quality import drop_low_quality
from subsight.llm.queries import read_table, training_recipe
from subsight.llm.substring_dedup import remove_repeated_passages
from subsight.llm.tokenizer import Tokenizer
from subsight.session import get_session
from subsight.sources.scratch import keep, materialize, release, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(
        _select_document_columns(docs), read_table(spark, sf_dir, "labels")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id in each group.

    Texts with no words are not considered duplicates of each other.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and drop documents that become empty as a result.

    Other rows pass through unchanged, including null and empty texts.
    """
    is_unchanged = F.col("n_removed") == 0
    return _select_document_columns(
        remove_repeated_passages(_select_document_columns(docs))
        .filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero, one or two times according to the training recipe.

    Null is treated as its own source. Texts with no words are excluded; duplicate rows count once.
    """
    docs = _select_document_columns(docs)
    return (
        plan_mix(docs, training_recipe(whole_documents=True))
        .apply_to(docs)
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the segments with their token ids.

    A null or empty text produces only the end token.
    """
    return pack_documents(docs, Tokenizer.load(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        with scratch_scope(spark):
            result = keep(materialize(stage(spark, docs, sf_dir), name))
        if stage_index:
            release(docs)
        docs = result
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)
