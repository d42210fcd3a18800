"""Remove passages that occur more than once in a corpus, using relative Lempel-Ziv parsing.

The corpus serves as its own reference. To avoid sending each document to every reference block, the
blocks are indexed by *anchor*: the word n-gram with the smallest hash in a window (its minimizer).
Identical windows have identical anchors. Consecutive windows that share an anchor form a *segment*,
and segments are partitioned into blocks by anchor. Each segment is therefore parsed against the
only block in which it can have a long factor, and no match is missed.

Three cases do not need a suffix array:

* a segment with a unique anchor has no long factor;
* a duplicated text or segment is a single factor in its entirety;
* the segments of a skewed anchor that would overflow a block are exploded into individual windows,
  each of which yields either one factor or none.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import is_repeated, mix64, iter_text_chunks
from subsight.llm.columns import (
    document_key,
    group_by_balanced_partition,
    fingerprint,
    compute_num_partitions,
    row_as_struct,
)
from subsight.llm.lempel_ziv import ReferenceBlock, find_long_factors
from subsight.llm.repeats import find_repeated_features, hashes_to_tags
from subsight.llm.words import Words, window_hashes
from subsight.operators.core.joins import null_safe_join
from subsight.session import enable_skew_join_optimization
from subsight.sources.scratch import keep, materialize, scratch_scope

_FACTOR_COLUMNS = ["document", "start", "length"]
_SEGMENTS_PER_BATCH = 10_000


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, word offset across texts, length and anchor."""

    text: np.ndarray
    word: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    segments_per_block: int = 10_000,
    max_segments_per_anchor: int = 2_000,
) -> DataFrame:
    """Remove from ``text`` every word in a repeated sequence of ``window_words`` words.

    All occurrences are removed, including repeats within a document, and matches are computed on
    the original input. Words are compared without normalization. Whitespace is ignored for matching
    and preserved outside the removed spans. Adds or replaces ``n_words`` (before removal),
    ``n_removed`` and ``spans`` (the removed ranges, as ``start`` and ``length`` in words). A block
    holds about ``segments_per_block`` segments, with at most ``max_segments_per_anchor`` for any
    anchor; neither setting affects the result.

    All rows are returned. Null, empty and short texts are unchanged, and long texts are not
    truncated. A duplicate row counts as a second occurrence. IDs may be null. Empty input produces
    empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    enable_skew_join_optimization(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        factors_df = _find_document_factors(
            docs, window_words, segments_per_block, max_segments_per_anchor
        )
        factor_list = F.collect_list(F.struct("start", "length")).alias("factors")
        doc_factors_df = keep(
            materialize(
                factors_df.distinct().groupBy("document").agg(factor_list), "factors"
            )
        )

    @F.arrow_udf(
        "text binary, n_words long, spans array<struct<start: long, length: long>>"
    )
    def remove_spans_udf(texts: pa.Array, factors: pa.Array) -> pa.Array:
        return _remove_repeated_spans(texts, factors, window_words)

    num_removed = F.aggregate(
        "cut.spans", F.lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )
    output_row = (
        F.col("row")
        .withField("text", F.coalesce(F.col("cut.text").cast("string"), "row.text"))
        .withField("n_words", F.col("cut.n_words"))
        .withField("n_removed", num_removed)
        .withField("spans", F.col("cut.spans"))
    )
    return (
        docs.select(document_key(), row_as_struct(docs))
        .join(doc_factors_df, "document", "left")
        .select("row", remove_spans_udf("row.text", "factors").alias("cut"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def find_segments(words: Words, window_words: int) -> Segments:
    """Group consecutive windows into segments by anchor. Equal windows never share a segment."""
    anchor_words = (window_words + 2) // 3
    ngram_hashes = window_hashes(words.hashes(), anchor_words)
    min_hashes = ngram_hashes.copy()
    for offset in range(1, window_words - anchor_words + 1):
        np.minimum(
            min_hashes[:-offset], ngram_hashes[offset:], out=min_hashes[:-offset]
        )

    is_window_start = words.opens_window(window_words)
    text_idx = words.text_numbers()
    # The next window has the same anchor unless a smaller hash enters it or the anchor leaves it.
    continues = np.zeros(len(ngram_hashes), bool)
    continues[:-1] = (min_hashes[1:] == min_hashes[:-1]) & (
        ngram_hashes[:-1] != min_hashes[:-1]
    )
    continues[:-1] &= is_window_start[1:] & (text_idx[1:] == text_idx[:-1])
    first = np.flatnonzero(is_window_start & ~np.roll(continues, 1))
    last = np.flatnonzero(is_window_start & ~continues)
    return Segments(
        text_idx[first], first, last - first + window_words, mix64(min_hashes[first])
    )


def _find_document_factors(
    docs: DataFrame,
    window_words: int,
    segments_per_block: int,
    max_segments_per_anchor: int,
) -> DataFrame:
    """Return the long factors of all documents. A whole-text factor has a null ``length``."""
    digest = fingerprint("text").alias("digest")
    size = F.octet_length("text").alias("size")
    texts_df = materialize(docs.select(document_key(), digest, size), "texts")
    (total_bytes,) = texts_df.agg(F.sum("size")).first()
    segments_df = materialize(
        _find_candidate_segments(docs, texts_df, total_bytes, window_words), "stretches"
    )
    # Document and start are only meaningful for segments that occur once.
    reference_df = materialize(
        segments_df.groupBy("anchor", "words", "digest", "length").agg(
            F.count("*").alias("copies"),
            F.struct(
                F.min("document.doc_id").alias("doc_id"),
                F.min("document.text_hash").alias("text_hash"),
            ).alias("document"),
            F.min("start").alias("start"),
        ),
        "reference",
    )
    skewed_anchors_df = materialize(
        reference_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_segments_per_anchor),
        "crowded",
    )

    num_blocks = compute_num_partitions(reference_df.count(), segments_per_block)
    block_segments_df = reference_df.join(
        skewed_anchors_df, "anchor", "left_anti"
    ).withColumn("block", F.pmod("anchor", F.lit(num_blocks)).cast("int"))
    parsed_df = group_by_balanced_partition(
        block_segments_df, "block", num_blocks
    ).applyInArrow(
        lambda block: _factorize_block(block, window_words),
        reference_df.select(*_FACTOR_COLUMNS).schema,
    )
    windows_df = _explode_windows(
        reference_df.join(skewed_anchors_df, "anchor", "left_semi"), window_words
    )
    duplicate_windows_df = _filter_duplicate_digests(windows_df).filter("copies = 1")
    duplicate_segments_df = segments_df.join(
        reference_df.filter("copies > 1"), "digest", "left_semi"
    )
    duplicate_texts_df = _filter_duplicate_digests(
        texts_df.withColumn("copies", F.lit(1))
    ).withColumns({"start": F.lit(0), "length": F.lit(None)})
    factors_df = materialize(parsed_df, "parsed-factors")
    for duplicates_df in (
        duplicate_windows_df,
        duplicate_segments_df,
        duplicate_texts_df,
    ):
        factors_df = factors_df.unionByName(duplicates_df.select(*_FACTOR_COLUMNS))
    return factors_df


def _filter_duplicate_digests(df: DataFrame) -> DataFrame:
    duplicates_df = (
        df.groupBy("digest").agg(F.sum("copies").alias("copies")).filter("copies > 1")
    )
    return null_safe_join(df, duplicates_df, ["digest"], "left_semi")


def _explode_windows(segments_df: DataFrame, window_words: int) -> DataFrame:
    return (
        segments_df.withColumn("words", F.split("words", " "))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.col("length") - window_words))
        )
        .select(
            "document",
            "copies",
            (F.col("start") + F.col("shift")).alias("start"),
            F.lit(window_words).alias("length"),
            fingerprint(F.slice("words", F.col("shift") + 1, window_words)).alias(
                "digest"
            ),
        )
    )


def _find_candidate_segments(
    docs: DataFrame, texts_df: DataFrame, total_bytes: int | None, window_words: int
) -> DataFrame:
    """Return the segments whose anchor may be repeated, using one copy of each distinct text."""

    def extract_anchors(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        segments = find_segments(Words.of(chunk), window_words)
        return segments.text, segments.anchor

    # About three segments start per window, and a word averages about six bytes.
    expected_segments = (total_bytes or 0) / (2 * window_words)
    repeated_anchors_df = find_repeated_features(
        docs, extract_anchors, expected_segments
    )
    distinct_texts_df = texts_df.groupBy("digest").agg(
        F.min("document").alias("document")
    )
    tagged_df = distinct_texts_df.join(
        repeated_anchors_df, F.col("document.text_hash") == F.col("text_hash")
    )
    candidates_df = docs.select(document_key(), "text").join(
        tagged_df.select("document", "tags"), "document"
    )
    key_type = candidates_df.schema["document"].dataType.simpleString()
    return (
        candidates_df.mapInArrow(
            partial(_emit_segments, window_words=window_words),
            f"document {key_type}, start long, length long, anchor long, words binary",
        )
        .withColumn("words", F.col("words").cast("string"))
        .withColumn("digest", fingerprint("words"))
    )


def _emit_segments(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            words = Words.of([b" ".join(text.split()) for text in texts])
            segments = find_segments(words, window_words)
            is_candidate = np.isin(
                hashes_to_tags(segments.anchor),
                batch["tags"][row_slice].flatten().to_numpy(),
            )
            candidate_indices = np.flatnonzero(is_candidate)
            for offset in range(0, len(candidate_indices), _SEGMENTS_PER_BATCH):
                batch_indices = candidate_indices[offset : offset + _SEGMENTS_PER_BATCH]
                text_idx, word_idx, length, anchor = (
                    field[batch_indices] for field in segments
                )
                byte_ranges = zip(
                    words.starts[word_idx],
                    words.ends[word_idx + length - 1],
                    strict=True,
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"][row_slice].take(text_idx),
                        "start": word_idx - words.first[text_idx],
                        "length": length,
                        "anchor": anchor.view(np.int64),
                        "words": [words.data[start:end] for start, end in byte_ranges],
                    }
                )


def _factorize_block(block: pa.Table, window_words: int) -> pa.Table:
    """Return the long factors of the block's segments that occur only once."""
    anchors = block["anchor"].to_numpy()
    is_unique = block["copies"].to_numpy() == 1
    block = block.filter(is_repeated(anchors) & np.isin(anchors, anchors[is_unique]))
    if not block.num_rows:
        return block.select(_FACTOR_COLUMNS)
    words = pc.split_pattern(block["words"].combine_chunks(), " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    reference = ReferenceBlock(word_ids, words.value_lengths().to_numpy())
    unique_indices = np.flatnonzero(block["copies"].to_numpy() == 1)
    segment_idx, offset, length = find_long_factors(
        reference, unique_indices, window_words
    )
    start = block["start"].to_numpy()[segment_idx] + offset
    return pa.table(
        [block["document"].take(segment_idx), start, length], _FACTOR_COLUMNS
    )


def _remove_repeated_spans(
    texts: pa.Array, factors: pa.Array, window_words: int
) -> pa.Array:
    """Return each deduplicated text (null if unchanged), original word count and merged spans."""
    results = []
    for row_slice, chunk in iter_text_chunks(texts):
        word_counts = Words.of(chunk).counts.tolist()
        for text, word_count, text_factors in zip(
            chunk, word_counts, factors[row_slice].to_pylist(), strict=True
        ):
            spans = (
                _merge_spans(text_factors, word_count)
                if text_factors and word_count >= window_words
                else []
            )
            results.append(
                (_remove_spans(text, spans) if spans else None, word_count, spans)
            )
    span_type = pa.struct({"start": pa.int64(), "length": pa.int64()})
    fields = {"text": pa.binary(), "n_words": pa.int64(), "spans": pa.list_(span_type)}
    return pa.array(results, pa.struct(fields))


def _merge_spans(factors: list[dict], word_count: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, length in sorted(
        (f["start"], f["length"] or word_count) for f in factors
    ):
        if spans and start <= sum(spans[-1]):
            prev_start, prev_length = spans[-1]
            spans[-1] = (prev_start, max(prev_length, start + length - prev_start))
        else:
            spans.append((start, length))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in each span from the text, along with their trailing whitespace."""
    word_starts = np.append(Words.of([text]).starts, len(text))
    parts, cursor = [], 0
    for start, length in spans:
        parts.append(text[cursor : word_starts[start]])
        cursor = word_starts[start + length]
    return b"".join([*parts, text[cursor:]])
