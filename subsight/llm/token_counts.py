"""Count tokens per field or section so that the counts sum to the document total.

Encoding sections separately produces different tokens from those a model sees, because tokens can
merge across section boundaries. Instead, each document is encoded once and its tokens' character
spans are interval-joined to its sections. An explicit rule assigns a token that overlaps several
sections to exactly one of them.
"""

import re
from collections.abc import Sequence
from enum import StrEnum
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import lengths_to_offsets, find_runs, iter_text_chunks
from subsight.llm.tokenizer import Tokenizer

# Zero-based, half-open ranges of code points.
SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"

_COUNT_COLUMNS = ("n_tokens", "n_crossing")
_LINE_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")


class CrossingRule(StrEnum):
    """Rule for assigning a token that overlaps multiple sections."""

    FIRST = "first"
    LAST = "last"
    LARGEST_OVERLAP = "largest_overlap"


def count_tokens_by_section(
    docs: DataFrame,
    sections: Column,
    tokenizer: Tokenizer,
    rule: CrossingRule = CrossingRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Return one row per document and section, with ``n_tokens`` summing to ``doc_tokens``.

    ``sections`` is a column of ``SECTIONS_TYPE``. Returns ``doc_id``, ``section`` (the index in
    that array), ``name``, ``start``, ``end``, ``n_tokens``, ``n_crossing`` (how many of those cross
    the section's boundary) and ``doc_tokens``. Overlap ties go to the earlier section. A character
    in several sections belongs to the one that starts first. A section with a null bound is empty.

    Tokens outside all sections are counted in a row whose ``section`` is null. A document without
    sections has only that row, with zero counts if its text is null or empty. Texts are not
    truncated. Rows are processed independently: duplicates are preserved, IDs may be null, and
    empty input produces empty output.
    """
    rule = CrossingRule(rule)

    @F.arrow_udf(
        "doc_tokens long, counts array<struct<n_tokens: long, n_crossing: long>>"
    )
    def count_tokens_udf(texts: pa.Array, section_lists: pa.Array) -> pa.Array:
        return _count_batch(texts, section_lists, tokenizer, rule)

    is_section = F.col("place") < F.col("n_sections")
    return (
        docs.select(
            "doc_id",
            "text",
            F.coalesce(sections, F.array()).cast(SECTIONS_TYPE).alias("sections"),
        )
        .select(
            "doc_id", "sections", count_tokens_udf("text", "sections").alias("tokens")
        )
        .select(
            "doc_id",
            "tokens.doc_tokens",
            F.size("sections").alias("n_sections"),
            F.posexplode(F.arrays_zip("sections", "tokens.counts")).alias(
                "place", "entry"
            ),
        )
        .filter(
            is_section | (F.col("entry.counts.n_tokens") > 0) | (F.col("place") == 0)
        )
        .select(
            "doc_id",
            F.when(is_section, F.col("place")).alias("section"),
            "entry.sections.*",
            "entry.counts.*",
            "doc_tokens",
        )
    )


def line_sections(text: Column | str) -> Column:
    """Return a section per line with its newline, named ``line`` (``blank`` if all whitespace)."""

    @F.arrow_udf(SECTIONS_TYPE)
    def split_lines_udf(texts: pa.Array) -> pa.Array:
        section_lists = [
            [
                ("blank" if line[0].isspace() else "line", *line.span())
                for line in _LINE_PATTERN.finditer(text_bytes.decode(errors="replace"))
            ]
            for _, chunk in iter_text_chunks(texts)
            for text_bytes in chunk
        ]
        section_type = pa.struct(
            {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(section_lists, pa.list_(section_type))

    return split_lines_udf(text)


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Nulls are treated as empty."""
    parts = [F.coalesce(field, F.lit("")) for field in fields]
    strides = [F.length(part) + len(separator) for part in parts[:-1]]
    sections = [
        F.struct(
            F.lit(field).alias("name"),
            start.alias("start"),
            (start + F.length(part)).alias("end"),
        )
        for field, part, start in zip(
            fields, parts, accumulate(strides, initial=F.lit(0)), strict=True
        )
    ]
    return F.concat_ws(separator, *parts), F.array(*sections)


def attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: CrossingRule,
) -> np.ndarray:
    """Return token counts (row 0) and boundary-crossing token counts (row 1).

    There is one column per section, plus a final column for tokens outside all sections.
    """
    counts = np.zeros((2, len(starts) + 1), np.int64)
    order = np.argsort(starts, kind="stable")
    ends = ends[order]
    starts = np.maximum(starts[order], np.maximum.accumulate(np.append(0, ends))[:-1])

    # Tokens and sections are both sorted, so two binary searches give each section's token range.
    first = np.searchsorted(token_ends, starts, "right")
    last = np.searchsorted(token_starts, ends, "left") - 1
    has_tokens = (starts < ends) & (first <= last)
    order, starts, ends, first, last = (
        arr[has_tokens] for arr in (order, starts, ends, first, last)
    )
    counts[0, order] = last - first + 1

    # Only a section's first and last tokens can cross its boundaries.
    section_idx = np.concatenate([np.arange(len(order)), np.flatnonzero(first < last)])
    token_idx = np.concatenate([first, last[first < last]])
    span_starts = token_starts[token_idx]
    span_ends = token_ends[token_idx]
    overlap = np.minimum(span_ends, ends[section_idx]) - np.maximum(
        span_starts, starts[section_idx]
    )
    if (crosses := overlap < span_ends - span_starts).any():
        section_idx = section_idx[crosses]
        token_idx = token_idx[crosses]
        overlap = overlap[crosses]
        ranks = {CrossingRule.FIRST: section_idx, CrossingRule.LAST: -section_idx}.get(
            rule, -overlap
        )
        candidate_order = np.lexsort((section_idx, ranks, token_idx))
        assigned_sections = section_idx[
            candidate_order[find_runs(token_idx[candidate_order])[0]]
        ]
        counts[1, order] = np.bincount(assigned_sections, minlength=len(order))
        counts[0, order] += counts[1, order] - np.bincount(
            section_idx, minlength=len(order)
        )
    counts[0, -1] = len(token_starts) - counts[0].sum()
    return counts


def _count_batch(
    texts: pa.Array, sections: pa.Array, tokenizer: Tokenizer, rule: CrossingRule
) -> pa.Array:
    offsets = lengths_to_offsets(sections.value_lengths().to_numpy())
    _, starts, ends = sections.flatten().flatten()
    ends = np.where(starts.is_null(), 0, ends.fill_null(0))
    starts = starts.fill_null(0).to_numpy()

    counts = []
    for row_slice, chunk in iter_text_chunks(texts):
        for row_idx, text_bytes in enumerate(chunk, row_slice.start):
            doc_slice = slice(offsets[row_idx], offsets[row_idx + 1])
            spans = tokenizer.spans(text_bytes.decode(errors="replace"))
            counts.append(
                attribute_tokens(*spans, starts[doc_slice], ends[doc_slice], rule)
            )

    flat_counts = pa.StructArray.from_arrays(
        list(np.concatenate(counts, axis=1)), _COUNT_COLUMNS
    )
    counts_by_doc = pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets)), flat_counts
    )
    totals = pa.array([token_counts.sum() for token_counts, _ in counts], pa.int64())
    return pa.StructArray.from_arrays([totals, counts_by_doc], ["doc_tokens", "counts"])
