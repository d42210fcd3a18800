"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Use the number of shingles a set shares with the rest of the corpus to bound the size of any
   match (the ``reach`` column). Most sets have no feasible match size and are pruned.
3. Index and probe the remaining sets with pigeonhole signatures, which have no false negatives.
4. Verify candidates on their full sets and group the matches into connected components.

A shingle is represented by its 64-bit hash.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import sorted_distinct, iter_text_chunks
from subsight.llm.columns import broadcast_if_small, document_key, row_as_struct
from subsight.llm.linking import find_similar_components
from subsight.llm.pigeonhole import (
    PostingListLengths,
    index_signatures,
    probe_signatures,
)
from subsight.llm.repeats import find_repeated_features, hashes_to_tags
from subsight.llm.words import Words, window_hashes
from subsight.operators.core.joins import null_safe_join
from subsight.session import enable_skew_join_optimization
from subsight.sources.scratch import keep, materialize, scratch_scope

# The lengths of this many of the longest posting lists are sent to every task. They only guide the
# cost-based probe allocation and do not affect the result.
_MAX_TRACKED_POSTING_LISTS = 100_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    slice_elements: int = 2**19,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for
    each input row.

    A document's set holds its distinct shingles of ``shingle_words`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent`` percent. ``slice_elements`` bounds the number of shingles on each side of a
    verification tile and does not affect the result.

    A null or blank text has an empty set and matches nothing. Texts are never truncated, and
    duplicate rows are preserved. Documents with a null id are matched normally, but
    ``component_id`` is null only if the component has no other id. Empty input produces an empty
    result.
    """
    return _find_representatives(docs, shingle_words, percent, slice_elements).select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("representative.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    slice_elements: int = 2**19,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster. See ``cluster_near_duplicates``."""
    representatives = _find_representatives(
        docs, shingle_words, percent, slice_elements
    ).filter(F.col("document") == F.col("representative"))
    return (
        docs.select(document_key(), row_as_struct(docs))
        .dropDuplicates(["document"])
        .join(representatives, "document", "left_semi")
        .select("row.*")
    )


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words.of([text.lower() for text in texts])
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words)
    return [
        (
            sorted_distinct(shingles[start : stop - shingle_words + 1])
            if stop - start >= shingle_words
            else window_hashes(hashes[start:stop], shingle_words)[:1]
        )
        for start, stop in pairwise(words.first.tolist())
    ]


def _find_representatives(
    docs: DataFrame, shingle_words: int, percent: int, slice_elements: int
) -> DataFrame:
    """Return each row's ``document`` key, shingle set ``size`` and ``representative`` key."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words positive")
    enable_skew_join_optimization(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        profiled_docs = docs.select(document_key(), _shingle_set_profile(shingle_words))
        profiles = materialize(
            profiled_docs.select("document", "profile.*"), "profiles"
        )
        equal_sets = profiles.filter("size > 0").groupBy("digest", "size", "n_tags")
        unique_sets = materialize(
            equal_sets.agg(_min_id_document("document")), "originals"
        )
        sets = materialize(
            _build_candidate_sets(docs, unique_sets, shingle_words, percent), "sets"
        )
        roots = find_similar_components(
            _build_candidate_cells(sets, percent), sets, percent, slice_elements
        )

        nodes = sets.join(roots, "node", "left").select(
            "digest", "document", F.coalesce("root", "node").alias("root")
        )
        leaders = null_safe_join(
            nodes, nodes.groupBy("root").agg(_min_id_document("leader")), ["root"]
        )
        by_digest = unique_sets.join(
            leaders.select("digest", "leader"), "digest", "left"
        ).select("digest", F.coalesce("leader", "document").alias("leader"))
        result = null_safe_join(profiles, by_digest, ["digest"], "left").select(
            "document", "size", F.coalesce("leader", "document").alias("representative")
        )
        return keep(materialize(result, "classes"))


def _min_id_document(alias: str) -> Column:
    """Return an aggregate selecting the document with the smallest id, nulls last."""
    return F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"].alias(
        alias
    )


def _shingle_set_profile(shingle_words: int) -> Column:
    """Return a struct of the shingle set's ``size``, distinct tag count and 128-bit ``digest``."""

    @F.arrow_udf("size long, n_tags long, digest binary")
    def compute_profiles(texts: pa.Array) -> pa.Array:
        profiles = [
            (
                len(hashes),
                len(sorted_distinct(hashes_to_tags(hashes))),
                xxhash.xxh3_128_digest(hashes),
            )
            for hashes in _iter_shingle_sets(texts, shingle_words)
        ]
        fields = {"size": pa.int64(), "n_tags": pa.int64(), "digest": pa.binary()}
        return pa.array(profiles, pa.struct(fields))

    return compute_profiles("text").alias("profile")


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for _, chunk in iter_text_chunks(texts):
        yield from compute_shingle_sets(chunk, shingle_words)


def _build_candidate_sets(
    docs: DataFrame, unique_sets: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the distinct sets that share enough shingles with other texts, with ``node`` ids.

    Sets with the lowest percentage of unshared shingles get the smallest ids, so each ``family`` is
    represented by its most central member.
    """

    def extract_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sets = compute_shingle_sets(texts, shingle_words)
        return np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(
            sets
        )

    @F.arrow_udf("binary")
    def pack_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in _iter_shingle_sets(texts, shingle_words)]
        )

    (total,) = unique_sets.agg(F.sum("size")).first()
    shared = find_repeated_features(docs, extract_shingles, total).select(
        "text_hash", F.size("tags").alias("n")
    )
    num_unshared = F.col("n_tags") - F.col("n")
    unshared_percent = F.floor(100 * num_unshared / F.col("size"))
    node = F.shiftleft(unshared_percent, 56) + F.monotonically_increasing_id()
    max_size = F.floor(
        (F.col("size") - num_unshared) * (100 + percent) / percent
    ) - F.col("size")
    candidates = materialize(
        unique_sets.join(shared, F.col("document.text_hash") == F.col("text_hash"))
        .filter(100 * num_unshared <= (100 - percent) * F.col("size"))
        .select(
            node.alias("node"), "document", "digest", "size", max_size.alias("reach")
        ),
        "linkable",
    )
    return (
        docs.select(document_key(), "text")
        .join(broadcast_if_small(candidates), "document")
        .dropDuplicates(["document"])
        .select(*candidates.columns, pack_shingles("text").alias("elements"))
    )


def _build_candidate_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Group each probed posting list and its probes into a cell keyed by the list's smallest node.

    Two similar sets co-occur in many posting lists, but most of those have the same smallest node
    and so map to one cell. The larger set of a pair is the probe side, so a set whose ``reach`` is
    below its own size need not be indexed.
    """
    with scratch_scope(sets.sparkSession):
        index = _explode_signatures(
            sets.filter("reach >= size"),
            "size",
            lambda hashes, _: index_signatures(hashes, percent),
        )
        list_stats = F.count("*").alias("length"), F.min("size").alias("smallest")
        posting_lists = materialize(
            index.groupBy("signature").agg(F.min("node").alias("cell"), *list_stats),
            "lists",
        )
        costs = _collect_posting_list_lengths(posting_lists)
        probes = _explode_signatures(
            sets,
            "reach",
            lambda hashes, bound: probe_signatures(hashes, percent, costs, bound),
        )
        hits = materialize(
            probes.join(posting_lists, "signature")
            .filter("smallest <= reach AND (length > 1 OR cell != node)")
            .select("signature", "cell", "node"),
            "hits",
        )
        indexed = null_safe_join(
            index, hits.select("signature", "cell").distinct(), ["signature"]
        )
        members = (
            hits.select("cell", "node", F.lit(True).alias("probes"))
            .unionByName(indexed.select("cell", "node", F.lit(False).alias("probes")))
            .groupBy("cell", "node")
            .agg(
                F.bool_or("probes").alias("probes"),
                F.bool_or(~F.col("probes")).alias("listed"),
            )
        )
        return keep(
            materialize(members.join(sets.select("node", "size"), "node"), "cells")
        )


def _collect_posting_list_lengths(lists: DataFrame) -> PostingListLengths:
    longest = (
        lists.filter("length > 2")
        .orderBy(F.desc("length"), "signature")
        .limit(_MAX_TRACKED_POSTING_LISTS)
    )
    table = longest.select("signature", "length").toArrow().sort_by("signature")
    return PostingListLengths(table["signature"].to_numpy(), table["length"].to_numpy())


def _explode_signatures(
    sets: DataFrame,
    bound_col: str,
    signature_fn: Callable[[np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Return one row per signature of each set, with the set's ``node`` and ``bound_col`` value."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, packed in iter_text_chunks(batch["elements"]):
                elements = [np.frombuffer(buffer, np.uint64) for buffer in packed]
                signatures = list(
                    map(signature_fn, elements, batch[bound_col][rows].to_pylist())
                )
                row_idx = np.repeat(
                    np.arange(rows.start, rows.stop), list(map(len, signatures))
                )
                exploded = batch.select(["node", bound_col]).take(row_idx)
                yield exploded.append_column(
                    "signature", pa.array(np.concatenate(signatures))
                )

    schema = f"node long, {bound_col} long, signature long"
    return sets.select("node", bound_col, "elements").mapInArrow(
        explode_batches, schema
    )
