"""Find the hashed features that occur more than once in a corpus.

Most features are unique, so they are packed into binary blocks to minimize shuffle size. Each is
stored as a 32-bit tag, with further hash bits implied by its bucket. A feature that repeats within
one chunk of texts is resolved map-side (``settled``) and sent to its hash bucket only once, so a
feature present in every document cannot cause skew. The repeated features are then shuffled back by
text hash in the same block format.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import (
    is_repeated,
    find_runs,
    sorted_distinct,
    iter_text_chunks,
    unpack_binary_column,
)
from subsight.llm.columns import group_by_balanced_partition, compute_num_partitions

# Takes a list of texts and returns the text index and 64-bit hash of each feature.
FeatureExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_FEATURES_PER_BUCKET = 2_000_000
# Placeholder text hash for a feature already known to be repeated before the shuffle.
_MULTIPLE_TEXTS_SENTINEL = 0
_BLOCK_SCHEMA = "bucket int, settled boolean, tags binary, text_hashes binary"


def find_repeated_features(
    docs: DataFrame, features: FeatureExtractor, expected_features: float
) -> DataFrame:
    """Return, per ``text_hash``, the distinct ``tags`` of features repeated within or across texts.

    Duplicate texts count as one text. There are no false negatives, but about one in two thousand
    unique features is a false positive. ``expected_features`` is only used to size the buckets.
    """
    buckets = compute_num_partitions(expected_features, _FEATURES_PER_BUCKET)
    # Sort so that a retried task produces the same chunks and therefore the same blocks.
    blocks_by_feature = (
        docs.select(F.xxhash64("text").alias("text_hash"), "text")
        .sortWithinPartitions("text_hash")
        .mapInArrow(
            partial(_bucket_features, features=features, buckets=buckets), _BLOCK_SCHEMA
        )
    )
    blocks_by_text = group_by_balanced_partition(
        blocks_by_feature, "bucket", buckets
    ).applyInArrow(lambda blocks: _find_repeats(blocks, buckets), _BLOCK_SCHEMA)
    return group_by_balanced_partition(blocks_by_text, "bucket", buckets).applyInArrow(
        _collect_tags_by_text, "text_hash long, tags array<int>"
    )


def hashes_to_tags(hashes: np.ndarray) -> np.ndarray:
    """Truncate feature hashes to the 32-bit tags reported by ``find_repeated_features``."""
    return hashes.astype(np.int32)


def _bucket_features(
    batches: Iterator[pa.RecordBatch], features: FeatureExtractor, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            unique_text_hashes, first_rows = np.unique(
                batch["text_hash"][row_slice].to_numpy(), return_index=True
            )
            text_indices, hashes = features([texts[row] for row in first_rows])
            text_hashes = unique_text_hashes[text_indices]
            settled = is_repeated(hashes)

            salted_buckets = (
                hashes[settled] ^ text_hashes[settled].view(np.uint64)
            ) % buckets
            yield _blocks(
                salted_buckets,
                hashes_to_tags(hashes[settled]),
                text_hashes[settled],
                settled=True,
            )
            repeated_hashes = sorted_distinct(hashes[settled])
            hashes = np.concatenate([hashes[~settled], repeated_hashes])
            text_hashes = np.concatenate(
                [
                    text_hashes[~settled],
                    np.full(len(repeated_hashes), _MULTIPLE_TEXTS_SENTINEL),
                ]
            )
            yield _blocks(
                (hashes >> 32) % buckets,
                hashes_to_tags(hashes),
                text_hashes,
                settled=False,
            )


def _blocks(
    bucket_ids: np.ndarray, tags: np.ndarray, text_hashes: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, preserving input order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, _ = find_runs(bucket_ids[order])
    groups = np.split(order, starts)[1:]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "settled": np.full(len(starts), settled),
            "tags": pa.array([tags[idx].tobytes() for idx in groups], pa.binary()),
            "text_hashes": pa.array(
                [text_hashes[idx].tobytes() for idx in groups], pa.binary()
            ),
        }
    )


def _unpack_entries(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack_binary_column(blocks["tags"], np.int32), unpack_binary_column(
        blocks["text_hashes"], np.int64
    )


def _find_repeats(blocks: pa.Table, buckets: int) -> pa.Table:
    is_settled = blocks["settled"].to_numpy()
    tags, text_hashes = _unpack_entries(blocks.filter(~is_settled))
    order = np.argsort(tags)
    tags = tags[order]
    text_hashes = text_hashes[order]
    starts, lengths = find_runs(tags)
    has_multiple_texts = np.minimum.reduceat(
        text_hashes, starts
    ) != np.maximum.reduceat(text_hashes, starts)
    is_shared = np.repeat(has_multiple_texts, lengths) & (
        text_hashes != _MULTIPLE_TEXTS_SENTINEL
    )

    settled_tags, settled_text_hashes = _unpack_entries(blocks.filter(is_settled))
    tags = np.append(tags[is_shared], settled_tags)
    text_hashes = np.append(text_hashes[is_shared], settled_text_hashes)
    tags, text_hashes = _deduplicate_tags_by_text(tags, text_hashes)
    return pa.table(_blocks(text_hashes % buckets, tags, text_hashes, settled=True))


def _collect_tags_by_text(blocks: pa.Table) -> pa.Table:
    tags, text_hashes = _deduplicate_tags_by_text(*_unpack_entries(blocks))
    starts, _ = find_runs(text_hashes)
    tag_lists = pa.ListArray.from_arrays(np.append(starts, len(tags)), tags)
    return pa.table({"text_hash": text_hashes[starts], "tags": tag_lists})


def _deduplicate_tags_by_text(
    tags: np.ndarray, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_text_hashes, text_indices = np.unique(text_hashes, return_inverse=True)
    pairs = sorted_distinct(text_indices << 32 | tags.view(np.uint32))
    return hashes_to_tags(pairs), unique_text_hashes[pairs >> 32]
