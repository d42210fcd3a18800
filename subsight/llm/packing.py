"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, n tokens cost ``linear * n + quadratic * n^2``.
Sequences of equal length can therefore vary widely in cost, and the most expensive one delays the
training step. Documents are partitioned into bounded-size pools. Each pool allocates the minimum
number of sequences and assigns its pieces, longest first, to the lowest-cost sequence with enough
remaining capacity.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import expand_ranges, iter_text_chunks
from subsight.llm.columns import group_by_balanced_partition
from subsight.llm.scatter import assign_random_buckets
from subsight.llm.tokenizer import Tokenizer

# Token ids are stored contiguously in a binary column as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece. Defaults fit a transformer of width d = 2048: 24d^2n + 4dn^2 FLOPs."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def of(self, length):
        """Return the cost of a piece of ``length`` tokens. Accepts a number or a column."""
        return self.linear * length + self.quadratic * length * length


class Placement(NamedTuple):
    """A ``length``-token slice of a piece, from ``skip``, placed in ``sequence`` at ``offset``."""

    piece: int
    skip: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    eos_id: int = 1,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``eos_id``; every token belongs to exactly one
    piece. The output has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (see ``ID_TYPE``), ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous from 0) and the
    piece's ``cost``. Each pool holds about ``pool_bytes`` of text, and its total padding is less
    than one sequence.

    Null or empty text produces only the EOS token. Long documents are first split into full
    sequences; others are split only if they fit in no sequence. Length ties are broken by id. All
    rows are packed, including duplicates and rows with a null id. Empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pools = assign_random_buckets(texts, pool_bytes)
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, start long, length long, "
        "ids binary, doc_tokens long, sequence_id long, offset long"
    )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, tokenizer, capacity, eos_id, cost_model)

    return (
        group_by_balanced_partition(
            pools.rows.select("bucket", "row.*"), "bucket", pools.buckets
        )
        .applyInArrow(pack, schema)
        .withColumn("cost", cost_model.of(F.col("length")))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, ``n_tokens`` and ``cost``.

    ``doc_ids`` and ``offsets`` list its pieces in order, for building the attention mask.
    """
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
            F.sum("length").alias("n_tokens"),
            F.sum("cost").alias("cost"),
        )
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            "n_tokens",
            "cost",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def bin_pack_pieces(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> Iterator[Placement]:
    """Pack pieces of 1 to ``capacity`` tokens into the minimum number of sequences.

    If a piece fits in no sequence, it fills the least-loaded one and the remainder is requeued.
    """
    num_sequences = -(-sum(lengths) // capacity)
    loads = [0] * num_sequences
    costs = [0.0] * num_sequences
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Sequences too full for the current piece are keyed by load; the rest are keyed by cost.
    load_heap = [(0, sequence) for sequence in range(num_sequences)]
    cost_heap: list[tuple[float, int]] = []

    while pending:
        neg_length, piece, skip = heapq.heappop(pending)
        length = -neg_length
        while load_heap and load_heap[0][0] + length <= capacity:
            _, sequence = heapq.heappop(load_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or load_heap)
        placed_length = min(length, capacity - loads[sequence])
        if placed_length < length:
            heapq.heappush(
                pending, (placed_length - length, piece, skip + placed_length)
            )
        yield Placement(piece, skip, placed_length, sequence, loads[sequence])
        loads[sequence] += placed_length
        costs[sequence] += cost_model.of(placed_length)
        heapq.heappush(load_heap, (loads[sequence], sequence))


def _pack_pool(
    pool: pa.Table,
    tokenizer: Tokenizer,
    capacity: int,
    eos_id: int,
    cost_model: AttentionCost,
) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    tokenized_docs = [
        np.append(tokenizer.encode(text.decode(errors="replace")), eos_id).astype(
            ID_TYPE
        )
        for _, chunk in iter_text_chunks(pool["text"].combine_chunks())
        for text in chunk
    ]
    doc_lengths = np.array([len(ids) for ids in tokenized_docs])
    doc_idx, piece_number = expand_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
    )
    lengths = np.minimum(doc_lengths[doc_idx] - piece_number * capacity, capacity)

    placements = sorted(
        bin_pack_pieces(lengths.tolist(), capacity, cost_model),
        key=lambda p: p.sequence,
    )
    piece, skip, length, sequence, offset = np.array(placements).T
    doc_idx = doc_idx[piece]
    start = piece_number[piece] * capacity + skip
    spans = zip(doc_idx, start, start + length, strict=True)
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "ids": [
                tokenized_docs[row][begin:end].tobytes() for row, begin, end in spans
            ],
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": (pool["bucket"][0].as_py() << 32) + sequence,
            "offset": offset,
        }
    )
