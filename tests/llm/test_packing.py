"""Tests for lossless sequence packing and attention cost balancing."""

import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from subsight.llm.packing import (
    ID_TYPE,
    AttentionCost,
    assemble_sequences,
    bin_pack_pieces,
    pack_documents,
)
from subsight.llm.queries import packed_pieces
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def get_sequence_lengths(pieces, capacity):
    """Return the sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_sample_corpus_packs_losslessly_with_high_utilization(
    spark, sample_dir, sample_rows, encode
):
    pieces = packed_pieces(spark, sample_dir).orderBy("start").collect()
    tokens_by_doc = {
        doc_id: np.array([*encode(text).ids, 1], ID_TYPE)
        for doc_id, text, _ in sample_rows
    }
    packed_counts = Counter()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert statistics.mean(get_sequence_lengths(pieces, 2048)) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, tokenizer, encode
):
    packed_df = pack_documents(
        documents(spark, make_edge_case_rows()),
        tokenizer,
        capacity=128,
        pool_bytes=2**16,
    )
    pieces = packed_df.collect()
    get_sequence_lengths(pieces, 128)
    assembled_df = assemble_sequences(packed_df, 128, pad_id=7)
    sequences = {row.sequence_id: row for row in assembled_df.collect()}
    actual = Counter()
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (128 - sequence.n_tokens)
        piece_tokens = enumerate(
            token_ids[piece.offset : piece.offset + piece.length], piece.start
        )
        actual.update((piece.doc_id, *token) for token in piece_tokens)
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text, _ in make_edge_case_rows()
        for token in enumerate([*encode(text).ids, 1])
    )
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_packing_is_independent_of_partitioning(spark, tokenizer):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        make_document_rows(
            [generate_text(rng, rng.choice([5, 30])) for _ in range(100)] * 2
        ),
    )
    input_dfs = docs_df, docs_df.repartition(5)
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer, 256, pool_bytes=2**14) for df in input_dfs
    )
    assert sort_rows(baseline_df.collect()) == sort_rows(repartitioned_df.collect())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    cost = AttentionCost(1, 0.5)
    num_sequences = -(-sum(lengths) // 20)
    used = [0] * num_sequences
    costs = [0.0] * num_sequences
    remaining = list(lengths)
    for piece, piece_offset, length, sequence, offset in bin_pack_pieces(
        lengths, 20, cost
    ):
        assert remaining[piece] == max(remaining)
        assert (piece_offset, offset) == (
            lengths[piece] - remaining[piece],
            used[sequence],
        )
        candidates = [
            (costs[s], s)
            for s in range(num_sequences)
            if used[s] + remaining[piece] <= 20
        ]
        if candidates:
            assert (sequence, length) == (min(candidates)[1], remaining[piece])
        else:
            assert length == 20 - min(used)
        remaining[piece] -= length
        used[sequence] += length
        costs[sequence] += cost.of(length)
    assert not any(remaining)


def test_quadratic_term_balances_attention_cost():
    rng = random.Random(3)
    lengths = [rng.randrange(1, 700) for _ in range(2000)]
    true_cost = AttentionCost(1, 0.01)

    def compute_cost_stddev(cost_model):
        costs = Counter()
        for placement in bin_pack_pieces(lengths, 2048, cost_model):
            costs[placement.sequence] += true_cost.of(placement.length)
        return statistics.pstdev(costs.values())

    assert compute_cost_stddev(true_cost) < compute_cost_stddev(AttentionCost(0, 0)) / 5
