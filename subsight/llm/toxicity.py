"""k-NN toxicity scoring, with the nearest labelled examples returned as evidence.

Toxicity depends on a few words, while cosine similarity over the full vocabulary is dominated by
topic and language. Features are therefore limited to *markers*: terms associated with toxicity in
the labelled examples. Their document frequencies come from the whole corpus. Each text is read
once, reduced to its markers, and matched against all examples by exact nearest-neighbor search.

A term is a word, or its stem if that stem occurs more than once in the text. Stemming groups the
inflected forms of an insult, each of which may be too rare to learn individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import (
    is_repeated,
    lengths_to_offsets,
    mix64,
    sorted_distinct,
    iter_text_chunks,
)
from subsight.llm.voting import Example, KnnClassifier
from subsight.llm.words import Words
from subsight.sources.scratch import keep, materialize, scratch_scope

# Tokenize on non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Prefix lengths, in bytes, used for stemming.
_STEM_BYTES = (6, 8)
_PREDICTION_TYPE = "struct<score: double, evidence: array<struct<doc_id: long, toxic: int, similarity: double>>>"
_LOOKUP_BITS = 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits for the model sent to each task, and thresholds for marker selection.

    The model is fitted on at most ``max_examples`` labelled documents, sampled by a seeded hash of
    their ids, and on at most ``max_markers`` terms. A marker must occur in at least two toxic
    examples, be at least ``min_lift`` times as frequent in toxic examples as in clean ones, and
    pass a chi-squared test (p < 0.0001 by default).
    """

    neighbors: int = 48
    evidence: int = 3
    max_examples: int = 20_000
    max_markers: int = 4096
    min_lift: float = 20.0
    min_chi_squared: float = 15.14
    seed: int = 0

    def is_marker(self, n_toxic, n_clean, total_toxic: int, total_clean: int):
        """Test per-term example counts against the marker thresholds. Accepts columns or arrays."""
        support = n_toxic + n_clean
        total = total_toxic + total_clean
        cross_diff = n_toxic * float(total_clean) - n_clean * float(total_toxic)
        marginal_product = (
            support * (total - support) * float(total_toxic * total_clean)
        )
        is_significant = (
            total * cross_diff * cross_diff > self.min_chi_squared * marginal_product
        )
        has_lift = n_toxic * float(total_clean) >= self.min_lift * n_clean * total_toxic
        return (n_toxic >= 2) & has_lift & is_significant


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``doc_id``, a calibrated toxicity probability ``score`` and ``evidence`` per row.

    ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored, and conflicting
    labels for an id or text resolve to toxic. Examples are deduplicated by text. If there are none,
    all scores are 0. ``evidence`` lists neighboring examples with their labels and cosine
    similarities, nearest first.

    Scores depend only on the text. Null and empty texts score like any text without markers, and
    long texts are not truncated. Examples tied at the k-th neighbor share the remaining votes.
    Duplicate rows are preserved, ids may be null, and empty input gives an empty result.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, labels, settings), "examples"
        )
        totals = examples.agg(
            F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
        )
        totals = tuple(totals.first())
        if not any(totals):
            default_prediction = (
                F.struct(F.lit(0.0), F.array()).cast(_PREDICTION_TYPE).alias("verdict")
            )
            return docs.select("doc_id", default_prediction).select(
                "doc_id", "verdict.*"
            )

        markers = _find_markers(examples, totals, settings)
        bag_col = _marker_bag(markers["term"].to_numpy())
        bags = keep(materialize(docs.select("doc_id", bag_col), "marker-bags"))
        training_examples = [
            Example(doc_id, label, tuple(terms))
            for doc_id, label, terms in examples.select(
                "doc_id", "toxic", bag_col
            ).collect()
        ]

    model = KnnClassifier(
        training_examples, _idf(bags, markers.num_rows), settings.neighbors
    )
    # To avoid label leakage, drop the markers that would not qualify without the held-out example.
    n_toxic = markers["toxic"].to_numpy()
    n_clean = markers["clean"].to_numpy()
    remains_marker = settings.is_marker(n_toxic - 1, n_clean, *totals)
    model.calibrate(
        (e, tuple(term for term in e.bag if not e.label or remains_marker[term]))
        for e in training_examples
    )
    return bags.select("doc_id", _predict_toxicity(model, settings.evidence)).select(
        "doc_id", "verdict.*"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"))
        .limit(settings.max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(materialize(sampled_labels, "example-ids")), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _extract_terms(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Lowercase and tokenize texts, returning the words and a row of term hashes per word."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    words = Words.of(lowercased, _SEPARATORS)
    word_hashes = words.hashes()
    text_salts = mix64(words.text_numbers().astype(np.uint64))
    term_hashes = [word_hashes]
    for length in _STEM_BYTES:
        stem_hashes = replace(
            words, ends=np.minimum(words.ends, words.starts + length)
        ).hashes()
        term_hashes.append(
            np.where(is_repeated(stem_hashes ^ text_salts), stem_hashes, word_hashes)
        )
    return words, np.column_stack(term_hashes).view(np.int64)


def _find_markers(
    examples: DataFrame, totals: tuple[int, int], settings: ToxicitySettings
) -> pa.Table:
    """Return each marker ``term`` with ``toxic`` and ``clean`` example counts, strongest first."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                words, hashes = _extract_terms(texts)
                hashes_by_doc = np.split(hashes, words.first[1:-1])
                doc_terms = [
                    sorted_distinct(doc_hashes.ravel()) for doc_hashes in hashes_by_doc
                ]
                is_toxic = np.repeat(
                    batch["toxic"][rows].to_numpy() == 1, list(map(len, doc_terms))
                )
                terms, term_indices = np.unique(
                    np.concatenate(doc_terms), return_inverse=True
                )
                n_toxic = np.bincount(term_indices[is_toxic], minlength=len(terms))
                n_clean = np.bincount(term_indices[~is_toxic], minlength=len(terms))
                yield pa.record_batch(
                    {"term": terms, "toxic": n_toxic, "clean": n_clean}
                )

    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    return (
        examples.mapInArrow(count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(settings.is_marker(n_toxic, n_clean, *totals))
        .orderBy(F.desc(n_toxic * n_toxic / (n_toxic + n_clean)), "term")
        .limit(settings.max_markers)
        .toArrow()
    )


def _marker_bag(markers: np.ndarray) -> Column:
    """Build the ``bag`` column: sorted indices into ``markers`` of each word's strongest marker."""
    sort_order = np.argsort(markers)

    @F.arrow_udf("array<int>")
    def encode_bags(texts: pa.Array) -> pa.Array:
        # Few words are markers, so prefiltering on the low hash bits avoids most binary searches.
        lookup_mask = 2**_LOOKUP_BITS - 1
        may_be_marker = np.zeros(lookup_mask + 1, bool)
        may_be_marker[markers & lookup_mask] = True
        bags = []
        for _, chunk in iter_text_chunks(texts):
            words, hashes = _extract_terms(chunk)
            is_marker = may_be_marker[hashes & lookup_mask]
            is_marker[is_marker] = np.isin(hashes[is_marker], markers)
            ranks = np.full(hashes.shape, len(markers), np.int32)
            ranks[is_marker] = sort_order[
                markers.searchsorted(hashes[is_marker], sorter=sort_order)
            ]
            has_marker = is_marker.any(axis=1)
            marker_ids = ranks[has_marker].min(axis=1)
            marker_ids = marker_ids[
                np.lexsort((marker_ids, words.text_numbers()[has_marker]))
            ]
            bags.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(words.sum_per_text(has_marker)), marker_ids
                )
            )
        return pa.concat_arrays(bags)

    return encode_bags("text").alias("bag")


def _idf(bags: DataFrame, n_markers: int) -> np.ndarray:
    """Compute each marker's smoothed inverse document frequency over the whole corpus."""
    counts = (
        bags.select(F.explode(F.array_distinct("bag")).alias("term"))
        .groupBy("term")
        .count()
    )
    doc_frequency = np.zeros(n_markers)
    for term, n_docs in counts.collect():
        doc_frequency[term] = n_docs
    return 1 + np.log((1 + bags.count()) / (1 + doc_frequency))


def _predict_toxicity(model: KnnClassifier, max_evidence: int) -> Column:
    @F.arrow_udf(_PREDICTION_TYPE)
    def predict(bags: pa.Array) -> pa.Array:
        bag_tuples = list(map(tuple, bags.to_pylist()))
        predictions = {bag: model.score(bag, max_evidence) for bag in set(bag_tuples)}
        evidence_type = pa.struct(
            {"doc_id": pa.int64(), "toxic": pa.int32(), "similarity": pa.float64()}
        )
        fields = {"score": pa.float64(), "evidence": pa.list_(evidence_type)}
        return pa.array([predictions[bag] for bag in bag_tuples], pa.struct(fields))

    return predict("bag").alias("verdict")
