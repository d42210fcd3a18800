"""Filter low-quality documents using rule statistics and an isolation forest.

Two base rules reject texts that are too short or too repetitive. The rest get an anomaly score from
an isolation forest over their statistics, which needs neither labels nor a rule for each kind of
low-quality text. Labels are only used to calibrate the rejection threshold.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.arrays import is_repeated, mix64, iter_text_chunks
from subsight.llm.isolation_forest import IsolationForest
from subsight.llm.words import WHITE_SPACE, Words, window_hashes
from subsight.sources.scratch import materialize, release

# Bytes included in each character count. UTF-8 continuation bytes are excluded because they do not
# start a character.
_COUNTED_BYTES = {
    "word_chars": bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(WHITE_SPACE)),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_dup_lines", "n_repeat_words")

_BASE_COUNTS = ("n_words", "n_repeat_words")
# Isolation forest features. These are ratios so that length alone does not make a text an outlier.
_FEATURES = (
    ("word_chars", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_punctuation", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_upper", "word_chars"),
)
_REPEAT_WINDOW = 3
# The threshold search uses a step size of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 10_000


@dataclass(frozen=True)
class QualityConfig:
    """Settings for the base rules, the isolation forest and threshold calibration.

    ``clean_loss_cost`` is the cost of rejecting a clean document relative to keeping a low-quality
    one. The forest is trained on at most ``trees * rows_per_tree`` documents, sampled by a seeded
    hash.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    rows_per_tree: int = 256
    clean_loss_cost: float = 2.0
    seed: int = 0

    def base_failed(self, n_words, n_repeat_words):
        """Return whether the given counts fail a base rule. Accepts columns or arrays."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest and its rejection threshold."""

    rules: QualityConfig
    forest: IsolationForest
    threshold: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly_score`` and ``kept`` to rows of ``STATISTICS``."""
        return statistics.withColumns(
            {
                "base_failed": _fails_base_rules(self.rules),
                "anomaly_score": _score(self.forest),
            }
        ).withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") < self.threshold)
        )

    def keeps(self, text: Column | str) -> Column:
        """Compute the same ``kept`` flag as ``judge`` directly from text, in one Python UDF."""

        @F.arrow_udf("boolean")
        def passes_quality_filter(texts: pa.Array) -> pa.Array:
            statistics = _compute_text_statistics(texts)
            counts = (statistics.field(name).to_numpy() for name in _BASE_COUNTS)
            is_inlier = (
                self.forest.score(_build_feature_matrix(statistics)) < self.threshold
            )
            return pa.array(is_inlier & ~self.rules.base_failed(*counts))

        return passes_quality_filter(text)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept`` per row.

    ``labels`` has ``doc_id`` and ``quality``: 1 for clean, 0 for low quality; other values are
    ignored. If the forest cannot separate any labeled low-quality documents, only the base rules
    apply.

    Null or empty text has all-zero statistics and fails the base rules; long texts are counted in
    full. Identical texts get identical results, and duplicate rows are preserved. Rows with a null
    id are evaluated but never match a label. Empty input produces no rows.
    """
    statistics = _materialize_statistics(docs)
    return fit_quality_model(statistics, labels, config).judge(statistics)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps. Text is read twice and never shuffled."""
    statistics = _materialize_statistics(docs)
    model = fit_quality_model(statistics, labels, config)
    release(statistics)
    return docs.filter(model.keeps("text"))


def rule_statistics(text: Column | str) -> Column:
    """Compute the ``statistics`` struct for a text column.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by any word trigram that
    occurs at least twice in the text.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return _compute_text_statistics(texts)

    return compute_statistics(text).alias("statistics")


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, config: QualityConfig
) -> QualityModel:
    """Fit the forest on documents that pass the base rules, and calibrate on all their labels."""
    passing = statistics.filter(~_fails_base_rules(config))
    sample = (
        passing.orderBy(F.xxhash64(F.lit(config.seed), "doc_id", *STATISTICS))
        .limit(config.trees * config.rows_per_tree)
        .select(*STATISTICS)
        .toArrow()
    )
    forest = IsolationForest.grow(
        _build_feature_matrix(sample.to_struct_array().combine_chunks()),
        config.trees,
        config.rows_per_tree,
        config.seed,
    )
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    gain = F.when(F.col("quality") == 0, 1.0).otherwise(-config.clean_loss_cost)
    gain_per_step = (
        passing.join(valid_labels, "doc_id")
        .select(
            F.floor(_score(forest) * _THRESHOLD_STEPS).alias("step"), gain.alias("gain")
        )
        .groupBy("step")
        .sum("gain")
    )
    return QualityModel(
        config, forest, _find_best_threshold(dict(gain_per_step.collect()))
    )


def _find_best_threshold(gain_per_step: dict[int, float]) -> float:
    """Return the median of the thresholds that maximize gain, or infinity if no gain is positive."""
    gains = np.zeros(_THRESHOLD_STEPS + 1)
    gains[list(gain_per_step)] = list(gain_per_step.values())
    cumulative_gains = np.cumsum(gains[::-1])[::-1]
    if cumulative_gains.max() <= 0:
        return float("inf")
    best_steps = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return float(best_steps[len(best_steps) // 2]) / _THRESHOLD_STEPS


def _materialize_statistics(docs: DataFrame) -> DataFrame:
    statistics = docs.select("doc_id", rule_statistics("text")).select(
        "doc_id", "statistics.*"
    )
    return materialize(statistics, "rule-statistics")


def _fails_base_rules(config: QualityConfig) -> Column:
    return config.base_failed(*map(F.col, _BASE_COUNTS))


def _score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.score(_build_feature_matrix(statistics)))

    return score(F.struct(*STATISTICS))


def _build_feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [counts[num] / counts[denom].clip(min=1) for num, denom in _FEATURES]
    )


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    chunk_statistics = [
        _compute_chunk_statistics(chunk) for _, chunk in iter_text_chunks(texts)
    ]
    return pa.StructArray.from_arrays(
        list(np.concatenate(chunk_statistics, axis=1)), STATISTICS
    )


def _compute_chunk_statistics(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row per statistic and one column per text."""
    words = Words.of(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    char_counts = [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _COUNTED_BYTES.values()
    ]
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return np.array(
        [
            words.counts,
            *char_counts,
            [len(lines) - len(set(lines)) for lines in lines_per_text],
            words.sum_per_text(_in_repeated_window(words)),
        ]
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    salt = mix64(words.text_numbers().astype(np.uint64))
    ngram_hashes = window_hashes(words.hashes(), _REPEAT_WINDOW) + salt
    starts = np.flatnonzero(words.opens_window(_REPEAT_WINDOW))
    repeated_starts = starts[is_repeated(ngram_hashes[starts])]
    covered = np.zeros(len(ngram_hashes), bool)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return covered
