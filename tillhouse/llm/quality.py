"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and one on text labelled bad. A text's margin is the number of bytes
that the good dictionary saves over the bad one, per byte of text. Platt scaling turns the margin into a probability.

The labelled sample is split into two folds, each of which trains a pair of dictionaries. Platt scaling is fitted on
the out-of-fold margins, and new texts are scored by averaging over both pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import utf8
from tillhouse.operators.dedupe import MAX_ROWS_PER_PASS, top_n_per_key
from tillhouse.sources.scratch import materialize, release

COMPRESSION_LEVEL = 3
FOLDS = (0, 1)

# Compress in blocks; otherwise a long text would mostly match its own earlier content rather than the dictionary.
BLOCK_SIZE = 512

# Each dictionary is trained on at most `NUM_BUCKETS * MAX_ROWS_PER_PASS` blocks.
NUM_BUCKETS = 4

# Short texts are weak evidence, so smooth each margin with a prior worth this many bytes of typical text.
PRIOR_BYTES = 100


def _train_dictionary(blocks: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little training data."""
    if sum(map(len, blocks)) > size:
        try:
            return zstandard.train_dictionary(
                size, list(blocks), k=200, d=6, level=COMPRESSION_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            pass
    return b"".join(blocks)[:size]


def _compressed_sizes(texts: pa.Array, dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    data, offsets = arrays.to_ragged_bytes(texts)
    sizes = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        text = data[start:end].data
        step = len(text) // (len(text) // BLOCK_SIZE + 1) + 1
        sizes.append(
            sum(
                len(compress(text[offset : offset + step]))
                for offset in range(0, len(text), step)
            )
        )
    return np.array(sizes, np.float64)


@dataclass(frozen=True)
class DictionaryPair:
    good: bytes
    bad: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        return _compressed_sizes(texts, self.bad) - _compressed_sizes(texts, self.good)


def _margins(
    savings: np.ndarray, sizes: np.ndarray, typical_margin: float
) -> np.ndarray:
    return (savings + PRIOR_BYTES * typical_margin) / (sizes + PRIOR_BYTES)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Platt's label smoothing keeps them finite on separable data."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    if not num_good or not num_bad:
        return 0.0, float(np.log((num_good + 1) / (num_bad + 1)))
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    # Clip margins far from the decision boundary: they add no information and would flatten the curve.
    low = min(np.quantile(margins[~is_good], 0.9), np.quantile(margins[is_good], 0.01))
    high = max(np.quantile(margins[is_good], 0.1), np.quantile(margins[~is_good], 0.99))
    features, weights = np.column_stack(
        [margins.clip(low, high), np.ones(len(margins))]
    ), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(30):
        predicted = _logistic(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        newton_step = np.linalg.pinv(hessian) @ features.T @ (predicted - targets)
        weights = min(
            (weights - step_size * newton_step for step_size in (1, 0.5, 0.1, 0)),
            key=log_loss,
        )
    return float(weights[0]), float(weights[1])


def _train_dictionary_pairs(
    sample: DataFrame, dictionary_bytes: int
) -> tuple[DictionaryPair, ...]:
    """Train one pair per fold, excluding lines found in both classes (boilerplate) or both folds (data leakage)."""
    lines = F.explode(
        F.regexp_extract_all("text", F.lit(f"[^\\n]{{1,{BLOCK_SIZE}}}"), 0)
    )
    blocks = sample.select(
        lines.alias("block"),
        (2 * F.col("half") + F.col("is_good").cast("int")).alias("pile"),
    )
    exclusive_blocks = (
        blocks.groupBy("block")
        .agg(F.min("pile").alias("pile"), F.max("pile").alias("last"))
        .filter("pile = last")
    )
    bucketed = exclusive_blocks.withColumn(
        "lot", F.pmod(F.hash("block"), F.lit(NUM_BUCKETS))
    )
    sampled = top_n_per_key(
        bucketed,
        ["pile", "lot"],
        ["xxhash64(block)", "block"],
        MAX_ROWS_PER_PASS,
        "place",
    )
    training_sets: list[list[bytes]] = [[] for _ in range(2 * len(FOLDS))]
    for _, _, set_index, block in sorted(
        sampled.select("place", "lot", "pile", utf8("block")).collect()
    ):
        training_sets[set_index].append(bytes(block) + b"\n")
    dictionaries = [
        _train_dictionary(training_set, dictionary_bytes)
        for training_set in training_sets
    ]
    return tuple(
        DictionaryPair(good=dictionaries[2 * fold + 1], bad=dictionaries[2 * fold])
        for fold in FOLDS
    )


@dataclass(frozen=True)
class CompressionClassifier:
    pairs: tuple[DictionaryPair, ...]
    typical_margin: float
    slope: float
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is good. Never null: empty and null texts get the typical margin."""

        def score_batch(texts: pa.Array) -> pa.Array:
            savings = np.mean([pair.savings(texts) for pair in self.pairs], axis=0)
            margins = _margins(
                savings, np.diff(arrays.to_ragged_bytes(texts)[1]), self.typical_margin
            )
            return pa.array(_logistic(self.slope * margins + self.intercept))

        return F.arrow_udf(score_batch, "double")(utf8(text))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    dictionary_bytes: int = 2**15,
) -> CompressionClassifier:
    """Fit a classifier on `labels` (doc_id, quality), where 1 marks good text and 0 marks bad text.

    At most `max_rows` labelled ids are sampled by hash, so the same input always produces the same classifier.
    Null ids, null labels, ids with conflicting labels and empty texts are ignored, and rows are deduplicated by id.
    Unless both classes are present, every text scores the smoothed fraction of good examples (0.5 with no examples).
    """
    labels_by_doc = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(F.avg("quality").alias("quality")).filter(
        F.col("quality").isin(0, 1)
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled = (
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = materialize(
        top_n_per_key(labelled, ["doc_id"], ["text"], 1, "place").selectExpr(
            "text", "quality = 1 AS is_good", f"pmod(hash(text), {len(FOLDS)}) AS half"
        )
    )
    pairs = _train_dictionary_pairs(sample, dictionary_bytes)

    def compute_out_of_fold_savings(texts: pa.Array, folds: pa.Array) -> pa.Array:
        savings = np.zeros(len(texts))
        for fold, pair in enumerate(pairs):
            is_held_out = folds.to_numpy() != fold
            savings[is_held_out] = pair.savings(texts.filter(is_held_out))
        return pa.array(savings)

    savings_col = F.arrow_udf(compute_out_of_fold_savings, "double")(utf8(), "half")
    calibration_rows = sorted(
        sample.select(savings_col, F.octet_length("text"), "is_good").collect()
    )
    release(sample)
    savings, sizes, is_good = np.array(calibration_rows, np.float64).reshape(-1, 3).T
    typical_margin = float(np.median(savings / sizes)) if calibration_rows else 0.0
    coefficients = _platt_scaling(
        _margins(savings, sizes, typical_margin), is_good == 1
    )
    return CompressionClassifier(pairs, typical_margin, *coefficients)
