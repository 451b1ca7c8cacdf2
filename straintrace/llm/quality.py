"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, exp, lit, pmod, xxhash64, zip_with

from straintrace.llm.columns import Kernel, as_text, map_in_slices, quoted_col
from straintrace.llm.labelled import sample_labelled_docs
from straintrace.rules import SEED

BLOCK_BYTES = 512
# Short dictionary segments capture common phrasing rather than whole lines of boilerplate.
SEGMENT_BYTES, MATCH_BYTES = 50, 8
COMPRESSION_LEVEL = 3
# Text length in bytes at which the length weight used in calibration reaches 0.5.
HALF_EVIDENCE_BYTES = 128
RIDGE = 1e-3


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries for bad and good text, with logistic calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def evidence(self, text: Column) -> Column:
        """Return the feature vector: weighted size difference, length weight and intercept term.

        The difference is `(bad - good) / (bad + good)` in compressed bytes, as a percentage. Short
        texts compress similarly under any dictionary, so their difference is down-weighted.
        """
        return map_in_slices(
            as_text(text),
            partial(_make_compression_kernel, self.dictionaries),
            "array<double>",
        )

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is of good quality."""
        terms = zip_with(
            self.evidence(text), lit(list(self.weights)), lambda x, w: x * w
        )
        return 1 / (
            1 + exp(-aggregate(terms, lit(0.0), lambda total, term: total + term))
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
) -> CompressionClassifier:
    """Fit the classifier on a seeded sample of labelled documents (1 is good, 0 is bad).

    The sample is limited to `max_examples` full texts and `max_bytes` in total. Two thirds are used
    to train the dictionaries, and a disjoint third to calibrate the score. Null keys and labels are
    ignored, keys with conflicting labels are treated as bad, and duplicate keys use their first
    text in sort order. With only one class, scores follow its prior; with no examples they are 0.5.
    """
    limits = max_examples, max_bytes
    examples = sample_labelled_docs(
        docs, labels, key, text, label, *limits, if_disputed=0
    )
    is_calibration = pmod(xxhash64("text", lit(SEED)), 3) == 0
    class_blocks = [], []
    for example in sorted(examples.filter(~is_calibration).collect()):
        class_blocks[example.label].extend(_split_into_blocks(example.text.encode()))
    # Use equal dictionary sizes to avoid a bias towards the majority class.
    size = min(
        dictionary_bytes, *(sum(map(len, blocks)) // 2 for blocks in class_blocks)
    )
    model = CompressionClassifier(
        (_dictionary(class_blocks[0], size), _dictionary(class_blocks[1], size))
    )
    calibration_rows = (
        examples.filter(is_calibration)
        .select(model.evidence(col("text")), "label")
        .collect()
    )
    return replace(model, weights=_calibrate(sorted(calibration_rows)))


def score_quality(
    docs: DataFrame, model: CompressionClassifier, text: str = "text"
) -> DataFrame:
    """Add a `score` column between 0 and 1 that depends only on the row's full text.

    Null and empty texts get the intercept-only score, which very short texts also approach. Long
    texts are compressed block by block. Duplicate rows and nulls in other columns are preserved;
    an existing `score` column is replaced.
    """
    return docs.withColumn("score", model.score(quoted_col(text)))


def keep_good(
    docs: DataFrame,
    model: CompressionClassifier,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Filter to rows with a quality score of at least `threshold`, without adding columns."""
    return docs.filter(model.score(quoted_col(text)) >= threshold)


def _split_into_blocks(data: bytes) -> list[bytes]:
    """Split evenly into blocks short enough that dictionary matches outweigh in-text matches."""
    n_blocks = -(-len(data) // BLOCK_BYTES)
    return [
        data[len(data) * i // n_blocks : len(data) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size, blocks, k=SEGMENT_BYTES, d=MATCH_BYTES, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the raw text as the dictionary.
        return b"".join(blocks)[: 2 * size]
    return dictionary.as_bytes()


def _make_compression_kernel(dictionaries: Sequence[bytes]) -> Kernel:
    compressors = [
        zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]

    def extract_features(data: bytes) -> list[float]:
        blocks = _split_into_blocks(data)
        bad_size, good_size = (
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        )
        weight = len(data) / (len(data) + HALF_EVIDENCE_BYTES)
        return [
            weight * 100 * (bad_size - good_size) / max(bad_size + good_size, 1),
            weight,
            1.0,
        ]

    return lambda texts: pa.array(
        list(map(extract_features, texts.cast(pa.binary()).to_pylist()))
    )


def _calibrate(
    examples: Sequence[tuple[list[float], int]],
) -> tuple[float, float, float]:
    """Fit Platt scaling (logistic regression on smoothed labels) using damped Newton steps."""
    features = np.array([vector for vector, _ in examples]).reshape(-1, 3)
    is_good = np.array([label for _, label in examples], bool)
    target = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - target * logits
        ).sum() + RIDGE * weights @ weights / 2

    weights = np.zeros(3)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + RIDGE * np.eye(3)
        step = np.linalg.solve(hessian, features.T @ (probs - target) + RIDGE * weights)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())
