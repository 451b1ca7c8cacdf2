"""A toxicity classifier: linear softmax over mean-pooled subword embeddings (Joulin et al., 2017).

Each word is represented by itself and its character n-grams, so a misspelling unseen in training
shares many embeddings with the intended word.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from straintrace.errors import InputError
from straintrace.llm.batches import slice_by_size
from straintrace.llm.columns import as_text, map_in_slices, quoted_col
from straintrace.llm.labelled import sample_labelled_docs
from straintrace.llm.subwords import SubwordBags
from straintrace.rules import SEED

THRESHOLD = 0.3
# Bytes of text featurized per batch. The subwords need about 50 times as much memory as the text.
MAX_BATCH_BYTES = 1 << 21

# Per-step decay rates for the gradient's moving average and its running maximum magnitude.
_MOMENTUM, _MEMORY = 0.8, 0.9
_SOFTMAX_LEARNING_RATE = 0.1
# Frequency smoothing: a subword rarer than this fraction of a text is updated as if that frequent.
_RARE_FRACTION = 1e-5
_EPSILON = 1e-12
_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
)

Batch = tuple[SubwordBags, np.ndarray]


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Model dimensions and training hyperparameters.

    Training uses a seeded sample of whole texts, limited to `max_examples` and `max_bytes` in
    total. After each update, every subword embedding shrinks by `sparsity` times the learning rate
    `step`, so only those supported by many examples stay nonzero. Without this regularization the
    model overfits to rare words.
    """

    n_buckets: int = 1 << 18
    n_dimensions: int = 8
    max_examples: int = 6000
    max_bytes: int = 32 << 20
    n_epochs: int = 50
    step: float = 4.0
    sparsity: float = 0.25
    seed: int = SEED


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """Subword `embeddings`, one column per hash bucket, and a softmax layer over their mean."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        bags = SubwordBags.of(texts, self.embeddings.shape[1])
        return np.stack(
            [bags.average(dimension) for dimension in self.embeddings], axis=1
        )

    def chances(self, texts: pa.Array) -> pa.Array:
        """Predict the toxicity probability of each of the non-null `texts`."""
        text_embeddings = np.concatenate(
            [self.embed(texts[batch_slice]) for batch_slice in _slice_by_bytes(texts)]
        )
        # Unlike a matrix product, this sum gives identical results regardless of batch size.
        logits = (text_embeddings[:, :, None] * self.weights).sum(axis=1) + self.biases
        return pa.array(_softmax(logits)[:, 1])

    def score(self, text: Column) -> Column:
        """Return a column with the probability that `text` is toxic."""
        return map_in_slices(as_text(text), lambda: self.chances, "double")

    def gradients(self, batches: Sequence[Batch]) -> list[np.ndarray]:
        """Compute gradients of the summed cross-entropy for the embeddings, weights and biases.

        The model is linear up to the softmax, and the two classes have opposite errors. The forward
        and backward passes therefore need only a scalar per subword rather than a full vector.
        """
        signs = np.array([-1, 1], self.weights.dtype)
        weight_diff = self.weights @ signs
        bucket_logits = np.einsum("d,db->b", weight_diff, self.embeddings)
        bucket_gradients = np.zeros_like(bucket_logits)
        error_sum = 0.0
        for bags, labels in batches:
            errors = (
                _softmax(np.outer(bags.average(bucket_logits), [0, 1]) + self.biases)[
                    :, 1
                ]
                - labels
            )
            bucket_gradients += bags.spread(errors)
            error_sum += errors.sum()
        weight_gradients = np.einsum("db,b->d", self.embeddings, bucket_gradients)
        return [
            np.outer(weight_diff, bucket_gradients),
            np.outer(weight_gradients, signs),
            error_sum * signs,
        ]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> SubwordClassifier:
    """Run `fit` on a bounded sample of the labelled documents; 1 is toxic and 0 is non-toxic.

    Null keys and labels are ignored, and a key with conflicting labels is treated as toxic. For a
    duplicate key, the first text in sort order is used.
    """
    sample_limits = training.max_examples, training.max_bytes
    sample = sample_labelled_docs(
        docs, labels, key, text, label, *sample_limits, if_disputed=1
    )
    examples = sample.toArrow().sort_by("key")
    return fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), training
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> SubwordClassifier:
    """Jointly train the embeddings and the softmax layer with full-batch gradient descent.

    With only one class, all scores are biased towards it. With no examples, all scores are 0.5.
    """
    batches = [
        (SubwordBags.of(texts[batch_slice], training.n_buckets), labels[batch_slice])
        for batch_slice in _slice_by_bytes(texts)
    ]
    rng = np.random.default_rng(training.seed)
    parameters = [
        np.zeros((training.n_dimensions, training.n_buckets), np.float32),
        rng.standard_normal((training.n_dimensions, 2), np.float32),
        np.log(np.bincount(labels, minlength=2) + 1.0),
    ]
    model = SubwordClassifier(*parameters)
    learning_rates = (training.step, _SOFTMAX_LEARNING_RATE, _SOFTMAX_LEARNING_RATE)
    # Normalize gradients by frequency so rare but informative subwords learn as fast as common ones.
    frequency = sum(bags.spread(np.ones(bags.n_texts)) for bags, _ in batches)
    frequency = np.float32(frequency + _RARE_FRACTION * (len(labels) + 1))
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    gradient_scales = np.zeros(3)
    for _ in range(training.n_epochs):
        gradients = model.gradients(batches)
        gradients[0] /= frequency
        for i, gradient in enumerate(gradients):
            velocities[i] += (1 - _MOMENTUM) * (gradient - velocities[i])
            gradient_scales[i] = max(
                _MEMORY * gradient_scales[i], np.abs(gradient).max(), _EPSILON
            )
            parameters[i] -= (
                float(learning_rates[i] / gradient_scales[i]) * velocities[i]
            )
        embedding_norms = np.abs(model.embeddings).max(axis=0) + _EPSILON
        parameters[0] *= np.maximum(
            1 - training.sparsity * training.step / embedding_norms, 0
        )
    return model


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, text: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed solely from each row's full text.

    Null texts and texts without words are scored from the biases alone. The score reflects the
    proportion of toxic wording, so a few words have little effect in a long text. Duplicate rows
    and nulls in other columns are preserved; an existing `score` is replaced. Requires no shuffle.
    """
    return docs.withColumn("score", model.score(quoted_col(text)))


def drop_toxic(
    docs: DataFrame,
    model: SubwordClassifier,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unmodified."""
    return docs.filter(model.score(quoted_col(text)) < threshold)


def find_toxic_passages(
    docs: DataFrame,
    model: SubwordClassifier,
    text: str = "text",
    threshold: float = THRESHOLD,
    stride: int = 50,
) -> DataFrame:
    """Add or replace `passages`: the `start, end, score` of each toxic span, in code point offsets.

    This detects toxicity that is diluted in a long text's overall score. A sliding window of
    `2 * stride` words starts every `stride` words, so any `stride` consecutive words fall within
    one window. Overlapping windows that reach `threshold` are merged into one passage with their
    maximum score. Null or blank texts have no passages. Duplicate rows and nulls in other columns
    are preserved. Requires no shuffle.
    """
    if stride < 1:
        raise InputError("the stride must be one word or more")
    half_window_pattern = re.compile(rf"\S+(?:\s++\S+){{0,{stride - 1}}}")

    def get_window_spans(document: str) -> list[tuple[int, int]]:
        half_windows = [
            match.span() for match in half_window_pattern.finditer(document)
        ]
        return [
            (first[0], second[1]) for first, second in pairwise(half_windows)
        ] or half_windows

    def find_passages(texts: pa.Array) -> pa.Array:
        documents = texts.to_pylist()
        passages = [[] for _ in texts]
        windows = [
            (row, *span)
            for row, document in enumerate(documents)
            for span in get_window_spans(document)
        ]
        window_texts = pa.array(
            [documents[row][start:end] for row, start, end in windows], pa.string()
        )
        scores = model.chances(window_texts).to_pylist() if windows else []
        for (row, start, end), score in zip(windows, scores, strict=True):
            if score >= threshold:
                if passages[row] and start < passages[row][-1][1]:
                    start, _, previous_score = passages[row].pop()
                    score = max(score, previous_score)
                passages[row].append((start, end, score))
        return pa.array(passages, _PASSAGES_TYPE)

    return_type = "array<struct<start: int, end: int, score: double>>"
    return docs.withColumn(
        "passages",
        map_in_slices(as_text(quoted_col(text)), lambda: find_passages, return_type),
    )


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    return list(slice_by_size(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
