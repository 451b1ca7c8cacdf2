"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from straintrace.llm.batches import lengths_to_offsets, concat_ranges

# Context window: the relative positions whose attributes are used to predict a token's label.
WINDOW_OFFSETS = (-3, -2, -1, 0, 1, 2)


class PackedSequences:
    """Time-major token layout: the first token of every sequence, then the second, and so on.

    Sequences are sorted longest first, so those active at a step are a prefix of those active at
    the previous step. No padding is used. `tokens` maps each packed position to its input index.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        self.alive = np.cumsum(np.bincount(lengths, minlength=2)[::-1])[::-1][1:]
        self.bounds = lengths_to_offsets(self.alive).tolist()
        sequence_idx = longest_first[
            concat_ranges(np.zeros_like(self.alive), self.alive)
        ]
        step_idx = np.repeat(np.arange(len(self.alive)), self.alive)
        self.tokens = lengths_to_offsets(lengths)[sequence_idx] + step_idx

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned slices of the previous and current tokens for each step after the first."""
        steps = range(1, len(self.alive))
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = self.bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF with emission weights `[offset, attribute, label]` and transitions `[prev label, label]`.

    Each token is represented by a type ID: a row of `attributes` that lists the attribute IDs
    shared by all tokens of that type. Row 0 represents positions outside a sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def scores(
        self, attributes: np.ndarray, type_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute `[token, label]` emission scores for sequences with the given `lengths`."""
        type_scores = self.weights[:, attributes].sum(axis=2)
        emissions = np.zeros((len(type_ids), len(self.transitions)), self.weights.dtype)
        for offset_scores, context_ids in zip(
            type_scores, _iter_context_kinds(type_ids, lengths), strict=True
        ):
            emissions += offset_scores.take(context_ids, axis=0)
        return emissions

    def decode(
        self, attributes: np.ndarray, type_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's label on the most likely path.

        Where label 0 leads by more than any two transitions could offset, the best path must pass
        through it. Sequences are split at those tokens, so that very long ones need few steps.
        """
        scores = self.scores(attributes, type_ids, lengths)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0).clip(0) + (
            transitions - transitions[:1]
        ).max(axis=1).clip(0)
        is_ambiguous = (scores + max_gain).argmax(axis=1) > 0
        has_prev = np.ones(len(type_ids) + 1, bool)
        has_prev[lengths_to_offsets(lengths)] = False
        token_idx = np.flatnonzero(is_ambiguous)
        continues_run = has_prev[token_idx] & is_ambiguous[token_idx - 1]
        scores[token_idx[has_prev[token_idx] & ~continues_run]] += transitions[0]
        scores[
            token_idx[has_prev[token_idx + 1] & ~np.roll(continues_run, -1)]
        ] += transitions[:, 0]
        labels = np.zeros(len(type_ids), np.int64)
        labels[token_idx] = self.viterbi(
            scores[token_idx], np.bincount(np.cumsum(~continues_run))
        )
        return labels

    def viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label path for each sequence; ties go to lower labels."""
        packed = PackedSequences(lengths)
        best_scores = np.ascontiguousarray(scores[packed.tokens].T)
        for prev, curr in packed.links():
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = best_scores.argmax(axis=0)
        for prev, curr in packed.links(backwards=True):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.tokens] = path
        return labels

    def expectations(
        self, scores: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-position label marginals and expected transition counts (forward-backward)."""
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalize_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        pair_sums = np.zeros_like(exp_transitions)
        for prev, curr in packed.links():
            forward[curr] = _normalize_rows(
                (forward[prev] @ exp_transitions) * exp_emissions[curr]
            )
        for prev, curr in packed.links(backwards=True):
            message = _normalize_rows(exp_emissions[curr] * backward[curr])
            backward[prev] = message @ exp_transitions.T
            normalizer = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            pair_sums += (forward[prev] / normalizer).T @ message
        return _normalize_rows(forward * backward), pair_sums * exp_transitions


def fit_crf(
    attributes: np.ndarray,
    type_ids: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    l2_penalty: float = 0.3,
    n_steps: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of `labels` with full-batch Adam."""
    packed = PackedSequences(lengths)
    n_attributes = attributes.max() + 1
    one_hot = np.eye(n_labels)[labels[packed.tokens]]
    observed_counts = sum(
        (one_hot[prev].T @ one_hot[curr] for prev, curr in packed.links()),
        np.zeros((n_labels,) * 2),
    )
    context_indices = [
        _flat_indices(context_ids[packed.tokens], n_labels)
        for context_ids in _iter_context_kinds(type_ids, lengths)
    ]
    attribute_indices = _flat_indices(attributes.T, n_labels)

    def sum_by_attribute(residuals: np.ndarray, indices: np.ndarray) -> np.ndarray:
        type_sums = np.bincount(indices, residuals, len(attributes) * n_labels)
        return np.bincount(attribute_indices, np.tile(type_sums, attributes.shape[1]))

    params = np.zeros(n_labels * (len(WINDOW_OFFSETS) * n_attributes + n_labels))
    # The model's arrays are views of `params`, so they reflect every in-place update.
    weights, transitions = np.split(params.reshape(-1, n_labels), [-n_labels])
    model = LinearChainCRF(
        weights.reshape(len(WINDOW_OFFSETS), -1, n_labels), transitions
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, n_steps + 1):
        scores = model.scores(attributes, type_ids, lengths)[packed.tokens]
        marginals, expected_counts = model.expectations(scores, packed)
        residuals = (marginals - one_hot).ravel()
        gradient_parts = [
            *(sum_by_attribute(residuals, indices) for indices in context_indices),
            (expected_counts - observed_counts).ravel(),
        ]
        gradient = np.concatenate(gradient_parts) + l2_penalty * params
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.2 * (gradient**2 - second_moment)
        learning_rate = 0.4 * (1 - step / (n_steps + 1)) / np.sqrt(1 - 0.8**step)
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
    return LinearChainCRF(
        model.weights.astype(np.float32), model.transitions.astype(np.float32)
    )


def _iter_context_kinds(
    type_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the token type IDs at each window offset, using 0 outside sequence boundaries."""
    pad_width = max(map(abs, WINDOW_OFFSETS))
    positions = np.arange(len(type_ids)) + np.repeat(
        pad_width * np.arange(1, len(lengths) + 1), lengths
    )
    padded = np.zeros(len(type_ids) + pad_width * (len(lengths) + 1), np.int64)
    padded[positions] = type_ids
    return (padded[positions + offset] for offset in WINDOW_OFFSETS)


def _flat_indices(rows: np.ndarray, n_labels: int) -> np.ndarray:
    """Return the flat indices of the given rows in a matrix with one column per label."""
    return (rows[..., None] * n_labels + np.arange(n_labels)).ravel()


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)
