"""A CRF span tagger that uses word shapes and a small word vocabulary as features."""

import re
import struct
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa

from straintrace.llm.batches import (
    get_distinct_segments,
    expand_segments,
    lengths_to_offsets,
    slice_by_size,
)
from straintrace.llm.crf import LinearChainCRF, fit_crf

Span = tuple[str, int, int]

# A word must appear in this many training examples to become a feature.
MIN_WORD_FREQUENCY = 6
TOKENS_PER_BATCH = 1 << 18
SEGMENT_CACHE_SIZE = 1 << 18

# A token is an alphanumeric run or any other non-whitespace character. Each line is a CRF sequence.
_TOKEN_PATTERN = re.compile(r"(\s*+)([^\W_]+|\S|\Z)")
_TOKEN_DTYPE = np.dtype(
    [("kind", "i4"), ("gap", "i4"), ("length", "i4"), ("new_line", "i4")]
)
_UNKNOWN, _EDGE = 0, 1


def word_shape(token: str) -> str:
    """Return the token's shape: `Xx` for Paris, `d` for 2024, `Xd` for B12, `mixed` for 4f9a2c.

    Punctuation is returned unchanged.
    """
    if token.isalpha() and token.islower():
        return "x"
    if not token.isalnum():
        return token
    char_classes = (
        "d" if char.isdigit() else "X" if char.isupper() else "x" for char in token
    )
    shape = "".join(char_class for char_class, _ in groupby(char_classes))
    return shape if len(shape) <= 3 else "mixed" if "d" in shape else "camel"


def token_attributes(token: str, is_adjacent: bool) -> tuple[str, str, str]:
    """Return three features: shape with adjacency, shape with bucketed length, and lowercase word.

    `is_adjacent` is true if no whitespace separates the token from the previous one.
    """
    shape, length = word_shape(token), len(token)
    if "d" in shape:
        length_bucket = length if length < 6 else min(length // 3 * 3, 18)
    else:
        length_bucket = min(length, 2)
    return (
        f"shape {shape} {is_adjacent}",
        f"size {shape} {length_bucket}",
        f"word {token.lower()}",
    )


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch: each token's type ID, row and offsets, and the token count per line."""

    kinds: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray


class Tokenizer:
    """Tokenizes texts and assigns each token type an ID in order of first appearance."""

    def __init__(self, attribute_ids: dict[str, int]):
        self.attribute_numbers = attribute_ids
        self.kind_numbers = {(_EDGE,) * 3: 0}
        pack_segment = partial(_pack_tokens, attribute_ids, self.kind_numbers)
        self.packed = lru_cache(SEGMENT_CACHE_SIZE)(pack_segment)

    def attributes(self) -> np.ndarray:
        """Return the attribute IDs of every token type seen so far."""
        return np.array(list(self.kind_numbers))

    def read(self, texts: pa.Array) -> Tokens:
        """Tokenize `texts` and return all tokens in order."""
        # Prepend a newline so that a text's first token starts a line without special handling.
        prefixed_texts = pa.array(
            [f"\n{text}".rstrip() for text in texts.to_pylist()], pa.string()
        )
        segments, segment_ids, offsets = get_distinct_segments(
            prefixed_texts, _is_whitespace_boundary
        )
        packed_segments = list(map(self.packed, segments))
        tokens, offsets = expand_segments(
            packed_segments, segment_ids, offsets, _TOKEN_DTYPE
        )
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        char_offsets = lengths_to_offsets(tokens["gap"] + tokens["length"])
        ends = char_offsets[1:] - char_offsets[offsets][rows] - 1
        line_ids = np.cumsum(tokens["new_line"])
        is_nonempty = tokens["length"] > 0
        return Tokens(
            tokens["kind"][is_nonempty],
            rows[is_nonempty],
            (ends - tokens["length"])[is_nonempty],
            ends[is_nonempty],
            np.bincount(line_ids[is_nonempty]),
        )


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger: label 0 is outside; `2k + 1` and `2k + 2` begin and continue span type `k`."""

    span_kinds: tuple[str, ...]
    attribute_numbers: dict[str, int]
    model: LinearChainCRF

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> "SpanTagger":
        """Train on `(text, spans)` examples. A token is labelled by the last span it overlaps."""
        vocabulary = _build_attribute_vocabulary([text for text, _ in examples])
        tokenizer = Tokenizer(
            {name: index for index, name in enumerate(vocabulary, start=_EDGE + 1)}
        )
        tokens = tokenizer.read(pa.array([text for text, _ in examples], pa.string()))
        span_types = tuple(
            sorted({span_type for _, spans in examples for span_type, _, _ in spans})
        )
        labels = np.zeros(len(tokens.kinds), np.int64)
        row_offsets = np.searchsorted(tokens.rows, np.arange(len(examples) + 1))
        for row, (_, spans) in enumerate(examples):
            token_indices = np.arange(row_offsets[row], row_offsets[row + 1])
            for span_type, start, end in spans:
                span_indices = token_indices[
                    (tokens.starts[token_indices] < end)
                    & (tokens.ends[token_indices] > start)
                ]
                labels[span_indices] = 2 * span_types.index(span_type) + 2
                labels[span_indices[:1]] -= 1
        model = fit_crf(
            tokenizer.attributes(),
            tokens.kinds,
            tokens.line_lengths,
            labels,
            2 * len(span_types) + 1,
        )
        return cls(span_types, tokenizer.attribute_numbers, model)

    def reader(self) -> Tokenizer:
        """Create a tokenizer for `tag`, to be reused across batches."""
        return Tokenizer(self.attribute_numbers)

    def tag(self, texts: pa.Array, tokenizer: Tokenizer) -> list[list[Span]]:
        """Predict each text's spans. A span starts with a begin label and never crosses lines."""
        tokens = tokenizer.read(texts)
        line_starts = lengths_to_offsets(tokens.line_lengths)
        attributes = tokenizer.attributes()
        labels = np.zeros(len(tokens.kinds) + 1, np.int64)
        for line_slice in slice_by_size(tokens.line_lengths, TOKENS_PER_BATCH):
            token_slice = slice(
                line_starts[line_slice.start], line_starts[line_slice.stop]
            )
            labels[token_slice] = self.model.decode(
                attributes, tokens.kinds[token_slice], tokens.line_lengths[line_slice]
            )
        span_type_ids = (labels - 1) // 2
        is_continuation = (
            (labels > 0)
            & (labels % 2 == 0)
            & (span_type_ids == np.roll(span_type_ids, 1))
        )
        is_continuation[line_starts] = False
        first_indices = np.flatnonzero((labels > 0) & ~is_continuation)
        last_indices = np.flatnonzero((labels[:-1] > 0) & ~is_continuation[1:])
        has_begin_label = labels[first_indices] % 2 == 1
        first_indices = first_indices[has_begin_label]
        last_indices = last_indices[has_begin_label]
        spans_by_row = [[] for _ in range(len(texts))]
        span_columns = [
            tokens.rows[first_indices],
            span_type_ids[first_indices],
            tokens.starts[first_indices],
            tokens.ends[last_indices],
        ]
        for row, span_type_id, start, end in np.transpose(span_columns).tolist():
            spans_by_row[row].append((self.span_kinds[span_type_id], start, end))
        return spans_by_row


def _pack_tokens(
    numbers: dict[str, int], kinds: dict[tuple, int], segment: str
) -> bytes:
    """Serialize a segment's tokens, keeping trailing whitespace as a zero-length token."""
    records, get_attribute_id = [], numbers.get
    for whitespace, token in _TOKEN_PATTERN.findall(segment):
        if whitespace or token:
            shape, size, word = token_attributes(token, not whitespace)
            attribute_ids = (
                get_attribute_id(shape, _UNKNOWN),
                get_attribute_id(size, _UNKNOWN),
                get_attribute_id(word, _UNKNOWN),
            )
            type_id = kinds.setdefault(attribute_ids, len(kinds))
            records.append(
                struct.pack(
                    "4i", type_id, len(whitespace), len(token), "\n" in whitespace
                )
            )
    return b"".join(records)


def _is_whitespace_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (before > 0x20) & ((after == 0x20) | (after == 0x0A))


def _build_attribute_vocabulary(texts: Sequence[str]) -> list[str]:
    """Return all shape features in `texts`, plus the word features that meet `MIN_WORD_FREQUENCY`."""
    shapes, doc_frequencies = set(), Counter()
    for text in texts:
        doc_words = set()
        for whitespace, token in _TOKEN_PATTERN.findall(f"\n{text}"):
            if token:
                *token_shapes, word = token_attributes(token, not whitespace)
                shapes.update(token_shapes)
                doc_words.update([word] if token.isalpha() and len(token) > 1 else [])
        doc_frequencies.update(doc_words)
    return sorted(
        shapes
        | {
            word
            for word, count in doc_frequencies.items()
            if count >= MIN_WORD_FREQUENCY
        }
    )
