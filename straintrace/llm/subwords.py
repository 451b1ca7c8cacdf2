"""Bags of hashed subwords: words and their character n-grams (Bojanowski et al., 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from straintrace.llm.words import Words

SHORTEST_GRAM, LONGEST_GRAM = 3, 6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordBags:
    """A text-by-bucket mean-pooling matrix, stored as the product of two sparse matrices.

    The first holds the weight (`share`) of each distinct `word` in each `text`, in COO format. The
    second holds the hash `bucket` of each subword, grouped by word, with `n_subwords` per word.
    """

    n_texts: int
    n_buckets: int
    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    bucket: np.ndarray
    n_subwords: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> "SubwordBags":
        """Build case-insensitive subword bags from non-null `texts`."""
        words = Words.of(pc.utf8_lower(texts))
        bucket_ids, n_subwords = _hash_subwords(
            words.distinct.cast(pa.string()), n_buckets
        )
        vocab_size = max(len(n_subwords), 1)
        flat_indices, counts = np.unique(
            words.texts * vocab_size + words.numbers, return_counts=True
        )
        text_ids, word_ids = np.divmod(flat_indices, vocab_size)
        weights = (
            counts / np.bincount(text_ids, counts * n_subwords[word_ids])[text_ids]
        )
        return cls(
            len(texts), n_buckets, text_ids, word_ids, weights, bucket_ids, n_subwords
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over each text's subword occurrences, or give 0 if it has none."""
        word_offsets = np.cumsum(self.n_subwords) - self.n_subwords
        word_sums = np.add.reduceat(bucket_values.take(self.bucket), word_offsets)
        return np.bincount(
            self.text, self.share * word_sums.take(self.word), self.n_texts
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `average`, which backpropagates gradients from texts to buckets."""
        word_sums = np.bincount(
            self.word, self.share * text_values[self.text], len(self.n_subwords)
        )
        return np.bincount(
            self.bucket, np.repeat(word_sums, self.n_subwords), self.n_buckets
        )


def _hash_subwords(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all subwords, grouped by word, and the subword count per word.

    Words are wrapped in angle brackets to distinguish prefixes and suffixes from other n-grams.
    """
    bracketed_words = "".join(
        f"<{word}>" for word in words.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(bracketed_words.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy() + 2
    starts = np.cumsum(lengths) - lengths
    remaining_chars = np.repeat(starts + lengths, lengths) - np.arange(len(code_points))

    ngram_sizes = np.arange(SHORTEST_GRAM, LONGEST_GRAM + 1)
    buckets = np.empty((len(code_points), len(ngram_sizes) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    is_valid[:, :-1], is_valid[starts, -1] = (
        remaining_chars[:, None] >= ngram_sizes,
        True,
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, LONGEST_GRAM + 1):
        hashes = (
            hashes
            ^ hashes >> 29
            ^ np.roll(code_points, 1 - size) * (remaining_chars >= size)
        ) * _HASH_MULTIPLIER
        if size >= SHORTEST_GRAM:
            buckets[:, size - SHORTEST_GRAM] = (hashes >> 32) % n_buckets
    buckets[starts, -1] = (
        np.add.reduceat(hashes, starts) * _HASH_MULTIPLIER >> 32
    ) % n_buckets
    return buckets[is_valid], np.add.reduceat(is_valid.sum(axis=1), starts)
