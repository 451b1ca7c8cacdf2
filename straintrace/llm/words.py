"""Batch word tokenization with dictionary encoding, so each distinct word is processed once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from straintrace.llm.batches import from_raw_bytes, to_raw_bytes

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.isin(
    _LOWERCASE_TABLE, list((string.digits + string.ascii_lowercase).encode())
) | (_LOWERCASE_TABLE >= 0x80)


@dataclass(frozen=True)
class Words:
    """Encoded words: the `distinct` dictionary, indices into it (`numbers`) and per-text `offsets`.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    distinct: pa.BinaryArray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts`, which must not contain nulls."""
        data, offsets = to_raw_bytes(texts)
        in_word = _IS_WORD_BYTE[data]
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = _LOWERCASE_TABLE[data[in_word]]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        encoded = from_raw_bytes(word_bytes, word_offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
