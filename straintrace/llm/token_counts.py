"""SentencePiece byte-pair encoding (BPE) token counts, without materializing the tokens."""

from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace

from straintrace.llm.batches import get_distinct_segments, lengths_to_offsets
from straintrace.llm.columns import Kernel, as_text, map_in_slices, quoted_col
from straintrace.llm.vocabularies import SPACE_MARK, PieceVocabulary

SEGMENT_CACHE_SIZE = 1 << 18


def count_tokens(
    docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each text excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens, and strings such as `<s>` are treated as ordinary text.
    Runs in O(n log n) time in the text length. Rows are processed independently without a shuffle,
    so duplicate rows and nulls in other columns are preserved. An existing `n_tokens` is replaced.
    """
    normalized_text = replace(as_text(quoted_col(text)), lit(SPACE_MARK), lit(" "))
    counts = map_in_slices(
        normalized_text, partial(_make_token_counter, vocabulary), "long"
    )
    return docs.withColumn("n_tokens", counts)


def count_merges(symbols: str, ranks: dict[str, int]) -> int:
    """Count BPE merges, applying the lowest-ranked adjacent pair first and the leftmost on ties.

    The symbols form a linked list indexed by start position. The heap holds each mergeable pair
    as `(rank, start, end)`, and an entry is stale once its span is no longer two symbols.
    """
    size, get_rank = len(symbols), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(symbols[start : start + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        # Point the removed right symbol at the end of the list to invalidate its heap entries.
        next_pos[start], prev_pos[end], next_pos[middle] = end, start, size
        n_merges += 1
        if start and (rank := get_rank(symbols[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if (
            end < size
            and (rank := get_rank(symbols[start : next_pos[end]])) is not None
        ):
            heappush(heap, (rank, start, next_pos[end]))
    return n_merges


def _make_token_counter(vocabulary: PieceVocabulary) -> Kernel:
    ranks = vocabulary.ranks
    alphabet = {piece for piece in ranks if len(piece) == 1}
    boundary_table = _build_boundary_table(ranks)

    @lru_cache(SEGMENT_CACHE_SIZE)
    def count_segment_tokens(segment: str) -> int:
        n_symbols = len(segment)
        if not alphabet.issuperset(segment):
            # Out-of-vocabulary characters fall back to byte tokens, which never merge.
            n_symbols = sum(
                1 if char in alphabet else len(char.encode()) for char in segment
            )
        return n_symbols - count_merges(segment, ranks)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        if vocabulary.leading_space:
            texts = pa.array(
                [text and f" {text}" for text in texts.to_pylist()], pa.string()
            )
        segments, segment_ids, offsets = get_distinct_segments(
            texts, lambda a, b: boundary_table[a, b]
        )
        counts = np.fromiter(
            map(count_segment_tokens, segments), np.int64, len(segments)
        )
        return pa.array(np.diff(lengths_to_offsets(counts[segment_ids])[offsets]))

    return count_batch_tokens


def _build_boundary_table(ranks: dict[str, int]) -> np.ndarray:
    """Build a byte-pair lookup table of safe split points: character boundaries no piece spans."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in ranks for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary
