"""Byte-pair encoding (BPE) merges, ordered by a hierarchical-bitmap priority queue."""

import struct

import numpy as np

from straintrace.llm.batches import from_raw_bytes, lengths_to_offsets

LEAF_BITS = 256
SENTINEL = -1


class RankQueue:
    """A priority queue of token positions, with one bucket per merge rank.

    Each set bit in `leaves` marks a non-empty bucket, and each set bit in `root` a non-zero leaf.
    Finding the lowest rank takes two find-first-set operations, regardless of queue size.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.leaves = [0] * -(-n_ranks // LEAF_BITS)
        self.root = 0

    def __bool__(self) -> bool:
        return bool(self.root)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping `SENTINEL` ranks."""
        order = ranks.argsort(kind="stable")[(ranks == SENTINEL).sum() :]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        offsets = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[offsets].tolist(), offsets, [*offsets[1:], None], strict=True
        ):
            leaf, bit = divmod(rank, LEAF_BITS)
            self.buckets.setdefault(rank, []).append(positions[start:end])
            self.leaves[leaf] |= 1 << bit
            self.root |= 1 << leaf

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, sorted in ascending order."""
        leaf = _lowest_set_bit(self.root)
        rank = leaf * LEAF_BITS + _lowest_set_bit(self.leaves[leaf])
        self.leaves[leaf] &= self.leaves[leaf] - 1
        if not self.leaves[leaf]:
            self.root &= self.root - 1
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


class BPEMerger:
    """Encodes pre-tokens by repeatedly merging the lowest-rank adjacent pair, leftmost first.

    A batch of pre-tokens shares one linked list and one queue, and each step merges a whole bucket.
    The number of steps therefore depends on the number of ranks in use, not on the input length.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.n_ranks = max(ranks.values()) + 1
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs, self.joined = np.array(
            [*sorted(merges.items()), (1 << 62, SENTINEL)]
        ).T.copy()

    def encode(self, pretokens: list[bytes]) -> list[bytes]:
        """Return the token ids of each pre-token, packed as 32-bit integers."""
        merged = iter(
            self._merge(
                [pretoken for pretoken in pretokens if pretoken not in self.ranks]
            )
        )
        return [
            (
                struct.pack("i", self.ranks[pretoken])
                if pretoken in self.ranks
                else next(merged)
            )
            for pretoken in pretokens
        ]

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or `SENTINEL` if it cannot be merged."""
        pair_key = np.int64(left) << 32 | right
        index = self.pairs.searchsorted(pair_key)
        return np.where(self.pairs[index] == pair_key, self.joined[index], SENTINEL)

    def _merge(self, pretokens: list[bytes]) -> list[bytes]:
        offsets = lengths_to_offsets(list(map(len, pretokens)))
        tokens = self.byte_ranks[np.frombuffer(b"".join(pretokens), np.uint8)]
        symbols = _TokenLinkedList(self, np.insert(tokens, offsets, SENTINEL))
        while symbols.queue:
            symbols.merge(*symbols.queue.pop())
        is_token = symbols.token != SENTINEL
        output_offsets = lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))]
        return from_raw_bytes(
            symbols.token[is_token], symbols.token.itemsize * output_offsets
        ).to_pylist()


class _TokenLinkedList:
    """A doubly linked list of tokens, with `SENTINEL` delimiting each pre-token.

    `pair_rank` holds the current rank of the pair starting at each position, so a queue entry
    with any other rank is stale.
    """

    def __init__(self, merger: BPEMerger, tokens: np.ndarray):
        self.rank_of = merger.rank_of
        self.queue = RankQueue(merger.n_ranks)
        self.token = tokens
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pretoken = np.cumsum(tokens == SENTINEL, dtype=np.int32)
        self.pair_rank = np.full(len(tokens), SENTINEL, np.int32)
        self._enqueue(self.rank_of(tokens[:-1], tokens[1:]), positions[:-1])

    def merge(self, rank: int, starts: np.ndarray) -> None:
        """Merge the pairs at `starts` in bulk, with the same result as merging sequentially."""
        starts = starts[self.pair_rank[starts] == rank]
        if not len(starts):
            return
        merge_pos = self._without_overlaps(starts)
        second_pos = self.after[merge_pos]
        prev_pos = self.before[merge_pos]
        next_pos = self.after[second_pos]
        non_adjacent = np.concatenate([[True], merge_pos[1:] != next_pos[:-1]])
        # If a merge creates a lower-rank pair, that pair must be merged before the rest of its
        # pre-token. Trained vocabularies have no such pairs, but edited ones may.
        left_ranks = self.rank_of(
            np.where(non_adjacent, self.token[prev_pos], rank), rank
        )
        right_ranks = self.rank_of(rank, self.token[next_pos])
        creates_lower_rank = ((left_ranks != SENTINEL) & (left_ranks < rank)) | (
            (right_ranks != SENTINEL) & (right_ranks < rank)
        )
        if creates_lower_rank.any():
            last_preempted = np.maximum.accumulate(
                np.where(creates_lower_rank, self.pretoken[merge_pos], SENTINEL)
            )
            is_deferred = self.pretoken[merge_pos] == np.concatenate(
                [[SENTINEL], last_preempted[:-1]]
            )
            if is_deferred.any():
                self.merge(rank, merge_pos[~is_deferred])
                self.queue.push(
                    np.where(self.pair_rank[starts] == rank, rank, SENTINEL), starts
                )
                return
        self.token[merge_pos], self.after[merge_pos], self.before[next_pos] = (
            rank,
            next_pos,
            merge_pos,
        )
        self.token[second_pos] = self.pair_rank[second_pos] = SENTINEL
        right_ranks[:-1] = np.where(non_adjacent[1:], right_ranks[:-1], left_ranks[1:])
        self._enqueue(
            np.concatenate([left_ranks[non_adjacent], right_ranks]),
            np.concatenate([prev_pos[non_adjacent], merge_pos]),
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, such as in `aaaa`."""
        overlaps = starts[1:] == self.after[starts[:-1]]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return starts[(indices - run_start) % 2 == 0]

    def _enqueue(self, ranks: np.ndarray, starts: np.ndarray) -> None:
        self.pair_rank[starts] = ranks
        self.queue.push(ranks, starts)


def _lowest_set_bit(bitmask: int) -> int:
    return (bitmask & -bitmask).bit_length() - 1
