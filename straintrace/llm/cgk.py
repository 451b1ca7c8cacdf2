"""Approximate passage search in a symbol stream, using CGK embeddings of edit distance.

The embedding of Chakraborty, Goldenberg and Koucky (2016) is a random walk over a string: each
step emits the current symbol, and a random bit derived from the step and symbol decides whether to
advance. Walks over similar strings resynchronize after an edit, so a small edit distance becomes a
small Hamming distance, which is detected by sampling a few coordinates (Zhang and Zhang, 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from straintrace.errors import InputError
from straintrace.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size

# Symbols are random 32-bit codes. PAD stops a walk; FOREIGN marks symbols absent from all passages.
PAD, FOREIGN = 0, 0x9E3779B1

COORDINATES_PER_KEY = 3
KEYS_PER_WALK = 8
WALKS_PER_STEP, MAX_WALKS = 2, 256
N_TRIALS = 1000
MAX_BATCH_CELLS = 1 << 21

_PAIR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashPrefixFilter:
    """Approximate membership filter indexed by the leading bits of 64-bit hashes."""

    def __init__(self, keys: np.ndarray):
        self.shift = 64 - (len(keys).bit_length() + 3)
        self.occupied = np.zeros(1 << (64 - self.shift), bool)
        self.occupied[keys >> self.shift] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test membership, with no false negatives and a false positive rate of at most 1/8."""
        return self.occupied[(keys >> self.shift).view(np.int64)]


@dataclass(frozen=True)
class WalkHasher:
    """Locality-sensitive hasher that samples coordinates of CGK walks over fixed-width windows."""

    width: int
    coins: np.ndarray
    sampled_steps: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> "WalkHasher":
        """Create a random hasher. Walks advance half the time, so each has `2 * width` steps."""
        shape = (COORDINATES_PER_KEY, n_walks, KEYS_PER_WALK)
        return cls(
            width,
            rng.integers(1 << 32, size=(2 * width, n_walks, 1), dtype=np.uint32) | 1,
            rng.integers(2 * width, size=shape),
            rng.integers(1 << 64, size=(*shape, 1), dtype=np.uint64) | 1,
        )

    @classmethod
    def joined(cls, hashers: Sequence["WalkHasher"]) -> "WalkHasher":
        """Concatenate the walks of equal-width hashers into a single hasher."""
        return cls(
            hashers[0].width,
            np.concatenate([hasher.coins for hasher in hashers], axis=1),
            np.concatenate([hasher.sampled_steps for hasher in hashers], axis=1),
            np.concatenate([hasher.factors for hasher in hashers], axis=1),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted symbols, indexed by `[step, walk, window]`."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PAD).ravel()
        n_steps, n_walks, _ = self.coins.shape
        positions = np.tile(np.arange(len(windows)) * (self.width + 1), (n_walks, 1))
        embedding = np.empty((n_steps, *positions.shape), np.uint32)
        for step, multipliers in enumerate(self.coins):
            padded.take(positions, out=embedding[step], mode="clip")
            positions += (embedding[step] * multipliers) >> 31
        return embedding

    def sample(self, windows: np.ndarray) -> np.ndarray:
        """Return the sampled symbols, indexed by `[coordinate, walk, key, window]`."""
        walk_idx = np.arange(self.coins.shape[1])[:, None]
        return self.embed(windows)[self.sampled_steps, walk_idx]

    def keys(self, samples: np.ndarray) -> np.ndarray:
        """Return a hash key per `[table, window]`. Per-table factors avoid cross-table matches."""
        return (samples * self.factors).sum(axis=0).reshape(-1, samples.shape[-1])


class PassageIndex:
    """Locality-sensitive hash index over passages of similar length.

    The window width is the length of the shortest passage. An exact copy shares every key with its
    passage, so only edited copies can be missed.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        allowed_edits: np.ndarray,
        hasher: WalkHasher,
    ):
        self.hasher, self.allowed = hasher, allowed_edits
        self.lengths = np.array([len(passage) for passage in passages])
        self.passages = np.full((len(passages), self.lengths.max()), PAD, np.uint32)
        valid_mask = np.arange(self.lengths.max()) < self.lengths[:, None]
        self.passages[valid_mask] = np.concatenate(passages)
        keys, passage_ids = map(np.concatenate, zip(*self._telling_keys(), strict=True))
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners = passage_ids[order].astype(np.int32)
        self.known_keys = HashPrefixFilter(keys)
        self.known_pairs = HashPrefixFilter(_hash_bigrams(self.passages[valid_mask]))

    @classmethod
    def with_recall(
        cls,
        passages: Sequence[np.ndarray],
        allowed_edits: np.ndarray,
        target_recall: float,
        rng: np.random.Generator,
    ) -> "PassageIndex":
        """Build an index with enough walks to reach `target_recall` on worst-case copies.

        Copies are simulated by applying all `allowed_edits` to a passage at random positions. Each
        new pair of walks is tested on the copies missed so far. The miss count must fall two
        standard deviations below what the target allows, to avoid stopping early by chance.
        """
        sampled_ids, source_idx = np.unique(
            rng.integers(len(passages), size=N_TRIALS), return_inverse=True
        )
        width = min(map(len, passages))
        separator = np.full(allowed_edits.max() + 1, FOREIGN, np.uint32)
        copies = [
            np.append(
                _apply_random_edits(passages[i], allowed_edits[i], rng), separator
            )
            for i in sampled_ids[source_idx]
        ]
        max_misses = max(
            (1 - target_recall) * N_TRIALS
            - 2 * np.sqrt(target_recall * (1 - target_recall) * N_TRIALS),
            0,
        )
        missed, hashers = np.arange(N_TRIALS), []
        while len(missed) > max_misses:
            if len(hashers) * WALKS_PER_STEP >= MAX_WALKS:
                raise InputError(
                    f"{MAX_WALKS} walks miss a recall of {target_recall}; allow fewer edits"
                )
            hashers.append(WalkHasher.draw(width, WALKS_PER_STEP, rng))
            trial_index = cls(
                [passages[i] for i in sampled_ids],
                allowed_edits[sampled_ids],
                hashers[-1],
            )
            passage_ids, starts, _, _ = trial_index.search(
                np.concatenate([copies[i] for i in missed])
            )
            copy_ends = np.cumsum([len(copies[i]) for i in missed])
            copy_ids = missed[np.searchsorted(copy_ends, starts, "right")]
            missed = np.setdiff1d(missed, copy_ids[source_idx[copy_ids] == passage_ids])
        return cls(passages, allowed_edits, WalkHasher.joined(hashers))

    def search(self, stream: np.ndarray) -> np.ndarray:
        """Return verified matches as a `(4, n_matches)` array: passage ID, start, end and edits."""
        matches = [np.empty((4, 0), np.int64)]
        for passage_ids, starts in self._collisions(stream):
            passage_ids, starts, _, _ = self._verify(stream, passage_ids, starts)
            if len(passage_ids):
                # The window may be misaligned; re-verify from the match start to get the full span.
                matches.append(
                    self._verify(stream, *np.unique([passage_ids, starts], axis=1))
                )
        return np.concatenate(matches, axis=1)

    def _in_batches(self, count: int) -> Iterator[slice]:
        batch_size = max(
            1,
            MAX_BATCH_CELLS // (self.hasher.coins.size + 2 * self.hasher.factors.size),
        )
        return (
            slice(start, start + batch_size) for start in range(0, count, batch_size)
        )

    def _telling_keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the most selective keys and their passage IDs.

        A key that samples the same symbol twice would match too many windows.
        """
        for batch in self._in_batches(len(self.passages)):
            samples = self.hasher.sample(self.passages[batch, : self.hasher.width])
            keys = self.hasher.keys(samples)
            diversity = (np.diff(np.sort(samples, axis=0), axis=0) > 0).sum(axis=0)
            diversity = diversity.reshape(keys.shape)
            table_idx, passage_idx = np.nonzero(diversity == diversity.max(axis=0))
            yield keys[table_idx, passage_idx], batch.start + passage_idx

    def _possible_starts(self, stream: np.ndarray) -> np.ndarray:
        """Return the starts of candidate windows to embed, including every copy's first window.

        Each edit introduces at most one symbol and two bigrams that occur in no passage. The bigram
        filter still prunes most windows when the passages contain all common symbols.
        """
        width = self.hasher.width
        max_edits = self.allowed.max()
        foreign_cumsum = lengths_to_offsets(stream == FOREIGN)
        starts = np.flatnonzero(
            foreign_cumsum[width:] - foreign_cumsum[:-width] <= max_edits
        )
        unseen_bigram_cumsum = lengths_to_offsets(
            ~self.known_pairs.may_hold(_hash_bigrams(stream))
        )
        return starts[
            unseen_bigram_cumsum[starts + width - 1] - unseen_bigram_cumsum[starts]
            <= 2 * max_edits
        ]

    def _collisions(
        self, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield passage IDs and the starts of windows that share a hash key with them."""
        width = self.hasher.width
        max_edits = self.allowed.max()
        starts = self._possible_starts(stream)
        for batch in self._in_batches(len(starts)):
            windows = stream[starts[batch, None] + np.arange(width)]
            keys = self.hasher.keys(self.hasher.sample(windows))
            table_idx, window_idx = np.nonzero(self.known_keys.may_hold(keys))
            keys = keys[table_idx, window_idx]
            bucket_starts = np.searchsorted(self.keys, keys)
            counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
            for hits in slice_by_size(
                counts, MAX_BATCH_CELLS // (self.lengths.max() + 4 * max_edits)
            ):
                passage_ids = self.owners[
                    concat_ranges(bucket_starts[hits], counts[hits])
                ].astype(np.int64)
                hit_starts = np.repeat(starts[batch][window_idx[hits]], counts[hits])
                if len(hit_starts):
                    yield np.divmod(
                        np.unique(passage_ids * len(stream) + hit_starts), len(stream)
                    )

    def _verify(
        self, stream: np.ndarray, passage_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return candidates that match a span near their start within the allowed edit distance."""
        spans = find_closest_spans(
            stream,
            self.passages[passage_ids],
            self.lengths[passage_ids],
            starts,
            2 * self.allowed.max(),
        )
        return np.stack([passage_ids, *spans])[
            :, spans[-1] <= self.allowed[passage_ids]
        ]


def find_closest_spans(
    stream: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
    starts: np.ndarray,
    margin: int,
) -> np.ndarray:
    """Return the start, end and exact edit distance of each pattern's best match near its start.

    Each dynamic programming cell stores `edits * scale` plus the distance from the span's start to
    the region's end. Taking the minimum therefore tracks the start and prefers the shorter span.
    """
    region_len = patterns.shape[1] + 2 * margin
    positions = starts - margin + np.arange(region_len)[:, None]
    region = stream.take(positions, mode="clip")
    region[(positions < 0) | (positions >= len(stream))] = FOREIGN
    scale = (
        np.int32(region_len + 1) if region_len < 1 << 14 else np.int64(region_len + 1)
    )
    columns = np.arange(scale, dtype=scale.dtype)[:, None]
    insertion_costs = columns * scale
    row = np.repeat(scale - 1 - columns, len(starts), axis=1)
    last_row = row.copy()
    for prefix_len, symbols in enumerate(patterns.T, start=1):
        diagonal = row[:-1] + (region != symbols) * scale
        row += scale
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
        if (is_complete := lengths == prefix_len).any():
            last_row[:, is_complete] = row[:, is_complete]
    ends = (last_row // scale).argmin(axis=0)
    edits, offsets_from_end = np.divmod(last_row[ends, np.arange(len(starts))], scale)
    return np.stack(
        [starts - margin + region_len - offsets_from_end, starts - margin + ends, edits]
    )


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols."""
    return (symbols[:-1].astype(np.uint64) << 32 | symbols[1:]) * _PAIR_HASH_MULTIPLIER


def _apply_random_edits(
    passage: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `n_edits` random substitutions, deletions or insertions at distinct positions."""
    symbols = passage.tolist()
    positions = sorted(rng.permutation(len(symbols))[:n_edits].tolist(), reverse=True)
    for pos, edit_type in zip(
        positions, rng.integers(3, size=n_edits).tolist(), strict=True
    ):
        symbols[pos : pos + 1] = ([FOREIGN], [], [FOREIGN, symbols[pos]])[edit_type]
    return np.array(symbols, np.uint32)
