"""Detect exact and near-duplicate copies of benchmark items in documents."""

import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed
from straintrace.llm.batches import (
    dictionary_encode_segments,
    from_raw_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_raw_bytes,
)
from straintrace.llm.cgk import FOREIGN, PAD, PassageIndex, find_closest_spans
from straintrace.llm.columns import Kernel, as_text, map_in_slices, pack, unpack
from straintrace.operators.joins import lookup_join
from straintrace.rules import SEED

LEAKS_TYPE = "array<struct<item_id: long, start: int, end: int, edits: int>>"
# Maximum length ratio between passages that share a window width.
LENGTH_RATIO = 1.25
REMEMBERED_SEGMENTS = 1 << 17

# A word is a run of letters, marks and digits, or one character of a script without spaces.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_WORD = regex.compile(
    rf"[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED}]]+|[{_UNSPACED}]", regex.V1
)
_SEPARATORS = "".join(char for char in map(chr, range(0x80)) if not char.isalnum())
_SEPARATES = np.isin(np.arange(256), list(_SEPARATORS.encode()))


@dataclass(frozen=True)
class LeakRule:
    """Match criteria and search settings for benchmark leak detection.

    A document span leaks an item if their word-level edit distance is at most `max_edit_rate` times
    the item's word count. Case, punctuation and whitespace are ignored. This applies to items of
    any length: a fragment of an item is not a leak, while an item such as "Yes." matches wherever
    its single word occurs. Raise `min_words` to ignore such short items.

    Long items are indexed as passages of up to `passage_words` words, at least one of which has an
    edit rate no higher than the whole item's. Hash tables are added until recall reaches
    `target_recall` for copies at the maximum edit distance. A benchmark larger than `block_bytes`
    is searched in one pass per block.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    min_words: int = 1
    passage_words: int = 80
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not (0 <= self.max_edit_rate < 0.5 and 0 < self.target_recall <= 1):
            raise InputError(
                "the edit rate must be in [0, 0.5) and the recall in (0, 1]"
            )

    def allowed_edits(self, n_words: int) -> int:
        """Return the maximum edit distance that counts as a leak for `n_words` words."""
        return int(self.max_edit_rate * n_words + 1e-9)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Add a `leaks` column with `item_id, start, end, edits` for each benchmark item found.

    Every match is verified exactly, and verbatim copies are never missed. If an item occurs more
    than once, the match with the fewest edits is returned, with ties going to the earliest. Null
    and empty texts have no leaks. Items (`item_id, text`) without words match nothing, and items
    sharing an id, including null, count as one. Duplicate rows and nulls in other columns are
    preserved; an existing `leaks` column is overwritten.
    """
    sortable_leaks = transform(
        "leaks", lambda leak: _select_fields(leak, "item_id", "edits", "start", "end")
    )
    ranked_df = _search_benchmark(docs, benchmark, text, rule).withColumn(
        "leaks", sort_array(sortable_leaks)
    )

    # Deduplicate by item id: an id can appear in several blocks, each reporting its own best match.
    def is_best_match(leak: Column, idx: Column) -> Column:
        return (idx == 0) | ~leak["item_id"].eqNullSafe(
            get("leaks", idx - 1)["item_id"]
        )

    best_leaks = transform(
        F.filter("leaks", is_best_match),
        lambda leak: _select_fields(leak, "item_id", "start", "end", "edits"),
    )
    return unpack(ranked_df, {"leaks": best_leaks})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    return unpack(
        _search_benchmark(docs, benchmark, text, rule).filter(size("leaks") == 0), {}
    )


def get_normalized_words(text: str) -> list[str]:
    """Tokenize `text` into NFKC-normalized, case-folded words."""
    return [
        unicodedata.normalize("NFKC", word).casefold() for word in _WORD.findall(text)
    ]


class BenchmarkIndex:
    """Search index for a block of benchmark items, with one `PassageIndex` per length bucket."""

    def __init__(self, items: Iterable[tuple[int | None, str]], rule: LeakRule):
        rng = np.random.default_rng(SEED)
        tokenized = [(item_id, get_normalized_words(text)) for item_id, text in items]
        tokenized = [
            entry for entry in tokenized if len(entry[1]) >= max(rule.min_words, 1)
        ]
        vocabulary = sorted({word for _, words in tokenized for word in words})
        random_codes = rng.choice(1 << 32, len(vocabulary) + 2, replace=False)
        codes = random_codes[(random_codes != PAD) & (random_codes != FOREIGN)].tolist()
        self.rule = rule
        self.codes = dict(zip(vocabulary, codes, strict=False))
        self.item_ids = [item_id for item_id, _ in tokenized]
        self.items = [
            np.array([*map(self.codes.get, words)], np.uint32) for _, words in tokenized
        ]
        passages = [
            ((item_idx, positions[0]), item[positions])
            for item_idx, item in enumerate(self.items)
            for positions in np.array_split(
                np.arange(len(item)), -(-len(item) // rule.passage_words)
            )
        ]
        by_width, width = defaultdict(list), 0
        for origin, passage in sorted(passages, key=lambda entry: len(entry[1])):
            width = len(passage) if len(passage) > LENGTH_RATIO * width else width
            by_width[width].append((origin, passage))
        self.classes = []
        for bucket in by_width.values():
            origins, bucket_passages = zip(*bucket, strict=True)
            max_edits = np.array(
                [rule.allowed_edits(len(passage)) for passage in bucket_passages]
            )
            index = PassageIndex.with_recall(
                bucket_passages, max_edits, rule.target_recall, rng
            )
            self.classes.append((origins, index))

    def kernel(self) -> Kernel:
        """Return a kernel that maps each text to its list of leaks."""
        encode_words = _make_word_encoder(self.codes)
        fields = [
            ("item_id", pa.int64()),
            *((n, pa.int32()) for n in ("start", "end", "edits")),
        ]

        def detect_leaks(texts: pa.Array) -> pa.Array:
            leaks = [[] for _ in range(len(texts))]
            for row, by_item in self._best_matches(*encode_words(texts)).items():
                spans = [word.span() for word in _WORD.finditer(texts[row].as_py())]
                for item_id, (edits, start, end) in by_item.items():
                    leaks[row].append(
                        (item_id, spans[start][0], spans[end - 1][1], edits)
                    )
            return pa.array(leaks, pa.list_(pa.struct(fields)))

        return detect_leaks

    def _best_matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict]:
        """Return the minimum `(edits, start word, end word)` for each text and item."""
        matches, candidates = [], set()
        for row, (item_idx, offset), edits, start, end in self._passage_matches(
            symbols, offsets
        ):
            if len(self.items[item_idx]) <= self.rule.passage_words:
                matches.append((row, item_idx, (edits, start, end)))
            else:
                # Passages of one copy imply nearly the same start; round it to avoid re-verifying.
                stride = self.rule.allowed_edits(len(self.items[item_idx])) + 1
                candidates.add((row, item_idx, (start - offset) // stride * stride))
        for row, item_idx, approx_start in candidates:
            words = symbols[offsets[row] : offsets[row + 1]]
            item = self.items[item_idx]
            max_edits = self.rule.allowed_edits(len(item))
            [[start], [end], [edits]] = find_closest_spans(
                words,
                item[None],
                np.array([len(item)]),
                np.array([approx_start]),
                3 * max_edits,
            ).tolist()
            if edits <= max_edits:
                matches.append((row, item_idx, (edits, start, end)))
        best = defaultdict(dict)
        for row, item_idx, match in matches:
            item_id = self.item_ids[item_idx]
            best[row][item_id] = min(match, best[row].get(item_id, match))
        return best

    def _passage_matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield `(row, (item index, passage offset), edits, start word, end word)` per match."""
        # Separate texts with enough FOREIGN symbols that no match can span two of them.
        gap = 1 + max((index.allowed.max() for _, index in self.classes), default=0)
        row_starts = offsets + gap * np.arange(len(offsets))
        stream = np.full(row_starts[-1], FOREIGN, np.uint32)
        stream[concat_ranges(row_starts[:-1], np.diff(offsets))] = symbols
        for origins, index in self.classes:
            passage_ids, starts, ends, edits = index.search(stream)
            rows = np.searchsorted(row_starts, starts, "right") - 1
            matches = np.stack(
                [
                    rows,
                    passage_ids,
                    edits,
                    starts - row_starts[rows],
                    ends - row_starts[rows],
                ]
            )
            yield from (
                (row, origins[passage_id], *match)
                for row, passage_id, *match in matches.T.tolist()
            )


def _make_word_encoder(
    codes: dict[str, int],
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts as a flat array of word codes and per-text offsets.

    An ASCII segment holds at most a separator and one word, so Arrow can look these up in bulk.
    """
    vocabulary = pa.array(list(codes), pa.string())
    code_table = np.array([*codes.values(), FOREIGN], np.uint32)

    @lru_cache(REMEMBERED_SEGMENTS)
    def encode_segment(segment: str) -> bytes:
        return array(
            "I", [codes.get(word, FOREIGN) for word in get_normalized_words(segment)]
        ).tobytes()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments, segment_ids, offsets = dictionary_encode_segments(
            texts, lambda _, byte: _SEPARATES[byte]
        )
        words = pc.ascii_ltrim(segments, _SEPARATORS)
        has_word = pc.binary_length(words).to_numpy() > 0
        vocab_ids = (
            pc.index_in(pc.ascii_lower(words), vocabulary)
            .fill_null(len(codes))
            .to_numpy()
        )
        packed = from_raw_bytes(
            code_table[vocab_ids[has_word]],
            code_table.itemsize * lengths_to_offsets(has_word),
        )
        is_non_ascii = pc.invert(pc.string_is_ascii(words))
        non_ascii_codes = pa.array(
            list(map(encode_segment, words.filter(is_non_ascii).to_pylist())),
            pa.binary(),
        )
        data, byte_offsets = to_raw_bytes(
            pc.replace_with_mask(packed, is_non_ascii, non_ascii_codes).take(
                segment_ids
            )
        )
        return data.view(np.uint32), byte_offsets[offsets] // code_table.itemsize

    return encode


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str, rule: LeakRule
) -> DataFrame:
    """Return the packed rows with a `leaks` column. Each task holds one block's index at a time.

    The first block is searched inline. Each additional block rescans the texts and checkpoints
    only its matches, keyed by a digest of the text.
    """
    packed_df = pack(docs)
    text_col = as_text(col("row")[text])
    leak_cols = (
        map_in_slices(text_col, BenchmarkIndex(items, rule).kernel, LEAKS_TYPE)
        for items in _iter_benchmark_blocks(benchmark, rule.block_bytes)
    )
    empty_leaks = F.array().cast(LEAKS_TYPE)
    digest = unhex(sha2(text_col, 256)).alias("digest")
    first_pass_df = packed_df.withColumn("leaks", next(leak_cols, empty_leaks))
    extra_pass_dfs = [
        checkpointed(
            packed_df.select(digest, explode(leak_col).alias("leak")).distinct()
        )
        for leak_col in leak_cols
    ]
    if not extra_pass_dfs:
        return first_pass_df
    extra_leaks = collect_list("leak").alias("more")
    leaks_by_digest = checkpointed(
        reduce(DataFrame.union, extra_pass_dfs).groupBy("digest").agg(extra_leaks)
    )
    joined_df = lookup_join(
        first_pass_df.select("*", digest), leaks_by_digest, ["digest"], "left"
    )
    return joined_df.select(
        "row", concat("leaks", coalesce("more", empty_leaks)).alias("leaks")
    )


def _select_fields(struct: Column, *names: str) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    items = benchmark.select(
        col("item_id").cast("long"), as_text(col("text")).alias("text")
    ).distinct()
    n_blocks = -(
        -(items.agg(F.sum(octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).collect()
        yield sorted(map(tuple, block), key=repr)
