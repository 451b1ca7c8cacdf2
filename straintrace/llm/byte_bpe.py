"""Byte-level BPE encoding and decoding of documents."""

from functools import partial
from itertools import chain, islice
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from straintrace.llm.batches import (
    get_distinct_segments,
    expand_segments,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
)
from straintrace.llm.columns import (
    Kernel,
    as_text,
    map_in_slices,
    quoted_col,
    pack,
    unpack,
)
from straintrace.llm.rank_merging import BPEMerger

# Pre-tokenization pattern expected by the published 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, then numbers, added after Unicode 16. tiktoken treats them as unassigned.
_RECENT_UNICODE_CHARS = regex.compile(
    "[՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢"
    "꟱꭬-꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ff4-\U00016ff6]"
)
_NONCHARACTER = "￿"

SEGMENT_CACHE_SIZE = 1 << 18
UNKNOWN_TOKEN = "\ufffd".encode()


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `token_ids` by encoding each match of `pattern` in order, without special tokens.

    Null and empty texts produce an empty array. Pairs of equal rank merge left to right, and
    runtime is nearly linear in pre-token length. Rows are encoded independently with no shuffle,
    so duplicate rows and nulls in other columns are preserved. An existing `token_ids` column is
    replaced. The pattern must have no capturing groups; its character classes follow Unicode 16.
    """
    encoder_factory = partial(_make_encoder, BPEMerger(ranks), pattern)
    return docs.withColumn(
        "token_ids",
        map_in_slices(as_text(quoted_col(text)), encoder_factory, "array<int>"),
    )


def decode(
    encoded_df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary `decoded` column, replacing it if it exists.

    A null or empty array decodes to empty bytes. A null or unknown ID decodes to U+FFFD in UTF-8.
    """
    id_lists = coalesce(quoted_col(ids), array())
    return encoded_df.withColumn(
        "decoded", map_in_slices(id_lists, partial(_make_decoder, ranks), "binary")
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python process per task instead of two."""
    merger = BPEMerger(ranks)

    def make_kernel() -> Kernel:
        encode_texts = _make_encoder(merger, pattern)
        decode_lists = _make_decoder(ranks)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_lists(ids)], ["token_ids", "decoded"]
            )

        return round_trip

    round_trip_col = map_in_slices(
        as_text(quoted_col(text)), make_kernel, "token_ids array<int>, decoded binary"
    )
    result_cols = {name: col("both")[name] for name in ("token_ids", "decoded")}
    return unpack(pack(docs, both=round_trip_col), result_cols)


def _make_encoder(merger: BPEMerger, pattern: str) -> Kernel:
    pretokenize = partial(_pretokenize, regex.compile(pattern))
    is_boundary = _build_boundary_table(pattern)
    cache: dict[str, bytes] = {}

    def encode_texts(texts: pa.Array) -> pa.Array:
        segments, segment_ids, offsets = get_distinct_segments(
            texts, lambda a, b: is_boundary[a, b]
        )
        if len(cache) > SEGMENT_CACHE_SIZE:
            cache.clear()
        uncached = [segment for segment in segments if segment not in cache]
        pretokens = list(map(pretokenize, uncached))
        encoded = iter(
            merger.encode(list(map(str.encode, chain.from_iterable(pretokens))))
        )
        for segment, segment_pretokens in zip(uncached, pretokens, strict=True):
            cache[segment] = b"".join(islice(encoded, len(segment_pretokens)))
        packed_ids = list(map(cache.get, segments))
        ids, offsets = expand_segments(packed_ids, segment_ids, offsets, np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    return encode_texts


def _pretokenize(pattern: "regex.Pattern", text: str) -> list[str]:
    if text.isascii() or not _RECENT_UNICODE_CHARS.search(text):
        return pattern.findall(text)
    matches = pattern.finditer(_RECENT_UNICODE_CHARS.sub(_NONCHARACTER, text))
    return [text[match.start() : match.end()] for match in matches]


def _build_boundary_table(pattern: str) -> np.ndarray:
    """Build a lookup table of adjacent byte pairs between which a `pattern` match always ends.

    With the default pattern, these boundaries occur where whitespace starts and where punctuation
    follows a letter. No boundaries are assumed for other patterns.
    """
    is_boundary = np.zeros((256, 256), bool)
    if pattern == SPLIT_PATTERN:
        spaces = regex.findall(r"\s", "".join(map(chr, range(0xD800))))
        is_boundary[:, list(b" \t\n\r")] = True
        is_boundary[[space.encode()[-1] for space in spaces]] = False
        is_boundary[
            np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
        ] = True
    return is_boundary


def _make_decoder(ranks: dict[bytes, int]) -> Kernel:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(id_, UNKNOWN_TOKEN) for id_ in range(unknown_id + 1)]
    )

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = to_raw_bytes(
            tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return from_raw_bytes(
            data, offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())]
        )

    return decode_lists
