"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

Word unigrams and bigrams are hashed into buckets. Each bucket gets the log ratio of its relative
frequencies in the target and the corpus, and a document's weight is its mean log ratio. Gumbel
top-k sampling then selects documents without replacement, in proportion to `exp(weight)`.
Logarithms are stored as integer thousandths, so sums are exact and reproducible on any cluster.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    xxhash64,
)

from straintrace.errors import InputError
from straintrace.execution import checkpointed, map_concurrently
from straintrace.llm.batches import lengths_to_offsets, slice_by_size
from straintrace.llm.columns import (
    MAX_SLICE_ELEMENTS,
    as_text,
    map_in_slices,
    quoted_col,
    pack,
    unpack,
)
from straintrace.llm.selection import as_literal, select_key_by_rank
from straintrace.llm.words import Words
from straintrace.operators.ranking import with_row_number

N_BUCKETS = 10_000
UNITS_PER_NAT = 1000


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 7,
) -> DataFrame:
    """Return the sampled documents, with the columns from `add_importance_weights` and `draw`."""
    weighted_docs = add_importance_weights(
        docs, compute_bucket_log_ratios(docs, target, text), text
    )
    return draw(weighted_docs, percent, min_words, key, seed).filter(
        col("rank").isNotNull()
    )


def bucket_counts(
    docs: DataFrame, text: str = "text", n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Count n-gram features per hash bucket, pre-aggregating in each task before the shuffle."""
    bucket_totals = (
        docs.select(as_text(quoted_col(text)).alias("text"))
        .mapInArrow(partial(_count_buckets, n_buckets), "bucket bigint, n bigint")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, text: str = "text", n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Compute each bucket's log ratio with add-one smoothing, so either input may be empty."""
    count_features = partial(bucket_counts, text=text, n_buckets=n_buckets)
    corpus_counts, target_counts = (
        n + 1
        for n in map_concurrently(docs.sparkSession, count_features, [docs, target])
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add or replace `n_words`, `n_features` and `weight` (the mean log ratio, rounded down).

    All three are 0 if the text is null or has no words. Preserves all rows and does not shuffle.
    """
    names = ("n_words", "n_features", "weight")
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in names)}>"

    def compute_weights(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        unigrams, bigrams, is_valid_bigram = _hash_ngrams(words, len(log_ratios))
        totals = np.diff(
            lengths_to_offsets(
                log_ratios[unigrams] + log_ratios[bigrams] * is_valid_bigram
            )[words.offsets]
        )
        n_features = np.maximum(2 * words.counts - 1, 0)
        weights = totals // np.maximum(n_features, 1)
        return pa.StructArray.from_arrays([words.counts, n_features, weights], names)

    weighted_docs = pack(
        docs,
        measures=map_in_slices(
            as_text(quoted_col(text)), lambda: compute_weights, return_type
        ),
    )
    return unpack(weighted_docs, {name: col("measures")[name] for name in names})


def draw(
    weighted_docs: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    key: str = "doc_id",
    seed: int = 7,
) -> DataFrame:
    """Add or replace `score` (weight plus Gumbel noise) and `rank` (null for unsampled rows).

    Samples `percent` of the rows with at least `min_words` words, rounded down, and ranks them from
    1 by descending score, then ascending key. Null keys sort first and get the same noise as an
    empty key. Duplicate rows count separately, so the cutoff may fall between two copies.

    Rows are checkpointed once to the shared directory; drop the text first if only ids are needed.
    """
    if not 0 <= percent <= 100:
        raise InputError("the percentage to draw must be from 0 to 100")
    score = coalesce(col("weight"), lit(0)) + _gumbel_noise(quoted_col(key), seed)
    sort_key = struct(
        (-score).alias("shortfall"),
        quoted_col(key).alias("id"),
        xxhash64(struct("*").cast("string")).alias("content"),
        monotonically_increasing_id().alias("copy"),
    )
    is_eligible = coalesce(col("n_words"), lit(0)) >= min_words
    scored = checkpointed(pack(weighted_docs, order=sort_key, is_eligible=is_eligible))
    eligible_keys = scored.filter("is_eligible").select("order.*")
    sample_size = percent * eligible_keys.count() // 100
    is_sampled = lit(False)
    if sample_size:
        cutoff = as_literal(
            select_key_by_rank(eligible_keys, sample_size).key, eligible_keys.schema
        )
        is_sampled = col("is_eligible") & (col("order") <= cutoff)
    sampled = with_row_number(
        scored.filter(is_sampled), ["is_eligible"], ["order"], "rank", sample_size
    )
    ranked = sampled.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)
    return unpack(ranked, {"score": -col("order.shortfall"), "rank": col("rank")})


def _gumbel_noise(key: Column, seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), as_text(key)), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return floor(-UNITS_PER_NAT * ln(-ln(uniform)))


def _count_buckets(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), MAX_SLICE_ELEMENTS
        ):
            unigrams, bigrams, is_valid_bigram = _hash_ngrams(
                Words.of(batch["text"][row_slice]), n_buckets
            )
            counts += np.bincount(
                np.concatenate([unigrams, bigrams[is_valid_bigram]]),
                minlength=n_buckets,
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _hash_ngrams(
    words: Words, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's unigram bucket, the bucket of the bigram it ends, and a validity mask.

    A bigram is valid if both words are in the same text. CRC-32 is linear, so bigram checksums are
    derived from the word checksums without materializing the bigrams.
    """
    vocab = words.distinct.to_numpy(zero_copy_only=False)
    word_crcs = np.fromiter(map(zlib.crc32, vocab), np.uint32, len(vocab))
    prefix_crcs = _shift_checksums(
        _build_crc_shift_table(1), 0, word_crcs
    ) ^ zlib.crc32(b" ")
    lengths, table_indices = np.unique(
        pc.binary_length(words.distinct), return_inverse=True
    )
    tables = np.array(
        [_build_crc_shift_table(length) for length in lengths.tolist()], np.uint32
    )
    unigram_crcs = word_crcs[words.numbers]
    bigram_crcs = (
        _shift_checksums(
            tables, table_indices[words.numbers], prefix_crcs[np.roll(words.numbers, 1)]
        )
        ^ unigram_crcs
    )
    is_valid_bigram = np.ones(len(unigram_crcs) + 1, bool)
    is_valid_bigram[words.offsets] = False
    return unigram_crcs % n_buckets, bigram_crcs % n_buckets, is_valid_bigram[:-1]


def _shift_checksums(
    tables: np.ndarray, table_index: np.ndarray | int, checksums: np.ndarray
) -> np.ndarray:
    """Shift prefix CRCs so that XOR with a suffix's CRC gives the CRC of the concatenation."""
    shifted = np.zeros_like(checksums)
    entries = tables.ravel()
    for byte in range(4):
        shifted ^= entries[
            (4 * table_index + byte) * 256 + (checksums >> 8 * byte & 255)
        ]
    return shifted


def _build_crc_shift_table(n_bytes: int) -> np.ndarray:
    """Build a lookup table, indexed by byte position and value, that shifts a CRC by `n_bytes`."""
    zeros = bytes(n_bytes)
    shifted_bits = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.bitwise_xor.reduce(
        shifted_bits.reshape(4, 1, 8) * has_bit, axis=2
    ).astype(np.uint32)
