"""Near-duplicate detection and document deduplication using SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from straintrace.errors import InputError
from straintrace.execution import checkpointed
from straintrace.llm.columns import as_text, map_in_slices, quoted_col, pack, unpack
from straintrace.llm.hamming_join import find_hamming_edges
from straintrace.llm.pigeonhole import BITS, to_bit_matrix
from straintrace.operators.components import collapse_to_stars
from straintrace.operators.joins import lookup_join

HASH_SEED = 42
SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Tied bits are 0. A text shorter
    than a shingle counts as one shingle, and a text without words has fingerprint 0.
    """
    return map_in_slices(
        as_text(text), lambda: partial(_compute_fingerprints, shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the key, `fingerprint`, `component_id` and `component_size` of each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    identified by its minimum key. Null and empty texts have fingerprint 0 and are linked like any
    other. Duplicate rows are preserved and counted. A row with a null key belongs to a component
    but never supplies its ID, so `component_id` is null if no member has a key. Other columns are
    ignored.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise InputError(
            f"shingles need a word or more, and the distance must be below {BITS}"
        )
    doc_fingerprints = checkpointed(
        docs.select(
            quoted_col(key).alias("key"),
            fingerprint(quoted_col(text), shingle_words).alias("fingerprint"),
        )
    )
    fingerprint_groups = checkpointed(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("lowest"), count("*").alias("size")
        )
    )
    component_roots = collapse_to_stars(
        find_hamming_edges(fingerprint_groups, max_distance)
    ).toDF("fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, component_roots, ["fingerprint"], "left")
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    duplicate_groups = (
        with_root(fingerprint_groups)
        .groupBy("root")
        .agg(F.min("lowest").alias("lowest"), F.sum("size").alias("size"))
        .filter(col("size") > 1)
    )
    return lookup_join(
        with_root(doc_fingerprints), checkpointed(duplicate_groups), ["root"], "left"
    ).select(
        col("key").alias(key),
        "fingerprint",
        coalesce("lowest", "key").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unmodified row per component of `find_near_duplicate_groups`.

    The row with the minimum key is kept, nulls last. Ties are broken by a hash of the text, then
    arbitrarily.
    """
    identity = struct(
        quoted_col(key).isNull().alias("keyless"),
        quoted_col(key).alias("key"),
        xxhash64(quoted_col(text)).alias("digest"),
    )
    rows = pack(docs, identity=identity, text=quoted_col(text))
    components = find_near_duplicate_groups(
        rows, "identity", "text", shingle_words, max_distance
    )
    duplicate_identities = checkpointed(
        components.filter(col("component_size") > 1)
        .groupBy("identity", (col("identity") == col("component_id")).alias("wins"))
        .count()
        .filter(~col("wins") | (col("count") > 1))
    )
    rows = rows.drop("text")
    deduplicated = lookup_join(
        rows, duplicate_identities.select("identity"), ["identity"], "left_anti"
    )
    tied_identities = duplicate_identities.filter("wins").select("identity")
    if tied_identities.count():
        tied_rows = lookup_join(rows, tied_identities, ["identity"], "left_semi")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("identity").agg(first("row").alias("row"))
        )
    return unpack(deduplicated, {})


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
            bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
            n_shingles += len(batch)
        majority_bits[row] = 2 * bit_counts > n_shingles
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
