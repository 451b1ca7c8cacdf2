"""Gapped local alignment using seed-and-extend (Altschul et al., 1990).

A join on shared seed words narrows the subject sequences to a few candidate regions. Only those
are aligned, using Smith-Waterman vectorized over Arrow batches.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    upper,
    when,
)

from straintrace.execution import checkpointed, get_task_count
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import first_per_group
from straintrace.operators.sequence_search import (
    Patterns,
    strand_coordinates,
    seed_key,
    subject_seeds,
    window_step,
)

WORD_LENGTH = 11
MAX_EVALUE = 10.0

# Standard scores for highly similar DNA (match 1, mismatch -2, gap position -2.5), doubled to make
# them integers. The Karlin-Altschul constants apply to the undoubled scores.
MATCH, MISMATCH, GAP = 2, -4, -5
_LAMBDA, _K = 1.28, 0.46
# Gap positions per pattern base beyond which even a full match scores below zero. This bounds how
# far an alignment can drift from the diagonal of its seed word.
_MAX_DRIFT = MATCH / -GAP

_CELLS_PER_BATCH = 4_000_000
_ALIGNMENT_FIELDS = (
    "score",
    "pattern_first",
    "pattern_last",
    "stretch_first",
    "stretch_last",
    "align_length",
    "matches",
    "mismatches",
    "gap_opens",
)


def best_alignments(
    kmers: DataFrame,
    subjects: DataFrame,
    word_length: int = WORD_LENGTH,
    max_evalue: float = MAX_EVALUE,
) -> DataFrame:
    """Add the eleven best-alignment columns to cleaned `kmers`, with nulls where there is no hit.

    An alignment is found if it contains `word_length` consecutive matching bases. Hits are ranked
    by highest score, then lowest subject id, then lowest position, then forward strand first.
    """
    kmers = checkpointed(kmers.withColumn("query", upper("kmer")))
    regions = _find_candidate_regions(
        Patterns.of(kmers, (word_length, word_length)), subjects
    )
    alignment_ddl = ", ".join(f"{name} bigint" for name in _ALIGNMENT_FIELDS)
    aligned = regions.mapInArrow(
        _align_batches, f"{regions.schema.toDDL()}, {alignment_ddl}"
    )

    start, end = (
        col("origin") + col(name) for name in ("stretch_first", "stretch_last")
    )
    sort_key = struct(-col("score"), "subject_id", start, "strand", "origin")
    best = first_per_group(aligned.drop("pattern", "stretch"), ["query"], sort_key)

    database_length = subjects.agg(F.sum(F.length("bases"))).first()[0] or 0
    bit_score = (_LAMBDA * col("score") / MATCH - log(_K)) / log(2)
    evalue = F.length("query") * float(database_length) * F.pow(2.0, -bit_score)
    is_forward = col("strand") == "+"
    reverse_offset = F.length("query") + 1
    hits = best.filter(evalue <= max_evalue).select(
        "query",
        "subject_id",
        F.round(100 * col("matches") / col("align_length"), 3).alias("pct_identity"),
        "align_length",
        "mismatches",
        "gap_opens",
        when(is_forward, col("pattern_first"))
        .otherwise(reverse_offset - col("pattern_last"))
        .alias("query_start"),
        when(is_forward, col("pattern_last"))
        .otherwise(reverse_offset - col("pattern_first"))
        .alias("query_end"),
        *strand_coordinates(start, end, "hit_start", "hit_end"),
        evalue.alias("evalue"),
        bit_score.alias("bit_score"),
    )
    return lookup_join(kmers, checkpointed(hits), ["query"], "left").drop("query")


def _find_candidate_regions(patterns: Patterns, subjects: DataFrame) -> DataFrame:
    """Pair each pattern with the subject region (`stretch`) around each diagonal with a seed hit.

    `origin` is the region's 0-based offset in the subject.
    """
    n_words = F.length("pattern") - col("seed_length") + 1
    words = patterns.table.withColumn("word_at", explode(sequence(lit(1), n_words)))
    words = words.withColumn(
        "seed", seed_key(substring("pattern", col("word_at"), col("seed_length")))
    )
    margin = F.ceil(F.length("pattern") * _MAX_DRIFT).cast("int")
    max_margin = ceil(patterns.longest * _MAX_DRIFT)
    flank_length = patterns.longest + max_margin
    overlap = flank_length + max_margin
    context_start = greatest(col("at") - flank_length, lit(1))
    context = substring("window", context_start, 2 * flank_length)
    seed_positions = subject_seeds(subjects, patterns.seed_lengths, overlap).select(
        "seed", "subject_id", "offset", "at", context.alias("around")
    )

    # Assign each region to the window it starts in; the overlap covers the remainder.
    raw_start = col("at") - col("word_at") + 1 - margin
    in_window = ((raw_start >= 1) | (col("offset") == 0)) & (
        raw_start <= window_step(overlap)
    )
    start = greatest(raw_start, lit(1))
    length = raw_start + F.length("pattern") + 2 * margin - start
    return (
        lookup_join(seed_positions, words, ["seed"])
        .filter(in_window)
        .select(
            "query",
            "strand",
            "subject_id",
            (col("offset") + start - 1).alias("origin"),
            col("pattern").cast("binary"),
            substring("around", start - context_start + 1, length).alias("stretch"),
        )
        .repartition(
            get_task_count(subjects.sparkSession), "query", "subject_id", "origin"
        )
        .distinct()
        .sortWithinPartitions(desc(F.length("pattern")))
    )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align in chunks that fit in memory. Patterns arrive longest first, which limits padding."""
    for batch in batches:
        while len(batch):
            max_length = len(batch["pattern"][0].as_py())
            chunk_size = ceil(_CELLS_PER_BATCH / (max_length**2 * (1 + 2 * _MAX_DRIFT)))
            chunk = batch.slice(0, chunk_size)
            batch = batch.slice(min(chunk_size, len(batch)))
            stats = _align(
                _to_padded_array(chunk["pattern"], b"<"),
                _to_padded_array(chunk["stretch"], b">"),
            )
            for name in _ALIGNMENT_FIELDS:
                chunk = chunk.append_column(name, pa.array(stats[name], pa.int64()))
            yield chunk


def _to_padded_array(sequences: pa.Array, pad_byte: bytes) -> np.ndarray:
    values = sequences.to_pylist()
    width = max(map(len, values))
    joined = b"".join(value.ljust(width, pad_byte) for value in values)
    return np.frombuffer(joined, dtype=np.uint8).reshape(len(values), width)


def _align(patterns: np.ndarray, regions: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the best local alignment of each pattern to its region. Positions are 1-based."""
    pairs = np.arange(len(patterns))
    match_scores = np.where(
        patterns[:, :, None] == regions[:, None, :], np.int8(MATCH), MISMATCH
    )
    scores = np.zeros(np.add(match_scores.shape, (0, 1, 1)), dtype=np.int32)
    gap_scores = GAP * np.arange(regions.shape[1], dtype=np.int32)
    for row in range(patterns.shape[1]):
        row_scores = np.maximum(
            scores[:, row, :-1] + match_scores[:, row], scores[:, row, 1:] + GAP
        ).clip(0)
        # With a linear gap penalty, horizontal gaps reduce to a running maximum.
        scores[:, row + 1, 1:] = (
            np.maximum.accumulate(row_scores - gap_scores, axis=1) + gap_scores
        )

    i, j = np.divmod(scores.reshape(len(pairs), -1).argmax(axis=1), scores.shape[2])
    stats = {name: np.zeros(len(pairs), dtype=np.int64) for name in _ALIGNMENT_FIELDS}
    stats.update(score=scores[pairs, i, j], pattern_last=i, stretch_last=j)
    in_gap = np.zeros(len(pairs), dtype=bool)
    while (active := (cell_score := scores[pairs, i, j]) > 0).any():
        match_score = match_scores[pairs, i - 1, j - 1]
        diagonal = active & (cell_score == scores[pairs, i - 1, j - 1] + match_score)
        gapped = active & ~diagonal
        up = gapped & (cell_score == scores[pairs, i - 1, j] + GAP)
        stats["align_length"] += active
        stats["matches"] += diagonal & (match_score == MATCH)
        stats["mismatches"] += diagonal & (match_score == MISMATCH)
        stats["gap_opens"] += gapped & ~in_gap
        i = i - (diagonal | up)
        j = j - (active & ~up)
        in_gap = gapped
    return stats | {"pattern_first": i + 1, "stretch_first": j + 1}
