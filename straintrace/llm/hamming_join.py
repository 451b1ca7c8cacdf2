"""Hamming distance self-join of 64-bit fingerprints: collect statistics, probe, verify."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from straintrace.execution import checkpointed, get_task_count
from straintrace.llm import pigeonhole
from straintrace.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size
from straintrace.llm.pigeonhole import BITS, FieldHistogram, SearchPlan, bits_to_mask
from straintrace.operators.joins import lookup_join

TILE_SIDE = 2048
PAIRS_AT_ONCE = 1 << 20


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges (`high > low`) that connect distinct, near-duplicate `fingerprint` values.

    Every pair within `distance` bits is found, but each task emits only a spanning forest of its
    pairs. This preserves the connected components and keeps the edge count linear in the size of
    a near-duplicate cluster.
    """
    plan = plan_search(fingerprints, distance)
    entries = fingerprints.select("fingerprint").mapInArrow(
        partial(_build_index_entries, plan),
        "partition int, key long, fingerprint long, asks boolean",
    )
    edges = _build_tiles(entries).mapInArrow(
        partial(_verify_candidate_pairs, distance), "high long, low long"
    )
    # A retried task may emit a different forest, so checkpoint before a shuffle can mix attempts.
    return checkpointed(edges)


def plan_search(fingerprints: DataFrame, distance: int) -> SearchPlan:
    """Build a search plan from fingerprint statistics whose size does not grow with the corpus."""
    count_rows = (
        fingerprints.select("fingerprint")
        .mapInArrow(_count_bit_pairs, "counts array<long>")
        .select(posexplode("counts"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    counts = np.zeros(BITS * BITS + 1)
    for position, count in count_rows:
        counts[position] = count
    n_fingerprints = max(int(counts[-1]), 1)
    partitions = pigeonhole.group_bits(
        counts[:-1].reshape(BITS, BITS),
        n_fingerprints,
        pigeonhole.partition_widths(n_fingerprints, distance),
    )

    fields = [
        field
        for partition in partitions
        for field in pigeonhole.split_into_fields(partition)
    ]
    field_values = array(
        *(col("fingerprint").bitwiseAND(bits_to_mask(field)) for field in fields)
    )
    value_counts = (
        fingerprints.select(posexplode(field_values))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    field_id, value, count = (column.to_numpy() for column in value_counts.columns)
    histograms = {
        field: FieldHistogram.of(
            field, value[field_id == i], count[field_id == i], distance
        )
        for i, field in enumerate(fields)
    }
    return SearchPlan(distance, n_fingerprints, partitions, histograms)


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row holding the flattened bit co-occurrence matrix followed by the row count."""
    cooccurrence, n_rows = np.zeros((BITS, BITS)), 0
    for batch in batches:
        bits = pigeonhole.to_bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
        cooccurrence += bits.T @ bits
        n_rows += len(bits)
    yield pa.record_batch(
        {"counts": [np.append(cooccurrence, n_rows).astype(np.int64)]}
    )


def _build_index_entries(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint, yield an index entry per bit partition and an entry per probe key."""

    def make_batch(
        partition_id: int, keys: np.ndarray, values: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(keys), partition_id, np.int32),
            keys,
            values,
            np.full(len(keys), is_probe),
        ]
        return pa.record_batch(columns, ["partition", "key", "fingerprint", "asks"])

    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for partition_id, partition in enumerate(plan.partitions):
            yield make_batch(
                partition_id,
                fingerprints & bits_to_mask(partition),
                fingerprints,
                is_probe=False,
            )
        for probe in plan.probes(fingerprints):
            yield make_batch(*probe, is_probe=True)


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Group entries by join key into lists of probe (`asking`) and indexed (`filed`) fingerprints.

    Skewed keys are salted into a grid of tiles: each fingerprint is hashed to one row or column of
    the grid and replicated along it.
    """
    join_keys = ["partition", "key"]
    is_probe = col("asks")
    fingerprint = col("fingerprint")
    skewed_keys = (
        entries.groupBy(*join_keys)
        .agg(
            ceil(count_if(is_probe) / TILE_SIDE).alias("rows"),
            ceil(count_if(~is_probe) / TILE_SIDE).alias("columns"),
        )
        .filter(greatest("rows", "columns") > 1)
    )

    def explode_salts(size_col: str, is_hashed: Column) -> Column:
        n_salts = greatest(col(size_col), lit(1))
        hashed_salt = array(pmod(xxhash64(fingerprint), n_salts))
        return explode(
            when(is_hashed, hashed_salt).otherwise(sequence(lit(0), n_salts - 1))
        )

    tile_keys = [*join_keys, "row", "column"]
    return (
        lookup_join(entries, checkpointed(skewed_keys), join_keys, "left")
        .withColumn("row", explode_salts("rows", is_probe))
        .withColumn("column", explode_salts("columns", ~is_probe))
        .repartition(get_task_count(entries.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(is_probe, fingerprint)).alias("asking"),
            collect_list(when(~is_probe, fingerprint)).alias("filed"),
        )
        .filter(array_min("filed") < array_max("asking"))
        .select("asking", "filed")
    )


def _verify_candidate_pairs(
    distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests of the candidate pairs that are within `distance` bits.

    Each pair is found from both sides, so it is kept only when the probe is the higher fingerprint.
    """
    for batch in tiles:
        probes, indexed = (
            batch[side].flatten().to_numpy() for side in ("asking", "filed")
        )
        sizes = pc.list_value_length(batch["filed"]).to_numpy()
        tile_ids = pc.list_parent_indices(batch["asking"]).to_numpy()
        starts = lengths_to_offsets(sizes)[tile_ids]
        counts = sizes[tile_ids]
        for chunk in slice_by_size(counts, PAIRS_AT_ONCE):
            high = np.repeat(probes[chunk], counts[chunk])
            low = indexed[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (high > low) & (
                np.bitwise_count((high ^ low).view(np.uint64)) <= distance
            )
            yield pa.record_batch(
                _spanning_forest(high[is_match], low[is_match]), ["high", "low"]
            )


def _spanning_forest(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([high, low]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes[root] != nodes
    return [nodes[is_child], nodes[root[is_child]]]
