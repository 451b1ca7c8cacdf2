"""Split conversations into chunks so that no task has to aggregate an unbounded group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    sort_array,
)

from straintrace.execution import checkpointed
from straintrace.operators.joins import lookup_join
from straintrace.operators.ranking import with_running_sums

TURNS_PER_CHUNK = 256
BYTES_PER_CHUNK = 4 << 20


def chunk_conversations(
    turns_df: DataFrame, n_bytes: Column, turns_per_chunk: int, bytes_per_chunk: int
) -> tuple[DataFrame, DataFrame | None]:
    """Aggregate `conversation, turn` rows into chunks of `conversation, piece, n_pieces, turns`.

    Returns the single-chunk conversations and the chunks of the oversized ones (None if there are
    none); only oversized conversations need ranking. Turns are sorted and chunks are numbered from
    0. A chunk has at most `turns_per_chunk` turns and, excluding its first turn, at most
    `bytes_per_chunk` bytes.
    """
    capacity = turns_per_chunk * bytes_per_chunk
    size_weight = n_bytes.cast("long") * turns_per_chunk
    turn_weight = least(greatest(size_weight, lit(bytes_per_chunk)), lit(capacity))
    oversized_df = checkpointed(
        turns_df.groupBy("conversation")
        .agg(count("*").alias("n_turns"), F.sum(turn_weight).alias("load"))
        .filter(col("load") > capacity)
    )
    max_turns = oversized_df.agg(F.max("n_turns")).first()[0]
    if max_turns is None:
        return _aggregate_turns(turns_df, lit(0), lit(1)), None

    def get_chunk_index(weight_col: str) -> Column:
        return expr(f"({weight_col} - 1) div {capacity}")

    single_chunk_df = lookup_join(turns_df, oversized_df, ["conversation"], "left_anti")
    multi_chunk_df = lookup_join(turns_df, oversized_df, ["conversation"])
    cumulative_df = with_running_sums(
        multi_chunk_df, ["conversation"], ["turn"], {"place": turn_weight}, max_turns
    )
    return (
        _aggregate_turns(single_chunk_df, lit(0), lit(1)),
        _aggregate_turns(
            cumulative_df, get_chunk_index("place"), get_chunk_index("load") + 1
        ),
    )


def _aggregate_turns(
    turns_df: DataFrame, chunk_index: Column, n_chunks: Column
) -> DataFrame:
    return turns_df.groupBy(
        "conversation",
        chunk_index.cast("long").alias("piece"),
        n_chunks.cast("long").alias("n_pieces"),
    ).agg(sort_array(collect_list("turn")).alias("turns"))
