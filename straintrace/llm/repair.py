"""Repair conversations so that user and assistant turns alternate after an optional system turn."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lit,
    octet_length,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from straintrace.errors import InputError
from straintrace.execution import checkpointed
from straintrace.functions.arrays import slice_batches
from straintrace.llm import repair_graph as graph
from straintrace.llm.columns import as_text
from straintrace.llm.pieces import BYTES_PER_CHUNK, TURNS_PER_CHUNK, chunk_conversations
from straintrace.llm.repair_graph import (
    BLANK,
    DUPLICATE,
    TRUNCATED,
    Edge,
    EditCosts,
    LayerTable,
)

COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

_ASCII_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = (("s", "u"), ("u", "a"), ("a", "u"))
_MAX_COUNT = (1 << 63) - 1
_ROWS_PER_BATCH = 256
_CHUNK_KEYS = ["conversation", "piece"]
_LAYER_SCHEMA = (
    "layer array<struct<source: int, target: int, cost: bigint, field: int>>"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_piece: int = TURNS_PER_CHUNK,
    bytes_per_piece: int = BYTES_PER_CHUNK,
) -> DataFrame:
    """Detect faults in `conv_id, turn, role, text` rows and apply the minimum-cost repair.

    Each row gets the first fault that applies: `blank` if it is only ASCII whitespace, `duplicate`
    if its role and text appeared earlier, or `truncated` if it does not end in `.`, `!` or `?`.
    Blank and duplicate rows are always deleted (D). Other rows may also be kept (K) or assigned a
    new role (R), and empty turns may be inserted (I), so that the role initials match `(s?(ua)+)?`.
    Cost ties are broken by the ASCII order of `audit`, the string of edit codes. A repair may
    delete every turn.

    Returns one row per conversation, or one per chunk if it exceeds `turns_per_piece` or
    `bytes_per_piece`; chunking does not affect the repair. The columns are `conv_id, piece,
    n_pieces`, the `COUNT_COLUMNS`, `audit` and the repaired `turns` (`role, text`). `gaps` counts
    missing turn numbers and `illegal` counts invalid role transitions between adjacent rows.

    Rows are ordered by `turn` (nulls first), then role, then text. A null role or text is treated
    as empty, rows with a null `conv_id` form one conversation, and other columns are ignored.
    """
    if min(costs) < 0 or turns_per_piece < 2:
        raise InputError(
            "costs cannot be negative, and a piece needs room for two turns"
        )
    message_cols = (as_text(col(name)).alias(name) for name in ("role", "text"))
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        struct(col("turn").cast("long").alias("turn"), *message_cols).alias("turn"),
    )
    single_chunk, multi_chunk = chunk_conversations(
        rows, octet_length("turn.text"), turns_per_piece, bytes_per_piece
    )
    chunks = _with_default_endpoints(single_chunk)
    layer_table = LayerTable(costs)
    if multi_chunk is not None:
        multi_chunk = _with_context(
            checkpointed(multi_chunk), layer_table, turns_per_piece
        )
        chunks = chunks.unionByName(multi_chunk, allowMissingColumns=True)
    columns = [f"{name} bigint" for name in ("piece", "n_pieces", *COUNT_COLUMNS)]
    columns += ["audit string", "turns array<struct<role: string, text: string>>"]
    repaired = _map_chunks(
        chunks, partial(_repair_chunk, layer_table), ", ".join(columns)
    )
    return repaired.select("conversation.conv_id", *repaired.columns[1:])


def _with_default_endpoints(chunks: DataFrame) -> DataFrame:
    return chunks.withColumns(
        {"source": lit(graph.OPENING), "target": lit(graph.CLOSED)}
    )


def _with_context(chunks: DataFrame, kinds: LayerTable, fan_in: int) -> DataFrame:
    """Add cross-chunk context, computed without shuffling text, to long conversations' chunks.

    Adds `before` (the previous chunk's last row), `firsts` (indices of rows that do not duplicate
    an earlier row), and `source` and `target` (the shortest path's entry and exit nodes).
    """

    def fingerprint_turn(row: Column) -> Column:
        last_char = right(rtrim(row["text"], lit(_ASCII_WHITESPACE)), lit(1))
        digest = sha2(concat(sha2(row["role"], 256), row["text"]), 256)
        return row.withField(
            "text",
            when(last_char == "", last_char).otherwise(concat(digest, last_char)),
        )

    # A digest plus the last character is enough to detect the same faults as the full text.
    fingerprints = checkpointed(
        chunks.withColumn("turns", transform("turns", fingerprint_turn))
    )
    first_occurrences = checkpointed(
        fingerprints.select(*_CHUNK_KEYS, posexplode("turns").alias("at", "row"))
        .groupBy("conversation", "row.text")
        .agg(F.min(struct("piece", "at")).alias("first"))
        .groupBy("conversation", "first.piece")
        .agg(collect_list("first.at").alias("firsts"))
    )
    previous_turns = fingerprints.select(
        "conversation",
        (col("piece") + 1).alias("piece"),
        element_at("turns", -1).alias("before"),
    )

    def condense_chunk(piece: dict) -> Iterator[dict]:
        layer = graph.condense_layers(_layers(piece, _detect_faults(piece), kinds))
        yield {"piece": piece["piece"], "layer": layer}

    layers = _map_chunks(
        fingerprints.join(first_occurrences, _CHUNK_KEYS, "left"),
        condense_chunk,
        f"piece bigint, {_LAYER_SCHEMA}",
    )
    context = (
        _find_chunk_endpoints(layers, fan_in)
        .join(first_occurrences, _CHUNK_KEYS, "left")
        .join(previous_turns, _CHUNK_KEYS, "left")
    )
    return chunks.join(context, _CHUNK_KEYS)


def _find_chunk_endpoints(layers: DataFrame, fan_in: int) -> DataFrame:
    """Return `conversation, piece, source, target` for the shortest path through the chunk layers.

    Uses a tree reduction: groups of `fan_in` layers are condensed recursively until each
    conversation has one group. Each group's endpoints then determine those of its layers, top-down.
    """
    groups = checkpointed(
        layers.groupBy("conversation", expr(f"piece div {fan_in}").alias("run"))
        .agg(
            sort_array(collect_list(struct("piece", "layer")))["layer"].alias("layers")
        )
        .withColumnRenamed("run", "piece")
    )

    def parse_layers(group: dict) -> list[list[Edge]]:
        return [[Edge(**edge) for edge in layer] for layer in group["layers"]]

    def condense_group(group: dict) -> Iterator[dict]:
        yield {
            "piece": group["piece"],
            "layer": graph.condense_layers(parse_layers(group)),
        }

    def resolve_endpoints(group: dict) -> Iterator[dict]:
        path = graph.find_shortest_path(
            parse_layers(group), group["source"], group["target"]
        )
        for chunk_index, edge in enumerate(path, start=group["piece"] * fan_in):
            yield {"piece": chunk_index, "source": edge.source, "target": edge.target}

    if groups.where(col("piece") > 0).isEmpty():
        groups = _with_default_endpoints(groups)
    else:
        parent_layers = _map_chunks(
            groups, condense_group, f"piece bigint, {_LAYER_SCHEMA}"
        )
        groups = groups.join(_find_chunk_endpoints(parent_layers, fan_in), _CHUNK_KEYS)
    return _map_chunks(
        groups, resolve_endpoints, "piece bigint, source int, target int"
    )


def _map_chunks(
    chunks: DataFrame, map_fn: Callable[[dict], Iterator[dict]], output_ddl: str
) -> DataFrame:
    """Flat-map `map_fn` over the chunks, returning `conversation` and the `output_ddl` columns."""
    schema = StructType(
        [chunks.schema["conversation"], *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ROWS_PER_BATCH):
            results = [
                {"conversation": chunk["conversation"], **result}
                for chunk in batch.to_pylist()
                for result in map_fn(chunk)
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return chunks.mapInArrow(map_partition, schema)


def _repair_chunk(kinds: LayerTable, piece: dict) -> Iterator[dict]:
    rows = piece["turns"]
    faults = _detect_faults(piece)
    path = graph.find_shortest_path(
        _layers(piece, faults, kinds), piece["source"], piece["target"]
    )
    rows_with_previous = [piece["before"], *rows] if piece["piece"] else rows
    turn_numbers = {row["turn"] for row in rows_with_previous} - {None} or {0}
    role_transitions = pairwise(row["role"][:1] for row in rows_with_previous)
    yield {
        "piece": piece["piece"],
        "n_pieces": piece["n_pieces"],
        "gaps": min(
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), _MAX_COUNT
        ),
        **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(
            pair not in _VALID_ROLE_TRANSITIONS for pair in role_transitions
        ),
        "cost": sum(edge.cost for edge in path),
        "audit": "".join(map(graph.letters, path)),
        "turns": list(_apply_edits(iter(rows), path)),
    }


def _detect_faults(piece: dict) -> list[str | None]:
    rows = piece["turns"]
    if piece["n_pieces"] > 1:
        first_occurrences = set(piece["firsts"] or ())
    else:
        reversed_rows = reversed(list(enumerate(rows)))
        first_occurrences = set(
            {(row["role"], row["text"]): index for index, row in reversed_rows}.values()
        )

    def classify_fault(index: int, text: str) -> str | None:
        if not text:
            return BLANK
        if index not in first_occurrences:
            return DUPLICATE
        return None if text.endswith(_SENTENCE_ENDS) else TRUNCATED

    return [
        classify_fault(index, row["text"].rstrip(_ASCII_WHITESPACE))
        for index, row in enumerate(rows)
    ]


def _layers(
    piece: dict, faults: list[str | None], kinds: LayerTable
) -> list[graph.Layer]:
    rows = zip(piece["turns"], faults, strict=True)
    layers = [kinds.of_row(row["role"], fault) for row, fault in rows]
    is_last = piece["piece"] == piece["n_pieces"] - 1
    return [*layers, kinds.closing] if is_last else layers


def _apply_edits(rows: Iterator[dict], path: list[Edge]) -> Iterator[tuple[str, str]]:
    for edge in path:
        node = edge.source
        for edit_code in graph.letters(edge):
            if edit_code == "I":
                node = graph.NEXT_STATE[node]
                yield graph.ROLES[node], ""
                continue
            row = next(rows)
            if edit_code != "D":
                yield (
                    row["role"] if edit_code == "K" else graph.ROLES[edge.target]
                ), row["text"]
