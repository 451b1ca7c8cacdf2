"""Minimum-cost conversation repair, modelled as a shortest path through a layered graph.

A node represents the last role to speak, and each conversation row adds one layer of edges. An edge
weight is a single big integer: the cost is in the high digits, and the edit codes, right-padded
with zeros, are in a lower bit field reserved for the layer. Earlier layers use more significant
fields, and edit codes are prefix-free except in the closing layer. Weights therefore sum without
carry and compare by cost first and audit string second, so taking the minimum also breaks ties.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

OPENING, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

# The role that transitions into each node, and each node's valid successor.
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT_STATE = {OPENING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

_ROLE_INITIALS = ("s", "u", "a")
# Encode the edit codes (Delete, Insert, Keep, Rerole) as octal digits, preserving ASCII order.
_TO_DIGITS = str.maketrans("DIKR", "1234")
_TO_LETTERS = str.maketrans("1234", "DIKR", "0")
# A third consecutive insertion would only return to the node reached by the first.
_MAX_INSERTS = 2
_FIELD_DIGITS = _MAX_INSERTS + 1
_FIELD_BITS = 3 * _FIELD_DIGITS


class EditCosts(NamedTuple):
    """Cost of each edit, plus a penalty for retaining a truncated row. Keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edge(NamedTuple):
    """A directed edge. `field` is the tie-breaker among edges with the same source."""

    source: int
    target: int
    cost: int
    field: int


Layer = Sequence[Edge]


class LayerTable:
    """Layers precomputed from the edit costs for each role and fault, plus the `closing` layer."""

    def __init__(self, costs: EditCosts):
        kinds = product((*_ROLE_INITIALS, ""), (None, BLANK, DUPLICATE, TRUNCATED))
        self._by_kind = {kind: _build_row_layer(*kind, costs) for kind in kinds}
        self.closing = _build_closing_layer(costs)

    def of_row(self, role: str, fault: str | None) -> Layer:
        """Look up a row's layer by its role initial and fault."""
        return self._by_kind[role[:1] if role.startswith(_ROLE_INITIALS) else "", fault]


def letters(edge: Edge) -> str:
    """Decode the edit codes of an edge from a `LayerTable` layer."""
    return f"{edge.field:o}".translate(_TO_LETTERS)


def find_shortest_path(layers: Sequence[Layer], source: int, target: int) -> list[Edge]:
    """Return the shortest path, decoding one edge per layer from the minimum path weight."""
    weight = _shortest_distances(layers, source)[target]
    path = []
    for n_remaining, layer in zip(reversed(range(len(layers))), layers, strict=True):
        field = weight >> n_remaining * _FIELD_BITS & (1 << _FIELD_BITS) - 1
        path.append(
            next(
                edge for edge in layer if edge.field == field and edge.source == source
            )
        )
        source = path[-1].target
    return path


def condense_layers(layers: Sequence[Layer]) -> list[Edge]:
    """Collapse `layers` into a single layer with one edge per shortest path through them.

    Only paths from the same source are ever compared, so replacing each path's audit digits with
    their rank within that source preserves the ordering.
    """
    edges = []
    for source in NEXT_STATE:
        weights = _shortest_distances(layers, source).items()
        paths = [
            (*divmod(weight, 1 << len(layers) * _FIELD_BITS), target)
            for target, weight in weights
        ]
        ranked = enumerate(sorted(paths, key=lambda path: path[1]))
        edges += [
            Edge(source, target, cost, rank) for rank, (cost, _, target) in ranked
        ]
    return edges


def _shortest_distances(layers: Sequence[Layer], start: int) -> dict[int, int]:
    """Return the shortest-path weight from `start` to each node reachable after the last layer."""
    cost_shift = field_shift = len(layers) * _FIELD_BITS
    distances = {start: 0}
    for layer in layers:
        field_shift -= _FIELD_BITS
        prev_distances, distances = distances, {}
        for source, target, cost, field in layer:
            if source in prev_distances:
                weight = (
                    prev_distances[source]
                    + (cost << cost_shift)
                    + (field << field_shift)
                )
                distances[target] = min(weight, distances.get(target, weight))
    return distances


def _build_row_layer(
    role_initial: str, fault: str | None, costs: EditCosts
) -> tuple[Edge, ...]:
    """Build a row's edges: optional insertions followed by a delete, keep or role change."""
    edges = []
    penalty = costs.truncated * (fault == TRUNCATED)
    for source, node, inserts in _enumerate_insertions():
        edits = [("D", node, costs.delete)]
        if fault not in (BLANK, DUPLICATE):
            role_matches = role_initial == ROLES[NEXT_STATE[node]][0]
            edits.append(
                (
                    "K" if role_matches else "R",
                    NEXT_STATE[node],
                    penalty + costs.rerole * (not role_matches),
                )
            )
            if (node, role_initial) == (OPENING, "s"):
                edits.append(("K", SYSTEM, penalty))
        edges += [
            Edge(
                source,
                target,
                len(inserts) * costs.insert + cost,
                _encode_audit_field(inserts + edit_code),
            )
            for edit_code, target, cost in edits
        ]
    return tuple(edges)


def _build_closing_layer(costs: EditCosts) -> tuple[Edge, ...]:
    """Build the edges to `CLOSED`; a conversation must be empty or end with an assistant turn."""
    return tuple(
        Edge(source, CLOSED, len(inserts) * costs.insert, _encode_audit_field(inserts))
        for source, node, inserts in _enumerate_insertions()
        if node in (OPENING, ASSISTANT)
    )


def _enumerate_insertions() -> list[tuple[int, int, str]]:
    """Return (source node, resulting node, edit codes) for every allowed insertion sequence."""
    insertions = []
    for source in NEXT_STATE:
        node = source
        for count in range(_MAX_INSERTS + 1):
            insertions.append((source, node, "I" * count))
            node = NEXT_STATE[node]
    return insertions


def _encode_audit_field(audit: str) -> int:
    return int(audit.translate(_TO_DIGITS).ljust(_FIELD_DIGITS, "0"), 8)
