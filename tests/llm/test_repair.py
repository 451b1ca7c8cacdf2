"""Tests for conversation repair, checked against brute-force search. All conversations are synthetic."""

import random
from itertools import product

import pytest

from straintrace.errors import InputError
from straintrace.llm.queries import repair_digests
from straintrace.llm.repair import repair_conversations
from straintrace.llm.repair_graph import EditCosts
from tests.llm.plain_repair import by_trying_all, compute_expected_digests
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_malformed_conversation(rng, conv_id, n_turns):
    """Yield turns with mostly alternating roles and random errors of every type."""
    for i in range(n_turns):
        expected_role = ("user", "assistant")[i % 2]
        role = rng.choice(
            [expected_role] * 5 + ["user", "assistant", "system", "tool", None]
        )
        text = rng.choice(
            [f"Line {i}. "] * 4 + [f"cut {i}", "Again!", "again", " \n", None]
        )
        yield conv_id, rng.choice([3 * i] * 8 + [3 * i - 3, None]), role, text


def test_repair_matches_hand_computed_example(table):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi!\n"),
        (5, "assistant", " "),
        (6, "user", "And then."),
    ]
    [row] = repair_conversations(
        table([(9, *turn) for turn in turns], TURN_SCHEMA)
    ).collect()
    # The edit script KKDRDKI has the same cost, but ties are broken by ASCII order.
    assert row[:-1] == (9, 0, 1, 2, 1, 1, 0, 2, 14, "KKDIKDR")
    assert row.turns == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", ""),
        ("user", "Hi!\n"),
        ("assistant", "And then."),
    ]


def test_repair_matches_brute_force_for_up_to_two_turns(table):
    turn_variants = list(
        product(("system", "user", "assistant", "tool"), ("Yes.", "cut", ""))
    )
    conversations = [*product(turn_variants), *product(turn_variants, repeat=2)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    turns = table(rows, TURN_SCHEMA)
    expected = list(compute_expected_digests(rows, solve=by_trying_all))
    assert_same_rows(repair_digests(turns, turns), expected)
    assert list(compute_expected_digests(rows)) == expected


@pytest.mark.parametrize("options", [{}, {"turns_per_piece": 4, "bytes_per_piece": 30}])
def test_repair_is_independent_of_piece_size(table, options, any_size):
    rng = random.Random(13)
    sizes = [rng.randint(1, 12) for _ in range(150)] + [40, 90 if options else 600]
    rows = [
        row
        for conv_id, n in enumerate(sizes)
        for row in make_malformed_conversation(rng, conv_id, n)
    ]
    rows += [(None, 0, "user", "Same.")] * 20 + list(
        make_malformed_conversation(rng, None, 15)
    )
    rng.shuffle(rows)
    turns = table(rows, TURN_SCHEMA)
    assert_same_rows(
        repair_digests(turns, turns, **options), compute_expected_digests(rows)
    )


def test_splits_conversations_by_turns_per_piece(table):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(26)]
    pieces = sorted(
        repair_conversations(table(rows, TURN_SCHEMA), turns_per_piece=10).collect()
    )
    assert [(row.n_pieces, row.audit) for row in pieces] == [
        (3, "K" * n) for n in (10, 10, 6)
    ]
    assert [turn for row in pieces for turn in row.turns] == [row[2:] for row in rows]


def test_edit_costs_determine_delete_or_insert(table):
    single_turn = table([(1, 0, "user", "Anyone?")], TURN_SCHEMA)
    assert repair_conversations(single_turn).first().audit == "KI"
    assert repair_conversations(single_turn, EditCosts(insert=5)).first().audit == "D"
    with pytest.raises(InputError):
        repair_conversations(single_turn, EditCosts(insert=-1))


def test_handles_edge_case_rows_column_collisions_and_empty_input(table):
    rows = [
        (1, i, "user", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "é" * 2_000_000 + "."])
    ]
    rows += [
        (2, None, None, None),
        (2, None, "", "No role."),
        (3, 0, "user", "Wide space.\u00a0"),
    ]
    turns = with_clashing_columns(table(rows, TURN_SCHEMA))
    expected_ids = table([(4,), (4,)], "conv_id long")
    assert_same_rows(
        repair_digests(turns, expected_ids), compute_expected_digests(rows, [4])
    )
    assert_same_rows(
        repair_digests(turns.limit(0), expected_ids), compute_expected_digests([], [4])
    )
    assert not repair_conversations(turns.limit(0)).collect()
    max_gap_turns = table(
        [(1, -(1 << 63), "user", "A."), (1, (1 << 63) - 1, "user", "B.")], TURN_SCHEMA
    )
    assert repair_conversations(max_gap_turns).first().gaps == (1 << 63) - 1
