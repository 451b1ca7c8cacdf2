"""Pure-Python reference implementations of conversation repair: brute force and dynamic programming."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import pairwise, product

ROLES = ("user", "assistant")
INSERTS = [[], *([role] for role in ROLES), [*ROLES], [*reversed(ROLES)]]

Turn = tuple[str, str]
Repair = tuple[int, str, list[Turn]]


def find_turn_errors(turns: list[Turn]) -> list[str | None]:
    """Return the first validation error for each turn, or None if the turn is valid."""
    errors, seen = [], set()
    for turn in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        checks = {"blank": not non_whitespace, "duplicate": turn in seen}
        checks["truncated"] = non_whitespace and non_whitespace[-1] not in ".!?"
        errors.append(next((fault for fault in checks if checks[fault]), None))
        seen.add(turn)
    return errors


def ways_for(turn: Turn, fault: str | None) -> list[Repair]:
    """Return the allowed delete, keep and relabel edits for a turn."""
    penalty = 3 * (fault == "truncated")
    edits = [(4, "D", [])]
    if fault in (None, "truncated"):
        edits += [(penalty, "K", [turn])] + [
            (3 + penalty, "R", [(role, turn[1])]) for role in ROLES
        ]
    return edits


def choices(turns: list[Turn]) -> list[list[Repair]]:
    """Return each turn's candidate edits, with candidate insertions before, between and after them."""
    insertions = [
        (3 * len(roles), "I" * len(roles), [(role, "") for role in roles])
        for roles in INSERTS
    ]
    turn_edits = map(ways_for, turns, find_turn_errors(turns))
    return [
        insertions,
        *(choice for edits in turn_edits for choice in (edits, insertions)),
    ]


def format_role_initials(turns: list[Turn]) -> str:
    """Concatenate the first letter of each role, using "?" for an empty role."""
    return "".join(role[:1] or "?" for role, _ in turns)


def by_trying_all(turns: list[Turn]) -> Repair:
    """Find the minimum-cost repair by brute force. Two turns already give thousands of edit scripts."""
    repairs = (
        (sum(costs), "".join(opcodes), sum(results, []))
        for script in product(*choices(turns))
        for costs, opcodes, results in [zip(*script, strict=True)]
    )
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", format_role_initials(repair[2]))
    )


def by_walking(turns: list[Turn]) -> Repair:
    """Find the minimum-cost repair by dynamic programming, keeping the best suffix per starting role."""
    best = {"": (0, "", [])}
    for edits in reversed(choices(turns)):
        suffixes, best = best.values(), {}
        for edit, suffix in product(edits, suffixes):
            candidate = tuple(
                head + tail for head, tail in zip(edit, suffix, strict=True)
            )
            if re.fullmatch(
                "(s(?=u)|a)?(ua)*", initials := format_role_initials(candidate[2])
            ):
                best[initials[:1]] = min(candidate, best.get(initials[:1], candidate))
    return min(repair for first_role, repair in best.items() if first_role != "a")


def compute_expected_digests(
    rows: Iterable[tuple], conv_ids: Iterable = (), solve: Callable = by_walking
) -> Iterator[tuple]:
    """Yield the expected `repair_digests` output for rows of `conv_id, turn, role, text`."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        error_counts = map(
            find_turn_errors(turns).count, ("blank", "duplicate", "truncated")
        )
        illegal_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise(format_role_initials(turns))
        )
        cost, audit, repaired = solve(turns)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, gaps, *error_counts, illegal_transitions, cost, audit, digest
