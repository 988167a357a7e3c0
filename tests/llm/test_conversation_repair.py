"""Conversation repair against a search over all edits, on turns made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from renewcast.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest edits by searching all of them in the order of (cost, initials); a turn is (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        state = (at, "s" if roles == "s" else roles[-1:])
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, list(lines)
        if state in seen:
            continue
        seen.add(state)

        def go(price: int, edit: str, to: int, role: str = "", line: tuple = ()) -> None:
            after = roles + role
            if re.fullmatch(r"s?(ua)*u?", after):
                heapq.heappush(heap, (cost + price, edits + edit, to, after, lines + line))

        for r in "ua":
            go(5, "I", at, r, (NAMES[r] + ":",))
        if at < len(turns):
            role, text, fault = turns[at]
            go(2, "D", at + 1)
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                if role[:1] in ("s", "u", "a"):
                    go(extra, "K", at + 1, role[:1], (f"{role}:{text}",))
                for r in "ua":
                    go(1 + extra, "R", at + 1, r, (f"{NAMES[r]}:{text}",))
    raise AssertionError


def faulty(rows: list[tuple[str | None, str | None]]) -> list[tuple[str, str, str]]:
    seen, out = set(), []
    for role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def made_up(seed: int) -> list[tuple[str | None, str | None]]:
    draw = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "cut", "", None, " \n", "So? \t", "é. ", "A", "B."]
    return [(draw.choices(roles, [6, 6, 2, 1, 1, 1])[0], draw.choice(texts) if draw.random() < .4 else f"Text {n}.") for n in range(draw.randrange(0, 14))]


def test_repairs_equal_a_plain_search(spark):
    cases = {seed: made_up(seed) for seed in range(150)}
    rows = [(c, n if n else None, role, text, "clash") for c, turns in cases.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    audits = cr.audit_conversations(table).cache()
    got = {r.conv_id: r for r in audits.collect()}
    lines: dict[int, list[tuple[int, str]]] = {}
    for r in cr.repair_conversations(table, audits).collect():
        lines.setdefault(r.conv_id, []).append((r.position, f"{r.role}:{r.text}"))
    assert set(got) == {c for c, turns in cases.items() if turns}
    for c, r in got.items():
        turns = faulty(cases[c])
        cost, edits, repaired = plain_repair(turns)
        assert (r.cost, r.audit) == (cost, edits), turns
        assert [line for _, line in sorted(lines.get(c, []))] == repaired
        initials = [role[:1] for role, _, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == k for _, _, f in turns) for k in ("blank", "duplicate", "truncated")]


def test_gaps_ties_and_empty_tables(spark):
    rows = [(1, 5, "user", "a."), (1, 9, "assistant", "b."), (1, 5, "user", "a."), (2, None, "user", "a."), (3, 1, "user", "b."), (3, 1, "assistant", "a.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.audit) for r in cr.audit_conversations(table).collect()}
    # Turns of the same number go by role, so the assistant comes first in conversation 3.
    assert got == {1: (3, "KDK"), 2: (0, "D"), 3: (0, "RR")}
    assert cr.audit_conversations(table.limit(0)).collect() == []
    assert cr.digest_conversations(cr.repair_conversations(table.limit(0), cr.audit_conversations(table.limit(0)))).collect() == []


def test_a_very_long_conversation_is_searched_in_blocks():
    sound = bytes([cr.USER * 4, cr.ASSISTANT * 4] * 100_000)
    assert cr.cheapest_edits(sound) == (0, "K" * 200_000)
    assert cr.cheapest_edits(bytes([cr.SYSTEM * 4]) + sound + bytes([cr.USER * 4 + cr.BLANK])) == (2, "K" * 200_001 + "D")
