"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn,
none of them blank, repeated or cut off. The cheapest edits that make it so are found by
dynamic programming from the last turn back to the first. Only about ``sqrt(turns)`` of the cost
vectors are stored; walking forward, those of one block at a time are computed again to tell
which edits keep the cost least. Of equally cheap ways the one whose initials come first in ASCII
order is taken.

A conversation may hold a large share of all turns. For the search its turns are reduced to a byte each,
no more than the edits that it returns. The texts are then streamed past the finished edits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Edits by their initials, in ASCII order, with their costs.
COST = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF = 5  # for leaving a truncated turn in
# Initials of the roles and faults of a turn, as numbers that fit in a byte together.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# A conversation stands at its start (state OTHER) or after a turn of that role; it may end at its start or after an answer.
STATES = (OTHER, SYSTEM, USER, ASSISTANT)
NEVER = 1 << 40
AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, edit string, role string, text string"

Costs = tuple[int, ...]


def speaker(state: int) -> int:
    """Who must speak next, but for a system turn at the start."""
    return ASSISTANT if state == USER else USER


def choices(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, state after it) for each way to deal with a turn, in the order of the edits' initials."""
    role, fault = divmod(turn, 4)
    yield "D", COST["D"], state
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if role == speaker(state) or (role == SYSTEM and state == OTHER):
            yield "K", COST["K"] + extra, role
        yield "R", COST["R"] + extra, speaker(state)


def _with_inserts(costs: list[int]) -> Costs:
    """The costs when turns may be inserted first; after three, the conversation stands where it did."""
    for _ in range(3):
        costs = [min(c, COST["I"] + costs[speaker(state)]) for state, c in zip(STATES, costs)]
    return tuple(costs)


AT_END = _with_inserts([0, NEVER, NEVER, 0])


@lru_cache(maxsize=1 << 16)
def _before(turn: int, after: Costs) -> Costs:
    return _with_inserts([min(cost + after[to] for _, cost, to in choices(turn, state)) for state in STATES])


def costs_before(turn: int, after: Costs) -> Costs:
    """The least cost from each state with ``turn`` still to come, given the costs ``after`` it."""
    least = min(after)  # costs rise along a conversation, but their differences are few
    return tuple(least + c for c in _before(turn, tuple(c - least for c in after)))


def cheapest_edits(turns: bytes | bytearray) -> tuple[int, str]:
    """The least cost, and the initials of the edits in order; a turn is four times its role plus its fault."""
    step = math.isqrt(len(turns)) + 1
    checkpoints, costs = {}, AT_END
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % step == 0:
            checkpoints[at + 1] = costs
        costs = costs_before(turns[at], costs)
    total, state, edits = costs[OTHER], OTHER, []

    for start in range(0, len(turns), step):
        end = min(start + step, len(turns))
        block = [checkpoints.get(end, AT_END)]
        for at in range(end - 1, start - 1, -1):
            block.append(costs_before(turns[at], block[-1]))
        for at in range(start, end):
            after, here, done = block[end - at - 1], block[end - at], False
            while not done:
                ways = [(edit, to) for edit, cost, to in choices(turns[at], state) if cost + after[to] == here[state]]
                done = bool(ways) and (ways[0][0] == "D" or COST["I"] + here[speaker(state)] != here[state])
                edit, state = ways[0] if done else ("I", speaker(state))
                edits.append(edit)
    while AT_END[state]:
        state = speaker(state)
        edits.append("I")
    return total, "".join(edits)


def _turn_rows(conversations: DataFrame) -> DataFrame:
    """The turns with their order within a number, nulls as one space."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    return rows.withColumns({"start": F.substring("text", 1, 64), "content": F.unhex(F.sha2(F.concat("role", F.lit(":"), "text"), 256))})


ORDER = ("conv_id", "turn", "role", "start", "content")  # ascending, so rows without a turn number come first


def _auditor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches each conversation once its last turn has passed."""
    current, turns, numbers, last, first = None, bytearray(), 0, None, None

    def audit() -> tuple:
        codes = np.frombuffer(turns, np.uint8)
        faults, roles = np.bincount(codes & 3, minlength=4).tolist(), codes >> 2
        pairs = roles[:-1] * 4 + roles[1:]
        legal = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]).sum()
        gaps = last - first + 1 - numbers if numbers else 0
        return (current[0], gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], int(len(pairs) - legal), *cheapest_edits(bytes(turns)))

    def out(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in AUDIT.split(", ")])

    for batch in batches:
        done = []
        for conv_id, number, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code"))):
            if current != (conv_id,):
                if current:
                    done.append(audit())
                current, turns, numbers, last, first = (conv_id,), bytearray(), 0, None, None
            turns.append(code)
            if number is not None and number != last:
                numbers, last, first = numbers + 1, number, number if first is None else first
        if done:
            yield out(done)
    if current:
        yield out([audit()])


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair, one row per ``conv_id``.

    Takes conv_id, turn, role and text; other columns are ignored. Turns go by their number, those without one
    first; turns with the same number by role, then text. A null role or text counts as one space.
    Returns ``gaps`` (missing numbers), ``blank``, ``duplicate`` (role and text came before) and ``truncated`` turns
    (last visible character not ``.``, ``!`` or ``?``), each turn counted by its first fault, ``illegal``
    changes of speaker, the ``cost`` of the repair and its edits, ``audit``: D delete, I insert, K keep, R re-assign.
    """
    first = F.col("role").substr(1, 1)
    role = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(OTHER)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    rows = _turn_rows(conversations).select(*ORDER, (role * 4).alias("speaker"), fault.alias("fault"))
    # Only these short rows are sorted and shuffled, not the texts.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy("turn")) > 1
    rows = rows.withColumn("again", again)
    code = F.col("speaker") + F.when(F.col("again") & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    return (rows.select(*ORDER, code.alias("code")).repartition("conv_id").sortWithinPartitions(*ORDER)
            .select("conv_id", "turn", "code").mapInArrow(_auditor, AUDIT))


def _editor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies edits to the turns that follow them."""
    edits, at, state, position = "", 0, OTHER, 0
    conv_id = None
    for batch in batches:
        out: list[tuple] = []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal position
            out.append((conv_id, position, edit, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at:at + 1] == "I":
                state = speaker(state)
                add("I", NAMES[state], "")
                at += 1

        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                conv_id, edits, at, state, position = key, audit, 0, OTHER, 0
            else:
                edit = edits[at]
                at += 1
                if edit == "K":
                    state = SYSTEM if state == OTHER and role.startswith("s") else speaker(state)
                    add(edit, role, text)
                elif edit == "R":
                    state = speaker(state)
                    add(edit, NAMES[state], text)
            insert()
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = list(zip(*out)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in TURNS.split(", ")])


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left or put in by the edits of :func:`audit_conversations`, in order within each partition.

    Returns conv_id, position (from 0), edit, role and text. Conversations that lose every turn have no rows.
    """
    rows = _turn_rows(conversations).select(*ORDER, "text", F.lit(None).cast("string").alias("audit"), F.lit(1).alias("part"))
    nothing = {"turn": "long", "start": "string", "content": "binary", "role": "string", "text": "string"}
    heads = audits.select("conv_id", "audit", F.lit(0).alias("part"), *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    return (rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER[1:])
            .select("conv_id", "audit", "role", "text").mapInArrow(_editor, TURNS))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as ``role:text`` lines: conv_id, sha256.

    ``turns`` comes straight from :func:`repair_conversations`. One text at a time is held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if current:
                        done.append((current[0], total.hexdigest()))
                    current, total = (conv_id,), hashlib.sha256()
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "sha256": d} for c, d in done], schema)
        if current:
            yield pa.RecordBatch.from_pylist([{"conv_id": current[0], "sha256": total.hexdigest()}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    return turns.mapInArrow(digest, "conv_id long, sha256 string")
