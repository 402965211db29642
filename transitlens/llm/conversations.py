"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system message followed by pairs of a user's
and an assistant's message.  Messages are kept, given the other role, deleted or
inserted at fixed costs, and blank or repeated ones have to go.  Going backwards
over a conversation gives the cost of finishing it from each state; these costs
are kept only at about the square root of its length many checkpoints, and the
blocks between them are computed again on the way forward, which picks the edits.

Messages are sorted by conversation and streamed, so a task holds one byte per
message of the conversation at hand and never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What a message is: sound, cut off before its end, or not to be kept.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SPACES = " \t\n\v\f\r"

#: States are the message written last: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a message with this initial leads; other initials fit nowhere.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after the only user's or assistant's message that fits next.
FITTING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of ending in each state.
END = (0, 2 * INSERT, INSERT, 0)
SOUND_PAIRS = {"su", "ua", "au"}


@lru_cache(None)
def _before(initial: str, fault: int, after: tuple) -> tuple[tuple, int]:
    """Costs of finishing from each state before a message, given those after it;
    as differences from the least, which comes second."""
    costs = []
    for state in range(4):
        best = DELETE + after[state]
        if fault < BLANK:
            kept = FOLLOWS.get((state, initial))
            best = min(best, (CUT_OFF if fault else 0) + min(RELABEL + after[FITTING[state]], after[kept] if kept else inf))
        costs.append(best)
    for _ in range(2):  # at most a user's and an assistant's message are inserted at once
        costs = [min(cost, INSERT + costs[FITTING[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(None)
def _edits(initial: str, fault: int, after: tuple, state: int) -> tuple[str, int]:
    """The first of the cheapest edits in ASCII order for one message, with what is
    inserted before it, and the state they lead to."""
    costs, least = _before(initial, fault, after)
    letters, extra = "", CUT_OFF if fault else 0
    while True:
        cost = costs[state] + least
        if cost == DELETE + after[state]:
            return letters + "D", state
        if cost == INSERT + costs[FITTING[state]] + least:
            letters, state = letters + "I", FITTING[state]
            continue
        kept = FOLLOWS.get((state, initial))
        if kept and cost == extra + after[kept]:
            return letters + "K", kept
        return letters + "R", FITTING[state]


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and letters (Keep, Relabel, Delete, Insert) of the cheapest repair of a
    conversation, the first in ASCII order among equal ones."""
    n = len(initials)
    block = isqrt(n) + 1
    costs, total, checkpoints = END, 0, {n: END}
    for i in range(n - 1, -1, -1):
        costs, least = _before(initials[i], faults[i], costs)
        total += least
        if i % block == 0:
            checkpoints[i] = costs
    total += costs[START]
    state, letters = START, []
    for start in range(0, n, block):
        stop = min(n, start + block)
        after = [checkpoints[stop]]
        for i in range(stop - 1, start, -1):
            after.append(_before(initials[i], faults[i], after[-1])[0])
        for i in range(start, stop):
            edits, state = _edits(initials[i], faults[i], after.pop(), state)
            letters.append(edits)
    return total, "".join(letters) + "I" * (END[state] // INSERT)


def _messages(messages: DataFrame) -> DataFrame:
    """The columns used; a null role or text counts as one space."""
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


PLAN = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from messages in its order."""
    now, turns, initials, faults = (), [], [], bytearray()  # turns: least, greatest, how many

    def finished() -> dict:
        joined = "".join(initials)
        cost, audit = cheapest_edits(joined, bytes(faults))
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return {"conv_id": now[0], "gaps": min(gaps, 2**63 - 1), "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                "illegal": sum(joined[i : i + 2] not in SOUND_PAIRS for i in range(len(joined) - 1)), "cost": cost, "audit": audit}

    for batch in batches:
        done = []
        for conversation, turn, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if now != (conversation,):
                if now:
                    done.append(finished())
                now, turns, initials, faults = (conversation,), [], [], bytearray()
            if turn is not None and (not turns or turn != turns[1]):
                turns = [turns[0], turn, turns[2] + 1] if turns else [turn, turn, 1]
            initials.append(initial)
            faults.append(fault)
        schema = pa.schema(_fields(batch.schema.field("conv_id").type))
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def _fields(id_type: pa.DataType) -> list[tuple]:
    return [("conv_id", id_type), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]


def plan_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, blank, repeated and cut-off
    messages, neighbours whose roles do not follow each other, and the cost and
    letters of the cheapest repair.

    Messages count by turn (nulls first), then role and text.  Each has one fault:
    blank before repeated (role and text as in an earlier one) before cut off (no
    final mark).  Null ids make one conversation.  Other columns are left out."""
    rows = _messages(messages).repartition("conv_id")
    number = F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn"))
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(trimmed == "", BLANK).when(number > 1, DUPLICATE)
             .when(~F.right(trimmed, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise(" ")
    ordered = (rows.select("conv_id", "turn", "role", "text", fault.alias("fault"), initial.alias("initial"))
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", "initial", "fault"))
    return ordered.mapInArrow(_plan, PLAN.format(id=messages.schema["conv_id"].dataType.simpleString()))


def _with_plans(messages: DataFrame) -> DataFrame:
    """Messages in order, each conversation led by the row with its plan."""
    plans, rows = plan_repairs(messages), _messages(messages)
    both = plans.unionByName(rows, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Each edit as (plan, letter, role, text), batch by batch; a conversation ends
    with one without a letter."""
    plan, letters, state = None, iter(()), START

    def ending() -> Iterator[tuple]:
        last = state
        for letter in letters:
            last = FITTING[last]
            yield plan, letter, ROLES[last], ""
        if plan:
            yield plan, None, None, None

    for batch in batches:
        edits = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                edits.extend(ending())
                plan, letters, state = row, iter(row["audit"]), START
                continue
            for letter in letters:
                role, text = row["role"], row["text"]
                if letter == "K":
                    state = FOLLOWS[state, role[0]]
                elif letter in "IR":
                    state = FITTING[state]
                    role, text = ROLES[state], text if letter == "R" else ""
                edits.append((plan, letter, role, text))
                if letter != "I":
                    break
        yield edits
    yield list(ending())


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The messages of all conversations after their cheapest repair: conv_id,
    place (from 0), edit (K kept, R given the other role, I inserted), role, text."""

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for edits in _replay(batches):
            rows = []
            for plan, letter, role, text in edits:
                if letter is None:
                    place = 0
                elif letter != "D":
                    rows.append((plan["conv_id"], place, letter, role, text))
                    place += 1
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    names = ["conv_id", "place", "edit", "role", "text"]
    id_type = messages.schema["conv_id"].dataType
    schema = pa.schema(list(zip(names, (to_arrow_type(id_type), pa.int64(), pa.string(), pa.string(), pa.string()))))
    return _with_plans(messages).mapInArrow(repaired, f"conv_id {id_type.simpleString()}, place long, edit string, role string, text string")


def repair_report(messages: DataFrame) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, a digest of each repaired
    conversation as lines of ``role:text``."""
    plan_type = PLAN.format(id=messages.schema["conv_id"].dataType.simpleString())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, gap = hashlib.sha256(), b""
        for edits in _replay(batches):
            rows = []
            for plan, letter, role, text in edits:
                if letter is None:
                    rows.append({**{c: plan[c] for c in schema.names[:-1]}, "repaired_sha256": digest.hexdigest()})
                    digest, gap = hashlib.sha256(), b""
                elif letter != "D":
                    digest.update(gap + f"{role}:{text}".encode())
                    gap = b"\n"
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([*_fields(to_arrow_type(messages.schema["conv_id"].dataType)), ("repaired_sha256", pa.string())])
    return _with_plans(messages).mapInArrow(report, f"{plan_type}, repaired_sha256 string")
