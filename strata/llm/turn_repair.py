"""Repairs the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Edits keep a turn, change its role to user or
assistant, delete it, or insert an empty turn.

The cheapest edits follow from the costs that remain from each of four states
(nothing yet, after a system, user or assistant turn).  Less their minimum, only
a few different cost vectors exist, so the way from one to the next is tabulated
for every block of turns (the Four-Russians method) and a conversation is
worked off in blocks, last one first, by lookups.  The blocks are then expanded
one by one into edits; where several are equally cheap, the costs that remain
show which of them still are, and the first letter in order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_REROLE_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 2, 3, 2, 1

# States, and the role that each one awaits next.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AWAITED = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
# What remains to be paid in each state when no turn is left.
_END = (0, 2 * _INSERT_COST, _INSERT_COST, 0)

# A turn's symbol is 2 * its role (0: another one) + 1 if it is truncated, or one of these.
_WORTHLESS, _NO_TURN = 8, 9
_SYMBOLS, _BLOCK = 10, 4
_WHITE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]


def _choices(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of every way to deal with a turn, in the letters' order."""
    if symbol == _NO_TURN:
        yield "", 0, state
        return
    yield DELETE, _DELETE_COST, state
    if symbol != _WORTHLESS:
        role, truncated = divmod(symbol, 2)
        if role == _AWAITED[state] or (role == _SYSTEM and state == _START):
            yield KEEP, truncated * _TRUNCATED_COST, role
        yield REROLE, _REROLE_COST + truncated * _TRUNCATED_COST, _AWAITED[state]


def _before(costs: Costs, symbol: int) -> Costs:
    """The costs that remain in front of a turn, given those behind it."""
    found = [min(cost + costs[after] for _, cost, after in _choices(state, symbol)) for state in range(4)]
    for _ in range(2):  # after two insertions a state awaits the same role again
        found = [min(found[state], _INSERT_COST + found[_AWAITED[state]]) for state in range(4)]
    return tuple(found)


@lru_cache(maxsize=1)
def _tables() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All normalised cost vectors; per vector and block of turns, the vector in front of it and what it adds."""
    vectors, step, added = [_END], [], []
    for costs in vectors:  # grows as new vectors are met
        fronts = [_before(costs, symbol) for symbol in range(_SYMBOLS)]
        added.append([min(front) for front in fronts])
        normal = [tuple(c - min(front) for c in front) for front in fronts]
        vectors += [v for v in dict.fromkeys(normal) if v not in vectors]
        step.append([vectors.index(v) for v in normal])
    step, added = np.array(step), np.array(added)
    front, total = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(_BLOCK):  # one more turn in front of each block
        total = (total[:, :, None] + added[front]).transpose(0, 2, 1).reshape(len(vectors), -1)
        front = step[front].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, front, total


@lru_cache(maxsize=1 << 16)
def _expand(vector: int, block: int, state: int) -> tuple[str, int]:
    """The first of the cheapest edits of a block, and the state they lead to, given the costs behind it."""
    symbols = [block // _SYMBOLS ** i % _SYMBOLS for i in range(_BLOCK)]  # last one first
    remaining = [_tables()[0][vector]]
    for symbol in symbols:
        remaining.append(_before(remaining[-1], symbol))
    edits = ""
    while symbols:
        now, later = remaining[-1], remaining[-2]
        options = [(edit, after, True) for edit, cost, after in _choices(state, symbols[-1])
                   if cost + later[after] == now[state]]
        if _INSERT_COST + now[_AWAITED[state]] == now[state]:
            options.append((INSERT, _AWAITED[state], False))
        edit, state, done = min(options)
        edits += edit
        if done:
            symbols.pop()
            remaining.pop()
    return edits, state


def least_edits(symbols: bytes) -> tuple[int, str]:
    """(cost, edits) that repair a conversation: of the cheapest, those whose letters come first in ASCII order."""
    _, front, total = _tables()
    padded = np.full(-(-len(symbols) // _BLOCK) * _BLOCK, _NO_TURN)
    padded[:len(symbols)] = np.frombuffer(symbols, np.uint8)
    blocks = padded.reshape(-1, _BLOCK) @ _SYMBOLS ** np.arange(_BLOCK)[::-1]
    behind, vector, cost = np.empty(len(blocks), np.int16), 0, 0
    for i in range(len(blocks) - 1, -1, -1):
        behind[i] = vector
        cost += int(total[vector, blocks[i]])
        vector = front[vector, blocks[i]]
    cost += _tables()[0][vector][_START]
    pieces, state = [], _START
    for vector, block in zip(behind, blocks):
        edits, state = _expand(int(vector), int(block), state)
        pieces.append(edits)
    return cost, "".join(pieces) + INSERT * (_END[state] // _INSERT_COST)


def _judge(turns: Iterable[tuple]) -> dict:
    """Faults and edits of one conversation from its judged turns, one byte of memory for each."""
    symbols, fresh, last_role = bytearray(), False, None
    low, high, distinct = None, None, 0
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    for turn, role, symbol in turns:
        if symbol is None:  # announces the first turn with its role and text
            fresh = True
            continue
        if symbol == _WORTHLESS:
            found["blank"] += 1
        elif not fresh:
            found["duplicate"] += 1
            symbol = _WORTHLESS
        else:
            found["truncated"] += symbol % 2
        symbols.append(symbol)
        fresh = False
        if last_role is not None and last_role[:1] + role[:1] not in ("su", "ua", "au"):
            found["illegal"] += 1
        last_role = role
        if turn is not None and turn != high:
            low, high, distinct = turn if low is None else low, turn, distinct + 1
    if distinct:
        found["gaps"] = high - low + 1 - distinct
    found["cost"], found["audit"] = least_edits(bytes(symbols))
    return found


def _edited(turns: Iterable[tuple], edits: str) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired turns."""
    letters, awaited = iter(edits), _USER
    turns = iter(turns)
    for edit in letters:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = _ROLE_NAMES[awaited]
        yield role, text
        awaited = _ASSISTANT if role[:1] == "u" else _USER


_PRESENT, _JUDGED, _TEXTS = range(3)
_FINDINGS = pa.struct([*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                       ("audit", pa.string())])


def _repair(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conversation, own in groupby(rows, itemgetter(0)):
        found, texts = _judge([]), ()
        for part, turns in groupby(own, itemgetter(1)):
            if part == _JUDGED:
                found = _judge(map(itemgetter(2, 3, 4), turns))
            elif part == _TEXTS:
                texts = map(itemgetter(3, 5), turns)
                break
        yield conversation, 0, None, None, found
        for position, (role, text) in enumerate(_edited(texts, found["audit"]), 1):
            yield conversation, position, role, text, None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([("conversation", first.schema.field(0).type), ("position", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("findings", _FINDINGS)])
    for some in batched(_repair(_rows(chain([first], batches))), 200):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repair_conversations(turns: DataFrame, among: DataFrame | None = None, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns of every conversation, behind a row with what was found.

    Rows are (conversation, position, role, text, findings).  Row 0 has only
    the findings: ``gaps`` in the turn numbers; ``blank``, ``duplicate`` (role
    and text seen earlier) and ``truncated`` turns (no ``.``, ``!`` or ``?`` at
    the end), each turn counted by its first fault; ``illegal`` pairs of
    neighbouring roles; ``cost`` and ``audit``, the letters of the edits.  The
    repaired turns follow.  ``among`` names conversations (in ``conversation``)
    to report even if no turn is left of them.

    Turns are ordered by number, NULL first, then by role and text hash.  NULL
    roles and texts are empty; rows with a NULL conversation form one
    conversation; an empty table gives no rows.

    Duplicates are found by aggregation.  A conversation's turns then pass one
    task in order, twice: first without their texts, then with them.  The task
    keeps a byte per turn, as the audit does.
    """
    named = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).withColumns({
            "hash": F.sha2("text", 256), "end": F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))})
    initial = F.left("role", F.lit(1))
    code = F.when(initial == "s", 2 * _SYSTEM).when(initial == "u", 2 * _USER).when(initial == "a", 2 * _ASSISTANT).otherwise(0)
    symbol = F.when(F.col("end") == "", _WORTHLESS).otherwise(code + F.when(F.col("end").isin(".", "!", "?"), 0).otherwise(1))
    none = F.lit(None)
    judged = named.select("conversation", F.lit(_JUDGED).alias("part"), "turn", "role", symbol.alias("symbol"),
                          none.cast("string").alias("text"), "hash")
    first = (judged.where(F.col("symbol") != _WORTHLESS).groupBy("conversation", "part", "role", "hash")
             .agg(F.min(F.struct("turn")).alias("first"))
             .select("conversation", "part", "first.turn", "role", none.cast("int").alias("symbol"),
                     none.cast("string").alias("text"), "hash"))
    texts = named.select("conversation", F.lit(_TEXTS).alias("part"), "turn", "role", none.cast("int").alias("symbol"),
                         "text", "hash")
    stream = judged.union(first).union(texts)
    if among is not None:
        stream = stream.union(among.select(
            F.col(conversation), F.lit(_PRESENT), *[none.cast(t) for t in ("bigint", "string", "int", "string", "string")]))
    kind = turns.schema[conversation].dataType.simpleString()
    return (stream.repartition("conversation")
            .sortWithinPartitions("conversation", "part", "turn", "role", "hash", "symbol").drop("hash")
            .mapInArrow(_repair_batches, f"""conversation {kind}, position bigint, role string, text string,
                findings struct<gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
                                cost bigint, audit string>"""))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field(0), first.schema.field(4), ("repaired_sha256", pa.string())])

    def digests() -> Iterator[tuple]:
        for conversation, own in groupby(_rows(chain([first], batches)), itemgetter(0)):
            findings, digest = next(own)[4], hashlib.sha256()
            for _, position, role, text, _ in own:
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield conversation, findings, digest.hexdigest()
    for some in batched(digests(), 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its findings, and the SHA-256 of its ``role:text`` lines.

    Takes the result of ``repair_conversations`` as it is, each conversation's rows together and in order.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()
    findings = repaired.schema["findings"].dataType.simpleString()
    return repaired.mapInArrow(
        _digest_batches, f"conversation {kind}, findings {findings}, repaired_sha256 string").select(
        "conversation", "findings.*", "repaired_sha256")
