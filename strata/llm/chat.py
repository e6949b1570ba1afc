"""Chat training windows: a turn template, token budgets and loss masks.

Prefix sums of turn tokens place every turn in a window, so even one endless
conversation is cut in parallel.  A window repeats the conversation's system
turn and a limited stretch of history before its own turns.  Only assistant
texts that a window does not repeat are under its loss mask, so each is
learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.ordering import running_totals

START, END = "<|im_start|>", "<|im_end|>"
_MARKER_TOKENS = 4


def escape(text: str) -> str:
    """Break up every ``<|`` in a text by one backslash more than it has."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[dict]) -> tuple[str, list[int]]:
    """(formatted text, loss mask as start, end, start, end, ... in code points)."""
    pieces, mask, at = [], [], 0
    for turn in turns:
        head, body = f"{START}{_escape_role(turn['role'])}\n", escape(turn["text"])
        if turn["role"] == "assistant" and not turn["repeated"]:
            mask += [at + len(head), at + len(head) + len(body)]
        pieces.append(head + body + END + "\n")
        at += len(pieces[-1])
    return "".join(pieces), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(END, line)
        turns.append((_unescape_role(formatted[at + len(START):line]), unescape(formatted[line + 1:end])))
        at = end + len(END) + 1
    return turns


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows = batch.column(2).to_pylist()
        made = [render(turns) for turns in windows]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([sum(t["repeated"] for t in w) for w in windows], pa.int32()),
             pa.array([text for text, _ in made], pa.string()),
             pa.array([mask for _, mask in made], pa.list_(pa.int32()))],
            names=["conversation", "window", "n_repeated", "formatted", "loss_mask"])


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", budget: int = 2048) -> DataFrame:
    """One row (conversation, window, n_repeated, formatted, loss_mask) per training window.

    Half of ``budget`` (in words and markers) holds a window's own turns; an
    eighth repeats the turns right before them, as many as fit without a gap.  The last own turn
    may reach into the rest; a turn is never cut, so one that is longer than
    the rest makes its window longer.  The first turn is repeated in every
    window if its role is ``system``.  ``n_repeated`` counts the repeated turns
    at the window's start.  NULL roles and texts are empty; rows with a NULL
    conversation form one conversation; turns that share a number are ordered
    by role and text.
    """
    own, history = budget // 2, budget // 8
    kind = turns.schema[conversation].dataType
    rows = turns.select(
        F.col(conversation).isNull().alias("unnamed"),
        F.coalesce(F.col(conversation), F.lit("0").cast(kind)).alias("conversation"),
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(r"\S+")) + _MARKER_TOKENS)
    placed = running_totals(rows, ["unnamed", "conversation"], ["turn", "role", "text"], "tokens").withColumn(
        "window", F.floor(F.col("before") / own))
    names = ["unnamed", "conversation"]
    # The next window with turns of its own starts where the last turn of this one ends.
    ended = placed.withColumn("end", F.max(F.col("before") + F.col("tokens")).over(Window.partitionBy(*names, "window")))
    following = F.floor(F.col("end") / own)
    is_history = (F.col("end") - F.col("before") <= history) & (following > F.col("window"))
    uses = F.when(is_history, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    windows = (ended.withColumn("later", F.explode(uses))
               .groupBy(*names, F.when(F.col("later") == 1, following).otherwise(F.col("window")).alias("window"))
               .agg(F.sort_array(F.collect_list(F.struct(
                        "before", "turn", "role", "text", (F.col("later") == 1).alias("repeated")))).alias("turns"),
                    F.min("later").alias("least")).where("least = 0"))
    system = placed.where("before = 0 AND role = 'system'").select(*names, F.array(F.struct(
        "before", "turn", "role", "text", F.lit(True).alias("repeated"))).alias("system"))
    # A window that starts with the system turn already, as its own or as history, doesn't repeat it.
    complete = windows.join(system, names, "left").select(
        F.when(~F.col("unnamed"), F.col("conversation")).alias("conversation"), "window",
        F.when(F.col("system").isNull() | (F.get("turns", F.lit(0))["before"] == 0), F.col("turns"))
        .otherwise(F.concat("system", "turns")).alias("turns"))
    schema = (f"conversation {kind.simpleString()}, window bigint, n_repeated int, formatted string, "
              "loss_mask array<int>")
    return complete.mapInArrow(_render_batches, schema)


class _Digest:
    def __init__(self, conversation):
        self.conversation, self.turns, self.chars, self.learned = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, repeated: int, formatted: str, mask: list[int]) -> None:
        for role, text in parse(formatted)[repeated:]:
            self.all.update(f"{role}\n{text}\n".encode())
            self.turns += 1
        for begin, end in zip(mask[::2], mask[1::2]):
            text = unescape(formatted[begin:end])
            self.loss.update(text.encode())
            self.learned += len(text)
        self.chars += len(formatted)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = None

    def out(done: list[_Digest]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([d.conversation for d in done], kind), pa.array([d.turns for d in done], pa.int64()),
            pa.array([d.all.hexdigest() for d in done], pa.string()), pa.array([d.learned for d in done], pa.int64()),
            pa.array([d.loss.hexdigest() for d in done], pa.string()), pa.array([d.chars for d in done], pa.int64())],
            names=["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    current = None
    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for conversation, *window in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if current is None or conversation != current.conversation:
                done += [current] if current else []
                current = _Digest(conversation)
            current.add(*window)
        yield out(done)
    if current:
        yield out([current])


def read_back(windows: DataFrame) -> DataFrame:
    """Digest of each conversation as its windows hold it: all turns once, and the text under the loss mask.

    A conversation's windows are read in order by one task, one at a time.
    """
    kind = windows.schema["conversation"].dataType.simpleString()
    schema = (f"conversation {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")
    return (windows.repartition("conversation").sortWithinPartitions("conversation", "window")
            .select("conversation", "n_repeated", "formatted", "loss_mask").mapInArrow(_digest_batches, schema))
