"""Repairing the structure of conversations with the fewest changes.

Sound conversations are empty or alternate between user and assistant, after a system turn or
none. Each turn can stay, change its role or go, and empty turns can be put in; the cheapest
way is found by dynamic programming over the turns.

Conversations are streamed and never held whole. Turns are partitioned by conversation and first
pass from last to first: each gets as backpointer, packed into one number, what the turns after
it cost at least from every place in the alternation. Spark's sort turns the rows around,
and spills them to disk where a conversation is larger than memory. On the way forward each
turn's cheapest edit is then known at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SEEN = r"[^\x20\x09-\x0D]"
CUT_SHORT = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

# Places in the alternation: before any turn, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
LEGAL = {"su", "ua", "au"}


def following(place: int) -> int:
    """Where an added or renamed turn leads: an assistant answers a user, and a user speaks otherwise."""
    return ASSISTANT if place == USER else USER


@lru_cache(maxsize=None)
def edits(after: int | None, initial: str, fault: str | None) -> tuple[int, tuple[str, ...]]:
    """The cheapest edits of a turn, and of the turns to put in before it, from each place in the alternation.

    ``after`` packs what the turns behind it cost from each place, above the least of these, six bits
    each; None if there are none. Returns the same for this turn, and the edits' letters. Of equally
    cheap edits those whose letters sort first are taken.
    """
    costs, letters = [], []
    for place in PLACES:
        options = []

        def add(cost: int, edits: str, end: int) -> None:
            if after is None:
                options.append((cost + INSERT_COST * len(CLOSING[end]), edits + CLOSING[end]))
            else:
                options.append((cost + (after >> 6 * end & 63), edits))

        for inserted in range(3):
            cost, before, answer = inserted * INSERT_COST, INSERT * inserted, following(place)
            add(cost + DELETE_COST, before + DELETE, place)
            if fault not in (BLANK, DUPLICATE):
                cost += TRUNCATED_COST * (fault == TRUNCATED)
                kept = INITIALS.get(initial)
                if kept == answer or (kept == SYSTEM and place == START):
                    add(cost, before + KEEP, kept)
                add(cost + REROLE_COST, before + REROLE, answer)
            place = answer
        cost, chosen = min(options)
        costs.append(cost)
        letters.append(chosen)
    return sum(cost - min(costs) << 6 * place for place, cost in enumerate(costs)), tuple(letters)


def checked_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault) of all turns, partitioned by conversation.

    Turns are put in order of ``turn``, nulls first, then role and text; ``place`` counts them. Null
    roles and texts are empty. ``fault`` is the first that applies: ``blank`` without a visible
    character, ``duplicate`` if an earlier turn has the same role and text, ``truncated`` if the
    last visible character is none of ``.!?``; otherwise null.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("place")
    fault = F.when(~F.col("text").rlike(SEEN), BLANK).when(F.row_number().over(same) > 1, DUPLICATE) \
        .when(F.col("text").rlike(CUT_SHORT), TRUNCATED)
    return rows.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, from (conv_id, turn, role, text).

    One row per turn and per inserted turn, in order within its conversation and partition: ``conv_id``,
    ``place`` and ``turn`` (null if inserted), ``edit``, ``role`` and ``text`` afterwards, ``given_role`` and ``fault``.
    Keeping a turn costs nothing, another role 3, deletion 4 and an empty new turn 3; a truncated
    turn that stays costs 3 more. Blank and duplicate turns always go. Of equally cheap repairs
    the one whose letters sort first is taken. Other columns are ignored, and no turns give no rows.
    """
    checked = checked_turns(turns)

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, after = object(), None
        for batch in batches:
            pointers = []
            for conversation, role, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "fault"))):
                if conversation != current:
                    current, after = conversation, None
                pointers.append(after)
                after, _ = edits(after, role[:1], fault)
            yield batch.append_column("after", pa.array(pointers, pa.int32()))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = START
        for batch in batches:
            rows, given, letters, roles = [], [], [], []
            values = zip(*(batch[name].to_pylist() for name in ("place", "role", "fault", "after")))
            for row, (place, role, fault, after) in enumerate(values):
                state = START if place == 1 else state
                for letter in edits(after, role[:1], fault)[1][state]:
                    if letter != DELETE:
                        state = INITIALS[role[0]] if letter == KEEP else following(state)
                    rows.append(row)
                    given.append(None if letter == INSERT else row)
                    letters.append(letter)
                    roles.append(ROLES[state] if letter in (INSERT, REROLE) else role)
            given = pa.array(given, pa.int64())
            place, turn, text, role, fault = (batch[name].take(given) for name in ("place", "turn", "text", "role", "fault"))
            columns = {"conv_id": batch["conv_id"].take(pa.array(rows, pa.int64())), "place": place, "turn": turn,
                       "edit": pa.array(letters, pa.string()), "role": pa.array(roles, pa.string()),
                       "text": pc.fill_null(text, ""), "given_role": role, "fault": fault}
            yield pa.RecordBatch.from_pydict(columns)

    id_type = checked.schema["conv_id"].dataType.simpleString()
    costed = checked.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(
        backward, f"conv_id {id_type}, place int, turn long, role string, text string, fault string, after int")
    return costed.sortWithinPartitions("conv_id", "place").mapInArrow(
        forward, f"conv_id {id_type}, place int, turn long, edit string, role string, text string, given_role string, fault string")


class Report:
    """What is known of a conversation from its edits so far."""

    def __init__(self, conversation):
        self.conversation, self.letters, self.digest = conversation, [], hashlib.sha256()
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = self.before = None

    def add(self, turn: int | None, edit: str, role: str, text: str, given_role: str | None, fault: str | None) -> None:
        self.letters.append(edit)
        self.cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if edit != DELETE:
            self.cost += TRUNCATED_COST * (fault == TRUNCATED)
            self.digest.update(f"{'' if self.before is None else self.before}{role}:{text}".encode())
            self.before = "\n"
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role[:1] + given_role[:1] not in LEGAL
            self.role = given_role
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and outcome of its repair by ``repaired_turns``.

    ``gaps`` counts the numbers missing between the first and the last ``turn``; ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault; ``illegal`` neighbours whose roles cannot follow each other.
    ``audit`` has the letters of all edits in order, and ``repaired_sha256`` describes the lines ``role:text`` of
    the repaired turns. Texts are read once, in order, so a conversation may have any length.
    """
    repaired = repaired_turns(turns)
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

        current, schema = None, None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch["conv_id"].type), *((name, pa.int64()) for name in names[1:7]),
                                          ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            columns = ("conv_id", "turn", "edit", "role", "text", "given_role", "fault")
            for conversation, *edit in zip(*(batch[name].to_pylist() for name in columns)):
                if current is None or conversation != current.conversation:
                    done += [current.row()] if current else []
                    current = Report(conversation)
                current.add(*edit)
            yield finished(done)
        if current:
            yield finished([current.row()])

    counts = ", ".join(f"{name} long" for name in names[1:7])
    return repaired.mapInArrow(report, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
