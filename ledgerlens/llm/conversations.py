"""Formatting conversations for training as prefix trees.

Conversations that begin with the same turns share these turns' tokens. The turns are laid out
depth first in sequences of limited length, each once. Every turn carries the position of its
first token within its conversation and the intervals of the sequence that it attends to: its
ancestors. Assistants' texts are marked for the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.packing import Tokens
from ledgerlens.llm.tables import stored

SEQUENCE = 8192
# Sequences are large rows: tasks pass on a few at a time, and files have small row groups.
TOGETHER, GROUP_BYTES = 16, 4 << 20
# A turn reads <s>[INST] role [/INST]text</s>.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into those that have some."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class Turn(NamedTuple):
    """A node of the tree as placed in a sequence."""

    start: int
    end: int
    position: int
    attends: list[tuple[int, int]]


TREES = ("sequence_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
         "turns array<struct<start:int,end:int,position:int,attends:array<struct<start:int,end:int>>>>, "
         "conversations array<struct<key:string,last_turn:int>>")


class Sequence:
    """The tree being laid out: the turns so far and the open path from the root."""

    def __init__(self, tokenizer):
        self.encode = tokenizer.encode_ordinary
        self.ids, self.positions, self.loss = [], [], []
        self.turns: list[Turn] = []
        self.leaves: list[tuple[str, int]] = []
        self.path: list[tuple[int, int]] = []  # key of the turn, its number

    def add(self, key: str, path: list[int], roles: list[str], texts: list[str]) -> None:
        shared = 0
        while shared < min(len(path), len(self.path)) and path[shared] == self.path[shared][0]:
            shared += 1
        del self.path[shared:]
        for turn, role, text in zip(path[shared:], roles[shared:], texts[shared:]):
            parts = [self.encode(f"<s>[INST] {escape(role)} [/INST]"), self.encode(escape(text)), self.encode("</s>")]
            before = self.turns[self.path[-1][1]] if self.path else Turn(0, 0, 0, [])
            start, position = len(self.ids), before.position + before.end - before.start
            attends = list(before.attends)
            if attends and attends[-1][1] == before.start:
                attends[-1] = (attends[-1][0], before.end)
            elif before.end > before.start:
                attends.append((before.start, before.end))
            for ids, loss in zip(parts, (False, role == "assistant", False)):
                self.ids += ids
                self.loss += [loss] * len(ids)
            self.positions += range(position, position + len(self.ids) - start)
            self.path.append((turn, len(self.turns)))
            self.turns.append(Turn(start, len(self.ids), position, attends))
        self.leaves.append((key, self.path[-1][1] if self.path else -1))

    def row(self, number: int) -> tuple:
        turns = [turn._replace(attends=[{"start": a, "end": b} for a, b in turn.attends])._asdict() for turn in self.turns]
        return (number, np.array(self.ids, np.int32), np.array(self.positions, np.int32), np.array(self.loss, bool), turns,
                [{"key": key, "last_turn": last} for key, last in self.leaves])


def conversation_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, path, key, roles, texts) of each conversation, from (conv_id, turn, role, text).

    Turns are put in order of ``turn``, then role and text where it repeats, nulls first. Null
    roles and texts are empty. ``path`` has a hash for each turn, ``key`` is equal for equal conversations.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda x: F.xxhash64(x["role"], x["text"]))
    key = F.sha2(F.to_json(F.transform("turns", lambda x: F.array(x["role"], x["text"]))), 256)
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), path.alias("path"), key.alias("key"),
                        F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))


def prefix_trees(keyed: DataFrame, ranks_file: str, capacity: int = SEQUENCE) -> DataFrame:
    """Lay out the conversations of ``conversation_keys`` as trees; equal ones once.

    One row per sequence of about ``capacity`` tokens: ``input_ids``, ``position_ids``, ``loss_mask``,
    ``turns`` and ``conversations``, which names the last turn of each. A sequence ends when
    it is full, and the next repeats the turns still open; a longer conversation has a sequence of its own.

    Sorting by path puts the conversations in depth-first order. The range partitioning
    splits a popular first turn by what follows it.
    """
    different = keyed.groupBy("key").agg(*(F.first(c).alias(c) for c in ("path", "roles", "texts")))
    ordered = different.repartitionByRange("path", "key").sortWithinPartitions("path", "key") \
        .withColumn("task", F.spark_partition_id())

    def lay_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.strip().split(" ")[0] for part in re.split(r", (?=\w+ )", TREES)]
        encoding, sequence, number = Tokens(ranks_file).encoding, None, 0
        for frame in frames:
            rows = []
            for row in frame.itertuples():
                if sequence is not None and len(sequence.ids) >= capacity:
                    rows.append(sequence.row(number))
                    sequence = None
                    if len(rows) == TOGETHER:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if sequence is None:
                    sequence, number = Sequence(encoding), number + 1 if number else (row.task << 33) + 1
                sequence.add(row.key, list(row.path), list(row.roles), list(row.texts))
            yield pd.DataFrame(rows, columns=columns)
        if sequence is not None:
            yield pd.DataFrame([sequence.row(number)], columns=columns)

    return ordered.mapInPandas(lay_out, TREES)


def read_back(trees: DataFrame, ranks_file: str) -> DataFrame:
    """The conversations as the sequences hold them: one row per different conversation.

    Follows the intervals that the last turn attends to and decodes their tokens. Returns ``key``,
    ``formatted``, ``roles``, ``texts`` and ``learned``, the texts under the loss mask.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = Tokens(ranks_file).encoding
        for frame in frames:
            for row in frame.itertuples():
                ids, mask = np.asarray(row.input_ids, dtype=np.int64), np.asarray(row.loss_mask, dtype=bool)
                out = []
                for leaf in row.conversations:
                    formatted, learned = "", []
                    if leaf["last_turn"] >= 0:
                        last = row.turns[leaf["last_turn"]]
                        spans = [*((x["start"], x["end"]) for x in last["attends"]), (last["start"], last["end"])]
                        own = np.concatenate([ids[a:b] for a, b in spans])
                        loss = np.concatenate([[False], *(mask[a:b] for a, b in spans), [False]]).astype(np.int8)
                        formatted = encoding.decode(own.tolist())
                        edges = np.flatnonzero(np.diff(loss)).reshape(-1, 2)
                        learned = [unescape(encoding.decode(own[a:b].tolist())) for a, b in edges]
                    turns = [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]
                    out.append((leaf["key"], formatted, [x[0] for x in turns], [x[1] for x in turns], learned))
                yield pd.DataFrame(out, columns=["key", "formatted", "roles", "texts", "learned"])

    needed = trees.select("input_ids", "loss_mask", "turns", "conversations")
    return needed.mapInPandas(read, "key string, formatted string, roles array<string>, texts array<string>, learned array<string>")


def conversation_digests(turns: DataFrame, ranks_file: str, capacity: int = SEQUENCE) -> DataFrame:
    """Format all conversations as trees, read them back and describe what each came out as.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role, newline, text and newline of every turn,
    ``loss_chars`` and ``loss_sha256`` of all text under the loss mask, and ``formatted_chars``.
    """
    keyed = stored(conversation_keys(turns), "conversations")
    trees = stored(prefix_trees(keyed, ranks_file, capacity), "conversation-trees", GROUP_BYTES)
    lines = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    learned = F.array_join("learned", "")
    digests = read_back(trees, ranks_file).select(
        "key", F.size("texts").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return keyed.select("conv_id", "key").join(digests, "key").drop("key")
