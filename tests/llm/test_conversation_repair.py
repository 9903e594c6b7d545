"""Repairs against a search through all ways to edit a conversation. All turns are made up for the test."""

import hashlib
import heapq
import random

from ledgerlens.llm import conversation_repair as repair

SPACE = " \t\n\v\f\r"
TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, letters, repaired turns), taking cheaper and then earlier letters first."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, letters, out
        answer = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, letters + "I", i, answer[0], (*out, (answer, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                if role[:1] == answer[0] or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (cost, letters + "K", i + 1, role[0], (*out, (role, text))))
                heapq.heappush(heap, (cost + 3, letters + "R", i + 1, answer[0], (*out, (answer, text))))


def expected(turns):
    turns = sorted(((turn, role or "", text or "") for turn, role, text in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    seen, rows = set(), []
    for _, role, text in turns:
        words = text.strip(SPACE)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(fault == kind for *_, fault in rows) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, out = cheapest(rows)
    return gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()


def check(spark, conversations, batch=None):
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    random.Random(2).shuffle(rows)
    if batch:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {row.conv_id: tuple(row)[1:] for row in repair.repair_reports(spark.createDataFrame(rows, TURNS)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {i: expected(turns) for i, turns in conversations.items()}


def test_random_conversations_in_small_batches(spark):
    rnd = random.Random(1)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", "", None], ["Yes.", "No!", "cut", "so? \n", " ", "", None]
    conversations = {i: [(rnd.choice([None, 2**53 + 1, *range(9)]), rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"{j}.")
                         for j in range(rnd.randint(1, 12))] for i in range(400)}
    check(spark, conversations, batch=3)


def test_a_long_conversation_whose_first_edit_depends_on_its_end(spark):
    for n in (2_000, 2_001):
        check(spark, {1: [(i, "user", f"{i}.") for i in range(n)], 2: [(0, "assistant", "Hello.")], 3: [(0, "system", "x " * 200_000)]})


def test_edits_rebuild_the_conversation_and_keep_large_turn_numbers(spark):
    rows = [(1, 2**60, "assistant", "b."), (1, 2**60 - 1, "user", "a."), (1, None, "user", " ")]
    found = [tuple(row) for row in repair.repaired_turns(spark.createDataFrame(rows, TURNS)).collect()]
    assert found == [(1, 1, None, "D", "user", " ", "user", "blank"), (1, 2, 2**60 - 1, "K", "user", "a.", "user", None),
                     (1, 3, 2**60, "K", "assistant", "b.", "assistant", None)]
    assert repair.repair_reports(spark.createDataFrame([], TURNS)).count() == 0
