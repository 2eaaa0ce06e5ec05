"""Repairs equal those of a plain search over all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from pavelab.llm.conversations import PART, repair_report, repaired_rows, solve_conversations

SPACE = " \t\n\x0b\x0c\r"


def plain(rows: list[tuple]) -> tuple:
    """Counts, cost and edits of one conversation by a cheapest-first search; of equal costs the ASCII-least edits win."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    rows = [(turn, role or " ", text or " " if text is None else text) for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal)
    heap = [(0, "", 0, "", ())]  # cost, edits, rows used, initials, result
    done = set()
    while heap:
        cost, edits, n, roles, result = heapq.heappop(heap)
        if not re.fullmatch("(s|s?(ua)*u?)", roles) or (n, roles[-1:], bool(roles)) in done:
            continue
        done.add((n, roles[-1:], bool(roles)))
        if n == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return (*counts, cost, edits, "\n".join(result))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, edits + "I", n, roles + new[0], (*result, f"{new}:")))
        if n < len(rows):
            _, role, text = rows[n]
            heapq.heappush(heap, (cost + 4, edits + "D", n + 1, roles, result))
            if faults[n] in ("", "truncated"):
                more = 3 * (faults[n] == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", n + 1, roles + role[:1], (*result, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, edits + "R", n + 1, roles + new[0], (*result, f"{new}:{text}")))


def conversation(rng: random.Random, length: int) -> list[tuple]:
    roles = ["system", "user", "assistant", "user", "assistant", None, "tool"]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "What? "]
    return [
        (rng.choice([None, n, n, n, n]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Text {n}{rng.choice('..a')}")
        for n in range(length)
    ]


def test_same_repairs_as_a_plain_search(spark):
    rng = random.Random(7)
    own = {conv_id: conversation(rng, rng.randrange(1, 12)) for conv_id in range(300)}
    own[None] = conversation(rng, 5)
    own[900] = conversation(rng, 2 * PART + 40)
    rows = spark.createDataFrame([(c, *r, n) for c, rs in own.items() for n, r in enumerate(rs)], "conv_id long, turn long, role string, text string, n int")
    ids = spark.createDataFrame([(c,) for c in [*own, 1000, 3]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(rows.repartition(5), ids).collect()}
    assert len(found) == len(own) + 1
    for conv_id, own_rows in own.items():
        *counts, text = plain(own_rows)
        assert found[conv_id] == (*counts, hashlib.sha256(text.encode()).hexdigest()), own_rows
    assert found[1000] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_rows_and_no_rows(spark):
    rows = spark.createDataFrame([("a", 1, "assistant", "Hello."), ("a", 2, "user", "Bye.")], "conv_id string, turn int, role string, text string")
    solved = solve_conversations(rows)
    assert [(r.cost, r.audit) for r in solved.collect()] == [(6, "IKKI")]
    found = repaired_rows(rows, solved).orderBy("position").collect()
    assert [tuple(r)[2:] for r in found] == [("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", "")]
    assert repair_report(rows.limit(0), rows.limit(0)).count() == 0
