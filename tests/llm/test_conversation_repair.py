import hashlib
import heapq
import random

import pytest

from strata.llm import conversation_repair as repair

# All turns below are made up for the test.
SPACE = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        last = text.strip(SPACE)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, found):
    """The cheapest edits by search over (cost, letters, turns done, state, result)."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, at, state, result = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return cost, letters, result
        role = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 5, letters + "I", at, role[0], result + (f"{role}:",)))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, state, result))
            if found[at] in ("", "truncated"):
                extra = 5 if found[at] else 0
                heapq.heappush(heap, (cost + extra + 1, letters + "R", at + 1, role[0], result + (f"{role}:{text}",)))
                if own[:1] == role[0] or own[:1] == "s" and not state:
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, own[0], result + (f"{own}:{text}",)))


def brute_force(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    found = faults(rows)
    cost, letters, result = cheapest(rows, found)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(result).encode()).hexdigest())


def test_equals_search_over_all_edits(spark):
    pick, made = random.Random(6), {}
    for conversation in range(400):
        rows = []
        for turn in range(pick.randrange(9)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = pick.choice(["Yes.", "No!", "Why?", "cut of", f"Well {pick.random()}.", f"Half {pick.random()}", "", " \n", None, "Fin. \t"])
            rows += [(pick.choice([turn * 2, turn, None if turn % 5 == 4 else turn]), role, text)] * pick.choice([1, 1, 1, 2])
        made[conversation] = rows
    turns = spark.createDataFrame([(c, *row) for c, rows in made.items() for row in rows] + [(None, 0, "user", "Lost.")], SCHEMA)
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, every).collect()}
    assert got == {c: brute_force(rows) for c, rows in made.items()}


@pytest.mark.parametrize("length", [1, 2, 7, 1500, 5000])
def test_long_runs_equal_single_turns(length):
    symbols = [("s", ""), ("u", ""), ("a", "truncated"), ("u", "blank"), ("a", ""), ("x", "")]
    runs = [(s, length if k % 2 else 3) for k, s in enumerate(symbols)]
    singles = [(s, 1) for s, n in runs for _ in range(n)]
    assert repair.cheapest_edits(runs) == repair.cheapest_edits(singles)


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "assistant", "Hi!"), (1, 4, "user", "Bye.")]
    turns = spark.createDataFrame(rows, SCHEMA)
    audited = repair.audits(turns)
    assert [(r.audit, r.cost) for r in audited.collect()] == [("KKDKD", 4)]
    kept = [(r.role, r.text) for r in repair.repair(turns, audited).collect()]
    assert kept == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi!")]
    assert repair.repair_report(turns.where("false"), turns.where("false")).count() == 0
