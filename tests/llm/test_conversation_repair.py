import hashlib
import random

import pytest

from kestrel.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest_by_definition(turns):
    """Least cost and letters over all repairs; a turn is its role's initial and "-", "t" or "x" for its fault."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {}
    for at in range(len(turns), -1, -1):
        here = {}
        for inserted in (3, 2, 1, 0):  # more inserts in a row cannot pay
            for last in following:
                new, options = "a" if last == "u" else "u", []
                if inserted < 3:
                    cost, letters = here[new, inserted + 1]
                    options.append((cost + 3, "I" + letters))
                if at == len(turns):
                    if last in ("", "a"):
                        options.append((0, ""))
                else:
                    role, fault = turns[at]
                    stays = 3 if fault == "t" else 0
                    edits = [("D", last, 4)]
                    if fault != "x":
                        edits += [("R", new, 3 + stays)] + [("K", role, stays)] * (role in following[last])
                    options += [(best[at + 1, after][0] + cost, letter + best[at + 1, after][1])
                                for letter, after, cost in edits]
                here[last, inserted] = min(options, default=(10**9, ""))
        for last in following:
            best[at, last] = here[last, 0]
    return best[0, ""]


def coded(turns):
    return bytes("_sua".index(role) + {"-": 0, "x": 4, "t": 8}[fault] for role, fault in turns)


def test_search_finds_the_cheapest_and_smallest_edits():
    draw = random.Random(11)
    for size in [*range(9)] * 60 + [30, 64]:
        turns = [(draw.choice("suuaa" + "_"), draw.choice("-----xt")) for _ in range(size)]
        assert repair.repair_edits(coded(turns)) == cheapest_by_definition(turns)


@pytest.mark.parametrize("block", [1, 3, 8])
def test_blocks_join_to_the_same_repair(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    draw = random.Random(block)
    for size in [*range(12)] * 15 + [200]:
        turns = [(draw.choice("ssuuaa_"), draw.choice("--xxt")) for _ in range(size)]
        assert repair.repair_edits(coded(turns)) == cheapest_by_definition(turns)


def test_long_one_sided_conversation():
    turns = [("u", "-")] * 20_001
    cost, edits = repair.repair_edits(coded(turns))
    assert cost == 30_003 and len(edits) == 20_002  # every second turn changes sides, and an answer ends it


def report_by_definition(rows, ids):
    found = []
    for conversation in sorted(ids):
        own = sorted(((turn is not None, turn or 0, role or "", text or "") for number, turn, role, text, _ in rows
                      if number == conversation))
        turns, seen, counts = [], set(), {"x": 0, "d": 0, "t": 0, "-": 0}
        for _, _, role, text in own:
            body = text.strip(" \t\n\v\f\r")
            fault = "x" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else "-"
            seen.add((role, text))
            counts[fault] += 1
            turns.append((role[0] if role[:1] in set("sua") else "_", "x" if fault == "d" else fault))
        cost, audit = cheapest_by_definition(turns)
        left, last, rest = [], "", list(own)
        for letter in audit:
            new = "a" if last == "u" else "u"
            _, _, role, text = rest.pop(0) if letter != "I" else (0, 0, "", "")
            if letter != "D":
                role = role if letter == "K" else {"a": "assistant", "u": "user"}[new]
                left.append(f"{role}:{text}")
                last = role[0]
        numbers = {turn for known, turn, _, _ in own if known}
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        found.append((conversation, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["x"],
                      counts["d"], counts["t"], illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()))
    return found


def test_report_as_defined(spark):
    # made-up chat turns, faults included
    draw = random.Random(2)
    rows = [(conversation, draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", None, "", "tool"]),
             draw.choice(["Hi.", "Yes!", "and so", " \t", "", None, "Ünï?\n", "x" * 30_000 + "."]), "clash")
            for conversation in range(1, 60) for _ in range(draw.randint(1, 9))]
    rows += [(77, n, ("user", "assistant")[n % 2], f"turn {n}.", "") for n in range(300) if n % 7]
    rows += [(None, 1, "user", "left out", "")]
    ids = {row[0] for row in rows if row[0]} | {1000}
    table = spark.createDataFrame(rows, SCHEMA)
    found = repair.repair_report(table, spark.createDataFrame([(n,) for n in [*ids, 77]], "conv_id long"))
    assert sorted(map(tuple, found.collect())) == report_by_definition(rows, ids)


def test_repaired_turns_alternate_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "assistant", "Hello.", ""), (1, 1, "user", "Bye", "")], SCHEMA)
    plans = repair.repair_plans(rows)
    turns = repair.repaired_turns(rows, plans).collect()
    assert [turn.role for turn in turns] == ["user", "assistant"] * (len(turns) // 2)
    empty = rows.limit(0)
    assert repair.repair_report(empty, empty).collect() == []
