"""Cheapest repairs equal an exhaustive search; reports equal a plain reading of the rules."""

import hashlib
import random
import re

from cohortflow.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repaired_turns


def exhaustive(rows: str) -> tuple[int, str]:
    """The least (cost, audit) over all sequences of edits with up to one more insertion than rows."""
    best = None
    stack = [(0, 0, "", "")]
    while stack:
        read, cost, audit, roles = stack.pop()
        if read == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if audit.count("I") <= len(rows):
            stack += [(read, cost + 3, audit + "I", roles + r) for r in "ua"]
        if read < len(rows):
            row, more = rows[read], 3 * rows[read].isupper()
            stack.append((read + 1, cost + 4, audit + "D", roles))
            if row != "-":
                stack.append((read + 1, cost + more, audit + "K", roles + row.lower()))
                stack += [(read + 1, cost + 3 + more, audit + "R", roles + r) for r in "ua"]
    return best


def by_table(rows: str) -> tuple[int, str]:
    """The least (cost, audit) from a table over all rows and last roles, with whole audits."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def insert(ways: dict) -> dict:
        for _ in range(4):
            for last, (cost, audit) in list(ways.items()):
                new = (cost + 3, audit + "I")
                ways[after[last]] = min(ways.get(after[last], new), new)
        return ways

    ways = insert({"": (0, "")})
    for row in rows:
        new: dict = {}
        for last, (cost, audit) in ways.items():
            more = 3 * row.isupper()
            steps = [(last, cost + 4, "D")]
            if row != "-":
                steps.append((after[last], cost + 3 + more, "R"))
                if row.lower() == after[last] or (row.lower() == "s" and last == ""):
                    steps.append((row.lower(), cost + more, "K"))
            for role, total, edit in steps:
                new[role] = min(new.get(role, (total, audit + edit)), (total, audit + edit))
        ways = insert(new)
    return min(ways[role] for role in ("", "a") if role in ways)


def test_cheapest_edits():
    dice = random.Random(1)
    for _ in range(400):
        rows = "".join(dice.choices("suaUAo-S", k=dice.randrange(4)))
        assert cheapest_edits(rows) == exhaustive(rows) == by_table(rows), rows
    for _ in range(3000):
        rows = "".join(dice.choices("suuaaaUAoO-S", k=dice.randrange(30)))
        assert cheapest_edits(rows) == by_table(rows), rows
    assert cheapest_edits("ua" * 20_000 + "a") == by_table("ua" * 20_000 + "a")


# Made-up conversations with every fault.
TALKS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(3, "user", "Hi?"), (3, "user", "Hi?"), (7, "assistant", "So it bre"), (8, "assistant", " \t\n")],
    3: [(None, None, None), (None, "user", "a."), (5, "tool", "b!  "), (6, "assistant", "a.")],
    4: [(0, "assistant", "")],
    5: [(9, "user", "word " * 50_000 + ".")],
    None: [(1, "user", "No name."), (2, "", "x.")],
}


def plain_report(rows: list[tuple]) -> tuple:
    rows = [(turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    faults, seen, signs = [], set(), ""
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        sign = role[:1] if role[:1] in ("s", "u", "a") else "o"
        signs += "-" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = by_table(signs)
    out, left = [], list(rows)
    for edit in audit:
        role = "user" if not out or out[-1][0][:1] in "sa" else "assistant"
        if edit == "I":
            out.append((role, ""))
            continue
        _, own, text = left.pop(0)
        if edit != "D":
            out.append((own if edit == "K" else role, text))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, digest


def test_report(spark):
    rows = [(c, t, r, x, "other") for c, talk in TALKS.items() for t, r, x in talk]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, audit string")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got == {c: plain_report(talk) for c, talk in TALKS.items()}
    repaired = repaired_turns(turns, plan_repairs(turns)).orderBy("conv_id", "position").collect()
    assert [(r["position"], r["edit"], r["turn"], r["role"]) for r in repaired if r["conv_id"] == 2] == \
        [(1, "K", 3, "user"), (2, "K", 7, "assistant")]
    assert repair_report(turns.limit(0)).count() == 0
