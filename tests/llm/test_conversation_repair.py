"""Repair of conversations against a search through all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from feedback_analytics.llm.conversation_repair import Audits, cheapest_edits, repair_plans, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, plan int"


def all_edits(turns, most):
    """(cost, audit, roles) of every audit up to a cost, found one edit at a time."""
    open_ends, found = [(0, "", "", 0)], []
    while open_ends:
        cost, audit, roles, at = open_ends.pop()
        if cost > most or not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        open_ends += [(cost + 5, audit + "I", roles + r, at) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            open_ends.append((cost + 2, audit + "D", roles, at + 1))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                open_ends.append((cost, audit + "K", roles + role, at + 1))
                open_ends += [(cost + 1, audit + "R", roles + r, at + 1) for r in "ua"]
    return min(found)


def test_cheapest_edits():
    random.seed(1)
    cases = [list(zip(roles, [None] * 4)) for roles in itertools.product("suat", repeat=4)]
    cases += [[(random.choice("sua"), random.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(random.randint(0, 6))] for _ in range(250)]
    for turns in cases:
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == all_edits(turns, cost), turns


def test_order_of_audits():
    random.seed(2)
    for base, prime in ((1_000_003, (1 << 61) - 1), (3, 7)):  # the second makes different strings collide all the time
        tree = Audits(base, prime)
        for _ in range(400):
            tree.add(random.choice([0, len(tree.letter) - 1, random.randrange(len(tree.letter))]), random.choice("DK"))
        for _ in range(3000):
            a, b = random.randrange(401), random.randrange(401)
            assert tree.before(a, b) == (tree.text(a) < tree.text(b))


def test_long_conversation():
    turns = [("u", None), ("a", None)] * 20_000
    assert cheapest_edits(turns) == (0, "K" * 40_000)
    assert cheapest_edits([("u", None)] * 4001) == (2002, "D" + "KR" * 2000)


def plain_report(rows):
    report = []
    for conv_id in {r[0] for r in rows}:
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id))
        judged, seen = [], set()
        for _, _, role, text in turns:
            fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else None if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role[:1] or "-", fault))
        numbers = sorted({t for known, t, *_ in turns if known})
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit = all_edits(judged, 2 * len(judged))
        lines, left, last = [], iter(turns), ""
        for edit in audit:
            role, text = next(left)[2:] if edit != "I" else ("", "")
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                last = role[:1]
                lines.append(f"{role}:{text}")
        counts = [sum(f == fault for _, f in judged) for fault in ("blank", "duplicate", "truncated")]
        report.append((conv_id, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(report, key=str)


def odd_turns():
    random.seed(4)
    texts = ["Yes.", "No!", "Why?", "Because", " \n", "", None, "é. ", "One\ntwo.", "Yes."]
    rows = []
    for conv_id in [None, *range(60)]:
        for turn in range(random.randint(1, 7)):
            role = random.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv_id, random.choice([turn, turn, turn + 1, None, turn * 3]), role, f"{random.choice(texts) or ''}", "x", 1))
            if random.random() < 0.2:
                rows.append(rows[-1])
    random.shuffle(rows)
    return rows


def test_report_and_turns(spark):
    rows = odd_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    report = sorted(map(tuple, repair_report(turns).collect()), key=str)
    assert report == plain_report(rows)
    repaired = {}
    for conv_id, turn, role, text, _ in sorted(map(tuple, repaired_turns(turns).collect()), key=lambda r: (str(r[0]), r[1])):
        repaired.setdefault(conv_id, []).append(f"{role}:{text}")
    digests = {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in repaired.items()}
    assert digests == {r[0]: r[-1] for r in report if r[0] in digests}


def test_repaired_roles_alternate_and_empty_tables(spark):
    turns = spark.createDataFrame(odd_turns(), SCHEMA)
    again = repair_plans(repaired_turns(turns))
    assert again.count() > 30 and again.where("illegal > 0 or gaps > 0").count() == 0
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_report(nothing).count() == repaired_turns(nothing).count() == 0
