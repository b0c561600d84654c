"""Repair of damaged conversations by the cheapest edits, with an audit of what was done.

A sound conversation is empty, or an optional system turn followed by pairs of user
and assistant turns. Turns are judged by the first letter of their role: s, u or a.
Four edits lead there, each a letter of the audit:

    K  keep a turn              0
    R  give it another role     1   (user or assistant)
    D  delete it                2   (a must for blank and repeated turns)
    I  insert an empty turn     5   (user or assistant)

A turn that breaks off costs 5 more unless it is deleted. Of the cheapest audits, the
first in the alphabet counts.

The turns of a conversation are read once, in order. For each of the four places in
the pattern, the cheapest audit that leads there is kept. All these audits share their
beginnings in one tree of linked letters (`Audits`), so memory grows with the number
of turns, not with its square, and never with the texts. Then the turns are read a
second time, behind their audit, and repaired as they pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: Places in the pattern: before anything, and after a system, user or assistant turn. A conversation may end at the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
BATCH = 4096


class Audits:
    """Strings that share their beginnings: each node adds a letter to an earlier one.

    A node knows its ancestors 1, 2, 4, ... letters back and a hash of its whole string.
    So the first difference of two strings is found in steps that halve what is left. What
    equal hashes promise is then checked letter by letter; nodes once found equal are
    joined, and no stretch is checked twice.
    """

    def __init__(self, base: int = _BASE, prime: int = _PRIME) -> None:
        self.base, self.prime = base, prime
        self.letter, self.length, self.hash, self.back = [""], [0], [0], [()]
        self.same: dict[int, int] = {}

    def add(self, node: int, letter: str) -> int:
        back = [node]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.letter.append(letter)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * self.base + ord(letter)) % self.prime)
        self.back.append(tuple(back))
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(letters))

    def _start(self, node: int, length: int) -> int:
        """The node of the first `length` letters."""
        while extra := self.length[node] - length:
            node = self.back[node][extra.bit_length() - 1]
        return node

    def _first(self, node: int) -> int:
        """The node that stands for all that were found equal to this one."""
        while node in self.same:
            node = self.same[node]
        return node

    def _equal(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal, letter by letter."""
        met = []
        while (a := self._first(a)) != (b := self._first(b)):
            if self.letter[a] != self.letter[b]:
                return False
            met.append((max(a, b), min(a, b)))
            a, b = self.back[a][0], self.back[b][0]
        self.same.update(met)
        return True

    def before(self, a: int, b: int) -> bool:
        """Whether a's string comes before b's."""
        length = min(self.length[a], self.length[b])
        x, y = self._start(a, length), self._start(b, length)
        if self.hash[x] == self.hash[y]:
            return self.length[a] < self.length[b] if self._equal(x, y) else self.text(a) < self.text(b)
        for k in reversed(range(len(self.back[x]))):
            if k < len(self.back[x]) and self.hash[self.back[x][k]] != self.hash[self.back[y][k]]:
                x, y = self.back[x][k], self.back[y][k]
        if not self._equal(self.back[x][0], self.back[y][0]):
            return self.text(a) < self.text(b)
        return self.letter[x] < self.letter[y]


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit for the turns of a conversation, each the first letter of its role and its fault."""
    audits = Audits()

    def best(options: list[tuple[int, int, str]]) -> tuple[int, int] | None:
        """Cheapest of (cost, node, next letter), as (cost, new node)."""
        if not options:
            return None
        cost = min(options)[0]
        found = None
        for _, node, letter in (o for o in options if o[0] == cost):
            new = audits.add(node, letter) if letter else node
            if found is None or audits.before(new, found):
                found = new
        return cost, found

    def inserted(at: list[tuple[int, int] | None]) -> list[tuple[int, int] | None]:
        """The same places, also reached by inserting a user turn, an assistant turn, or both."""
        at = list(at)
        for role, to in (("u", USER), ("a", ASSISTANT)):
            came = [(at[k][0] + INSERT, at[k][1], "I") for k, goal in _NEXT[role].items() if goal == to and at[k]]
            at[to] = best(came + ([(*at[to], "")] if at[to] else []))
        return at

    at = [(0, 0), None, None, None]
    for role, fault in turns:
        options = [[], [], [], []]
        extra = BROKEN if fault == TRUNCATED else 0
        for place, reached in enumerate(inserted(at)):
            if reached is None:
                continue
            cost, node = reached
            options[place].append((cost + DELETE, node, "D"))
            if fault in (BLANK, DUPLICATE):
                continue
            for edit, more, new in (("K", KEEP, role), ("R", REROLE, "u"), ("R", REROLE, "a")):
                if place in _NEXT.get(new, ()):
                    options[_NEXT[new][place]].append((cost + more + extra, node, edit))
        at = [best(o) for o in options]
    at = inserted(at)
    cost, node = best([(*at[k], "") for k in (START, ASSISTANT) if at[k]])
    return cost, audits.text(node)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _python_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.slice(at, 256).columns), strict=True) for b in batches for at in range(0, len(b), 256))


_COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
_PLAN = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string())])
_PLAN_DDL = f"conv_id long, {', '.join(f'{name} long' for name in _COUNTS)}, audit string"


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of turns in order (conv_id, turn, role letter, fault, digest): counts and audit of each conversation."""

    def plans() -> Iterator[tuple]:
        for conv_id, turns in groupby(_python_rows(batches), key=lambda row: row[0]):
            counts = dict.fromkeys(_COUNTS, 0)
            numbers = [None, None, 0]  # first, last, how many

            def judged(turns: Iterable[tuple] = turns, counts: dict[str, int] = counts, numbers: list = numbers) -> Iterator[tuple[str, str | None]]:
                seen, before = set(), None
                for _, turn, role, fault, digest in turns:
                    if turn is not None and turn != numbers[1]:
                        numbers[:] = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
                    fault = DUPLICATE if digest in seen and fault != BLANK else fault
                    seen.add(digest)
                    if fault:
                        counts[fault] += 1
                    counts["illegal"] += before is not None and before + role not in ("su", "ua", "au")
                    before = role
                    yield role, fault

            counts["cost"], audit = cheapest_edits(judged())
            if numbers[2]:
                counts["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2]
            yield conv_id, *counts.values(), audit

    return _batches(plans(), _PLAN)


def _known(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of (conv_id, turn, role, text), and the cheapest audit that repairs it.

    `gaps` counts the missing turn numbers, `illegal` the neighbours whose roles may not
    follow each other; a turn counts under its first fault: blank, duplicate (role and text
    occurred before) or truncated (doesn't end in . ! or ?). Turns without a number come
    first, and turns with the same number are ordered by role and text. Nulls count as empty
    texts, a turn without a role can't be kept as it is, and all rows without a conv_id
    are one conversation. Other columns are ignored.
    """
    filled = r"[^\x20\x09-\x0D]"
    fault = F.when(~F.col("text").rlike(filled), BLANK).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    digest = F.unhex(F.md5(F.concat_ws("\n", F.length("role").cast("string"), "role", "text")))
    ordered = _known(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), fault.alias("fault"), digest.alias("digest")).mapInArrow(_plans, _PLAN_DDL)


def _behind_plans(turns: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its turns in order: (conv_id, plan, role, text)."""
    plans = repair_plans(turns)
    heads = plans.select("conv_id", F.struct(*plans.columns[1:]).alias("plan"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    both = _known(turns).unionByName(heads, allowMissingColumns=True).withColumn("after", F.col("plan").isNull())
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "after", "turn", "role", "text").select("conv_id", "plan", "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, Iterator[tuple[str, str, str]]]]:
    """Each conversation's id, plan, and turns after repair (edit, role, text), to be read in this order."""

    def repair(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        before = ""
        for edit in audit:
            _, _, role, text = next(turns) if edit != "I" else (None, None, "", "")
            if edit == "D":
                continue
            role = role if edit == "K" else ROLES["a" if before == "u" else "u"]
            before = role[:1]
            yield edit, role, text

    for conv_id, rows in groupby(_python_rows(batches), key=lambda row: row[0]):
        plan = next(rows)[1]
        yield conv_id, plan, repair(plan["audit"], rows)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text, edit), turns numbered from 0 without gaps.

    Nulls, ties and repeated rows are handled as in `repair_plans`.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((c, n, role, text, edit) for c, _, turns in _repaired(batches) for n, (edit, role, text) in enumerate(turns)), schema)

    return _behind_plans(turns).mapInArrow(rows, "conv_id long, turn long, role string, text string, edit string")


def _digest(turns: Iterable[tuple[str, str, str]]) -> str:
    digest = hashlib.sha256()
    for n, (_, role, text) in enumerate(turns):
        digest.update(f"{chr(10) * (n > 0)}{role}:{text}".encode())
    return digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """`repair_plans` with a digest of each repaired conversation, its turns written as lines of role:text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((c, *plan.values(), _digest(turns)) for c, plan, turns in _repaired(batches)), _PLAN.append(pa.field("repaired_sha256", pa.string())))

    return _behind_plans(turns).mapInArrow(rows, f"{_PLAN_DDL}, repaired_sha256 string")
