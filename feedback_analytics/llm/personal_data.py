"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text stops only at anchors: at-signs, plus signs,
digits, URL schemes and cue words such as `token` or `IBAN`. At each anchor a
small parser expands to the boundaries of the item and validates it (address
parts, digit counts, check digits). Text between anchors is never looked at
twice.

Kinds, in the order of results: email, ip, card and phone; then login (a URL
that carries a user name and password), secret (a long key after a cue word)
and iban (a bank account with valid check digits).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "iban")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:\"'<>]+:[^\s/@\"'<>]+@[A-Za-z0-9.-]+[A-Za-z0-9]")
_SECRET = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9_+/-]{20,})")
_IBAN = re.compile(r"[\s:=#]{0,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_CUES = ("token", "secret", "password", "api_key", "apikey", "api-key", "access_key")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in "@+0123456789":
        found.add_word(anchor, ("digit" if anchor.isdigit() else anchor, 1))
    found.add_word("://", ("login", 3))
    for cue in _CUES:
        for word in (cue, cue.upper(), cue.capitalize()):
            found.add_word(word, ("secret", len(word)))
    found.add_word("IBAN", ("iban", 4))
    found.make_automaton()
    return found


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def valid_iban(account: str) -> bool:
    moved = account.replace(" ", "")
    moved = moved[4:] + moved[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_spans(text: str, anchors: ahocorasick.Automaton) -> dict[str, list[Span]]:
    """The spans of each kind, in code points, end exclusive; those of a kind never overlap."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start

    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at and "0" <= text[at - 1] <= "9":
                continue  # inside a run of digits that was tried at its start
            if at >= free["ip"] and (m := _IP.match(text, at)):
                free["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    spans["ip"].append(m.span())
            if at >= free["card"] and (m := _CARD.match(text, at)):
                free["card"] = m.end()
                if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                    spans["card"].append(m.span())
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                free["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                free["phone"] = m.end()
                if 8 <= len(_digits(m[0])) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "login":
            start = at
            while start > max(free["login"], at - 12) and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _LOGIN.match(text, at)):
                free["login"] = m.end()
                spans["login"].append((start, m.end()))
        elif anchor == "secret":
            if at >= free["secret"] and (m := _SECRET.match(text, last + 1)) and any("0" <= c <= "9" for c in m[1]):
                free["secret"] = m.end()
                spans["secret"].append(m.span(1))
        elif at >= free["iban"] and (m := _IBAN.match(text, last + 1)) and valid_iban(m[1]):
            free["iban"] = m.end()
            spans["iban"].append(m.span(1))
    return spans


def joined(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _automaton()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            spans = find_spans(text.as_py() or "", anchors)
            base = hashlib.sha256(joined(spans, BASE_KINDS).encode()).hexdigest()
            rows.append((doc_id.as_py(), *(len(spans[k]) for k in BASE_KINDS), base, joined(spans, KINDS)))
        columns = [list(c) for c in zip(*rows, strict=True)] or [[] for _ in range(7)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 5 + [pa.string()] * 2, strict=True)],
            ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"],
        )


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): counts of the base kinds, a digest of their spans, and all spans as `kind:start:end`.

    Null and empty texts have no spans. Every row gives a row, also where ids
    repeat or are null. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _automaton()
    for batch in batches:
        texts = []
        for value in batch.column(1):
            text = value.as_py()
            found = sorted((s, e, k) for k, spans in find_spans(text or "", anchors).items() for s, e in spans)
            kept, at = [], 0
            for start, end, kind in found:
                if start >= at:
                    kept += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            texts.append("".join(kept) + text[at:] if found else text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document, with each span replaced by its kind in brackets."""
    return docs.select("doc_id", "text").mapInArrow(_mask, "doc_id long, text string")
