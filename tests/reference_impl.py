"""Plain-Python statements of the cleaning and scoring rules, for brute-force checks."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_EVEN, Decimal, getcontext

import numpy as np

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A", "#NA"}
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
getcontext().prec = 60
WS = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def clean_text(v):
    return None if v is None or v in NULL_TOKENS else v


def parse_number(v):
    if v is None or v in NULL_TOKENS:
        return None
    t = WS.sub("", v)
    return float(t) if NUMBER.match(t) else None


def half_even(x: float, d: int) -> float:
    return float(np.rint(x * 10.0**d) / 10.0**d)


def _missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def sentiment(text, lexicon: dict):
    """(polarity, subjectivity, label) of a text under the lexicon rules."""
    t = "" if text is None or text in NULL_TOKENS else text
    toks = re.findall(r"[a-z]+(?:'[a-z]+)?", t.lower())
    ps, ss = [], []
    for i, tok in enumerate(toks):
        e = lexicon.get(tok)
        if not e or e["kind"] != "word":
            continue
        p, s = e["polarity"], e["subjectivity"]
        prev1 = lexicon.get(toks[i - 1]) if i >= 1 else None
        prev2 = lexicon.get(toks[i - 2]) if i >= 2 else None
        if prev1 and prev1["kind"] == "intensifier":
            f = 1.0 if _missing(prev1["intensity"]) else prev1["intensity"]
            p = None if _missing(p) else max(-1.0, min(1.0, p * f))
            s = None if _missing(s) else max(0.0, min(1.0, s * f))
            neg = bool(prev2 and prev2["kind"] == "negator")
        else:
            neg = bool(prev1 and prev1["kind"] == "negator")
        if neg and not _missing(p):
            p = p * -0.5
        ps.append(p)
        ss.append(s)
    # Exact means: each score as its shortest decimal, summed without error.
    dp = [Decimal(repr(x)) for x in ps if not _missing(x)]
    ds = [Decimal(repr(x)) for x in ss if not _missing(x)]
    mp = sum(dp) / len(dp) if dp else Decimal(0)
    ms = sum(ds) / len(ds) if ds else Decimal(0)
    label = "Positive" if mp > Decimal("0.05") else "Negative" if mp < Decimal("-0.05") else "Neutral"
    q = Decimal("0.0001")
    return (
        float(mp.quantize(q, rounding=ROUND_HALF_EVEN)),
        float(ms.quantize(q, rounding=ROUND_HALF_EVEN)),
        label,
    )


def signal_tokens(text):
    return re.findall(r"[a-z]{3,}", ("" if text is None else text).lower())


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)
