"""Straightforward Python statement of the identifier rules, for checking the Spark jobs.

Marks every character inside a match of any rule, then turns each maximal
run of marked characters into one ``[REDACTED]``.
"""

from __future__ import annotations

import re

NB, NA = r"(?<![0-9])", r"(?![0-9])"
RULES = {
    "ssn": NB + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + NA,
    "phone": NB + r"(?:\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|\+1 [0-9]{3} [0-9]{3} [0-9]{4})" + NA,
    "ip_address": NB + r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + NA,
    "date": NB + r"(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})" + NA,
    "email": r"\S*@\S*",
}


def count(text: str | None, kind: str) -> int:
    return 0 if text is None else len(re.findall(RULES[kind], text))


def redact(text: str | None, names=()) -> str | None:
    if text is None:
        return None
    marked = [False] * len(text)
    patterns = list(RULES.values())
    for name in names:
        if name and name.strip():
            patterns.append(r"(?<![^\W_])(?i:" + re.escape(name) + r")(?![^\W_])")
    for p in patterns:
        for m in re.finditer(p, text):
            for i in range(m.start(), m.end()):
                marked[i] = True
    out, i = [], 0
    while i < len(text):
        if marked[i]:
            while i < len(text) and marked[i]:
                i += 1
            out.append("[REDACTED]")
        else:
            out.append(text[i])
            i += 1
    return "".join(out)
