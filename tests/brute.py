"""Plain-Python versions of the jobs, written straight from their rules.

They run row by row on pandas frames and serve as the brute-force side of
the comparisons in the tests.  They share no code with the library.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict

if hasattr(sys, "set_int_max_str_digits"):
    sys.set_int_max_str_digits(0)

INT_RE = re.compile(r"[+-]?[0-9]+")


def parse_csv(text: str) -> list[list[str]]:
    """Records of a CSV text by a character-by-character state machine."""
    if text.startswith("﻿"):
        text = text[1:]
    out = []
    i, n = 0, len(text)

    def field_ends(j):
        return j >= n or text[j] == "," or text[j] == "\n" or (text[j] == "\r" and j + 1 < n and text[j + 1] == "\n")

    while i < n:
        start = i
        fields = []
        while True:
            buf = []
            if i < n and text[i] == '"':
                i += 1
                while i < n:
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                        else:
                            i += 1
                            break
                    else:
                        buf.append(text[i])
                        i += 1
            while not field_ends(i):
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        end = i
        if i < n and text[i] == "\n":
            i += 1
        elif i < n and text[i] == "\r":
            i += 2
        if end > start:
            out.append(fields)
    return out


def file_records(content: bytes) -> list[list[str]]:
    return parse_csv(bytes(content).decode("utf-8", "replace"))


def header_map(header, fields) -> dict:
    m = {}
    for p in range(min(len(header), len(fields))):
        m[header[p]] = fields[p]
    return m


def strict_int(s):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v <= 2**31 - 1 else None


def split_full(name):
    if name is None:
        return None
    pieces = name.rstrip(" ").split(" ")
    return (pieces[0], pieces[1]) if len(pieces) >= 2 else None


def decode(m):
    name, age_text = m.get("name"), m.get("age")
    age = strict_int(age_text)
    if "name" not in m:
        err = "missing_name"
    elif "age" not in m:
        err = "missing_age"
    elif age is None:
        err = "bad_age"
    else:
        err = None
    return name, age, err


def outcomes(landed) -> list[dict]:
    """Every data record of every file with its person or error."""
    rows = []
    for r in landed.itertuples(index=False):
        recs = file_records(r.content)
        if not recs:
            continue
        header = recs[0]
        for no, fields in enumerate(recs[1:], start=1):
            m = header_map(header, fields)
            name, age, err = decode(m)
            first = last = None
            if err is None:
                parts = split_full(name)
                if parts is None:
                    err = "bad_name"
                else:
                    first, last = parts
            rows.append(
                dict(
                    folder=r.folder,
                    file_id=r.file_id,
                    file_name=r.file_name,
                    landed_at=r.landed_at,
                    record_no=no,
                    fields=fields,
                    name=name,
                    age=age,
                    error=err,
                    first_name=first,
                    last_name=last,
                )
            )
    return rows


def people_rows(landed) -> Counter:
    return Counter(
        (o["folder"], o["file_id"], o["file_name"], o["record_no"], o["first_name"], o["last_name"], o["age"])
        for o in outcomes(landed)
        if o["error"] is None
    )


def running_products(groups: dict) -> set:
    """{(key, n, product)} for {key: [values in order]} (None skipped)."""
    out = set()
    for k, vals in groups.items():
        acc, n = 1, 0
        out.add((k, 0, "1"))
        for v in vals:
            if v is None:
                continue
            n += 1
            acc *= v
            out.add((k, n, str(acc)))
    return out


def factor_groups(factors) -> dict:
    g = defaultdict(list)
    rows = factors[["series_id", "seq_no", "factor"]].astype(object).where(factors.notna(), None)
    for s, q, f in sorted(
        rows.itertuples(index=False, name=None),
        key=lambda t: (t[0], t[1], -(2**70) if t[2] is None else t[2]),
    ):
        g[s].append(None if f is None else int(f))
    return g


def late_rows(factors) -> Counter:
    """Rows with an earlier-arriving row of the same series that has a
    greater (seq_no, factor)."""
    by = defaultdict(list)
    for s, q, f, at in factors[["series_id", "seq_no", "factor", "arrived_at"]].itertuples(index=False, name=None):
        if f is None or (isinstance(f, float) and math.isnan(f)):
            continue
        by[s].append((at, int(q), int(f)))
    out = Counter()
    for s, rows in by.items():
        rows.sort()
        best = None
        i = 0
        while i < len(rows):
            j = i
            while j < len(rows) and rows[j][0] == rows[i][0]:
                j += 1
            for at, q, f in rows[i:j]:
                if best is not None and best > (q, f):
                    out[(s, q, f, at)] += 1
            gmax = max((q, f) for _, q, f in rows[i:j])
            best = gmax if best is None or gmax > best else best
            i = j
    return out
