"""A plain-Python reading of landed feed lines, used as the brute-force
reference for the Spark feed jobs."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

from starforge.schemas import STAGING_COLUMNS, STAGING_NAMES

TYPES = dict(STAGING_COLUMNS)
NUMERIC = [n for n, t in STAGING_COLUMNS if t != "string"]
BOUNDS = {"bigint": 2 ** 63, "int": 2 ** 31}


def to_int(text, type_name):
    if text is None:
        return None
    s = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    lim = BOUNDS[type_name]
    return v if -lim <= v < lim else None


def split(text):
    if text == "":
        return [None]
    fields = next(csv.reader([text]))
    return [f if f != "" else None for f in fields]


def read(lines):
    """lines: iterable of (source_file, line_no, landed_at, line)."""
    files = defaultdict(list)
    for f, n, t, line in lines:
        files[f].append((n, t, line))
    staged, aside, audit = [], [], {}
    for f, rows in files.items():
        rows.sort()
        text = {n: (line[:-1] if line.endswith("\r") else line) for n, _, line in rows}
        header_text = text.get(1)
        header = split(header_text) if header_text is not None else []
        ok = len(header) == 12 and sorted(h or "" for h in header) == sorted(STAGING_NAMES)
        counts = dict(lines=0, blank=0, staged=0, aside=0, dates=[])
        for n, t, line in rows:
            counts["lines"] += 1
            tx = text[n]
            if tx == "":
                counts["blank"] += 1
                continue
            if not ok:
                aside.append((f, n, "bad_header", line))
                counts["aside"] += 1
                continue
            if n == 1:
                continue
            if tx == header_text:
                aside.append((f, n, "repeated_header", line))
                counts["aside"] += 1
                continue
            fields = split(tx)
            if len(fields) != 12:
                aside.append((f, n, "field_count", line))
                counts["aside"] += 1
                continue
            values = dict(zip(header, fields))
            typed = []
            bad = False
            for name in STAGING_NAMES:
                v = values[name]
                if TYPES[name] == "string":
                    typed.append(v)
                else:
                    c = to_int(v, TYPES[name])
                    bad = bad or (v is not None and c is None)
                    typed.append(c)
            staged.append((f, *typed))
            counts["staged"] += 1
            if values["Date_ID"] is not None:
                counts["dates"].append(values["Date_ID"])
            if bad:
                aside.append((f, n, "bad_number", line))
                counts["aside"] += 1
        dates = counts["dates"]
        audit[f] = (counts["lines"], counts["blank"], counts["staged"], counts["aside"],
                    min(dates) if dates else None, max(dates) if dates else None)
    return staged, aside, audit
