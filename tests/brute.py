"""Plain-Python reading of landed CSV files, used to check the Spark parsing.

It reads the lines table with pandas and parses each file with the standard
library's ``csv`` module, one file at a time, following the same rules:
header binding by name, dotted-name renames, null tokens, count and date
rules, and quarantine of bad lines.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

import pandas as pd

from pitchlake import schema as S

RENAMES = S.DOTTED_HEADER_RENAMES
NULLS = set(S.NULL_TOKENS)
TYPES = dict(S.MATCH_FIELDS)


def _fields(text: str) -> list[str]:
    return next(csv.reader([text])) if text else [""]


def _clean(line: str, first: bool) -> str:
    text = line.rstrip("\r")
    return text[1:] if first and text.startswith("\ufeff") else text


def _count(cell):
    """Whole numbers, optionally written with a zero fraction ('3' or '3.0')."""
    if cell is None:
        return None, False
    whole = re.fullmatch(r"\s*([+-]?[0-9]+)(\.0+)?\s*", cell)
    if not whole or not -(2**31) <= int(whole.group(1)) <= 2**31 - 1:
        return None, True
    return int(whole.group(1)), False


def _double(cell):
    if cell is None:
        return None
    try:
        return float(cell)
    except ValueError:
        return None


def _date(cell):
    if cell is None:
        return None
    for fmt in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            return dt.datetime.strptime(cell, fmt).date()
        except ValueError:
            pass
    return None


def parse(folder: str):
    """(accepted rows, quarantined (file, line_no), headers by file, per-file stats)."""
    lines = pd.read_parquet(f"{folder}/landing_lines.parquet")
    accepted, quarantined, headers, stats = [], [], {}, {}
    for name, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        texts = [(int(n), _clean(t, int(n) == 1)) for n, t in zip(g["line_no"], g["line"])]
        header = _fields(dict(texts).get(1, ""))
        headers[name] = header
        blank = sum(1 for n, t in texts if n > 1 and t == "")
        st = {"n_lines": len(texts), "blank": blank, "loaded": 0, "quarantined": 0,
              "landed_at": g["landed_at"].min()}
        stats[name] = st
        if not name.endswith(".csv"):
            continue
        renamed = [RENAMES.get(h, h) for h in header]
        for n, t in texts:
            if n == 1 or t == "":
                continue
            fields = _fields(t)
            if len(fields) != len(renamed):
                quarantined.append((name, n))
                st["quarantined"] += 1
                continue
            cells = {k: (None if v in NULLS else v) for k, v in zip(renamed, fields)}
            row, bad = [name, n], False
            for col, dtype in S.MATCH_FIELDS:
                cell = cells.get(col)
                kind = dtype.simpleString()
                if kind == "int":
                    value, is_bad = _count(cell)
                    bad = bad or is_bad
                elif kind == "double":
                    value = _double(cell)
                elif kind == "date":
                    value = _date(cell)
                else:
                    value = cell
                row.append(value)
            row += [cells.get(c) for c in S.EXTRA_TEXT_COLUMNS]
            if bad:
                quarantined.append((name, n))
                st["quarantined"] += 1
            else:
                accepted.append(tuple(row))
                st["loaded"] += 1
    return accepted, quarantined, headers, stats
