"""Words and shingles of text columns, hashed in numpy on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Functions take the bytes of many
texts at once (``data``) with the offsets that separate them, so one call
serves a whole Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
CODE = np.arange(1, 257, dtype=np.uint64)
CODE[ord("A"):ord("Z") + 1] += np.uint64(32)
AS_WRITTEN = np.arange(1, 257, dtype=np.uint64)

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _TABLES or len(_TABLES["power"]) < n:
        n = max(n, PIECE)
        tables = {"power": _powers(BASE, n), "inverse": _powers(pow(BASE, -1, 1 << 64), n)}
        if n > PIECE:  # one very long word: not worth keeping
            return tables["power"], tables["inverse"]
        _TABLES.update(tables)
    return _TABLES["power"], _TABLES["inverse"]


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a string column in runs of about ``max_bytes``: (rows, bytes, offsets); null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield slice(at, to), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the number of the first word (one entry more than texts)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    blank = SPACE[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, blank[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, blank[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~blank & before)
    ends = np.flatnonzero(~blank & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = CODE) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, lower-cased unless ``code`` is AS_WRITTEN; spans are in order and apart."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE - 1, "right")))
        piece = data[low:ends[to - 1]]
        power, inverse = _tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(code[piece] * power[:len(piece)], out=total[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (total[e] - total[s]) * inverse[s]
        at = to
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words per text, ascending, with the offsets of the texts.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    count = np.diff(first)
    made = np.where(count >= size, count - size + 1, (count > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(made)])
    out = np.empty(at[-1], np.uint64)
    step = np.uint64(0xD6E8FEB86659FD93)
    for n in range(1, size):
        texts = np.flatnonzero(count == n)
        h = np.full(len(texts), n, np.uint64)
        for k in range(n):
            h = h * step + words[first[texts] + k]
        out[at[texts]] = h
    whole = np.flatnonzero(count >= size)
    if len(whole):
        h = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            h *= step
            h += words[k:len(words) - size + 1 + k]
        inside = np.repeat(first[whole] - at[whole], made[whole])
        place = np.repeat(at[whole], made[whole]) + _counting(made[whole])
        out[place] = h[place + inside]
    out = mix(out)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[at[:-1][made > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return out[new], kept[at]


def _counting(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... n-1 for every n of ``lengths``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
