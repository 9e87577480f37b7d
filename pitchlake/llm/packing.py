"""Packing tokenised documents into sequences of a fixed length.

Only lengths matter for packing, and there are no more lengths than tokens in
a sequence.  So the plan is made on a histogram, whatever the number of
documents: first every set of documents that provably dominates all others
with the same member is fixed (Martello and Toth's reduction), then best fit
places the rest, longest first.  The plan says which documents of a length, by
rank, go to which sequences; Spark ranks and places them.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import small_text_batches, stored

SEQUENCE = 2048
KNOWN_BYTES = 48 << 20
LONGEST_KNOWN = 40
RANKED_ROWS = 100_000


def _byte_signs() -> list[str]:
    """The sign that byte-level tokenizers write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Known(dict):
    """Values by key, made by ``make`` when first asked for; long keys and what exceeds KNOWN_BYTES aren't kept."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make, self.held = make, 0

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= LONGEST_KNOWN:
            self.held += len(key) + len(value) + 200  # with what Python adds to two small objects
            if self.held > KNOWN_BYTES:
                self.clear()
            self[key] = value
        return value

    def clear(self) -> None:
        super().clear()
        self.held = 0


class WordEncoder:
    """Token ids of texts as bytes, by a lower-casing byte-level tokenizer that never joins text across white space.

    Words repeat, so each is encoded once and remembered, within bounds.
    Words of plain Latin letters, digits and marks are split here and go
    straight to the tokenizer's merges; all others pass its whole chain.
    """

    # Letters that have one lower-case form and no other composition.
    PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
    SIGNS = _byte_signs()
    made: dict[int, WordEncoder] = {}

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merges = self.tokenizer.model.tokenize
        self.words, self.parts = _Known(self._word), _Known(self._part)

    @classmethod
    def of(cls, tokenizer: str) -> WordEncoder:
        """One encoder for all tasks of a worker process."""
        key = zlib.crc32(tokenizer.encode())
        if key not in cls.made:
            cls.made = {key: cls(tokenizer)}
        return cls.made[key]

    def forget(self) -> None:
        """Free the memory for words; other work may come next in this process."""
        self.words.clear()
        self.parts.clear()

    def _part(self, part: str) -> bytes:
        signs = part if part.isascii() else "".join(map(self.SIGNS.__getitem__, part.encode()))
        return array("I", [t.id for t in self.merges(signs)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.parts[word.lower()]
        if self.PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self.parts.__getitem__, self.PARTS.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, as 32-bit numbers."""
        return [b"".join(map(self.words.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


def _pieces(tokenizer: Broadcast[str], length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer.value)
        width = 4 * length
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"])
            while part := list(islice(rows, 256)):
                out = []
                for (doc, _), ids in zip(part, encoder.encode([t.as_py() or "" for _, t in part])):
                    ids += bytes(4)
                    for k in range(0, len(ids), width):
                        piece = ids[k:k + width]
                        out.append((doc, k // width, k // 4, len(piece) // 4, zlib.crc32(piece)))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.forget()
    return run


class _Plan:
    """Documents left of each length, open sequences by free space, and placements made so far."""

    def __init__(self, counts: dict[int, int], length: int):
        self.length = length
        self.left = {s: n for s, n in counts.items() if n}
        self.used: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []

    def put(self, size: int, first: int, n: int, free: int) -> None:
        """One document of ``size`` into each of ``n`` sequences with ``free`` tokens left."""
        rank = self.used[size]
        self.rows.append((size, rank, rank + n, first, self.length - free))
        self.used[size] = rank + n
        self.left[size] -= n
        if not self.left[size]:
            del self.left[size]

    def new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def fix(self, sizes: tuple[int, ...], n: int) -> None:
        first, free = self.new(n), self.length
        for size in sizes:
            self.put(size, first, n, free)
            free -= size

    def dominating(self, size: int) -> tuple[tuple[int, ...], int] | None:
        """A set with ``size`` that dominates every other set with it, and how often it can be had."""
        rest = self.length - size
        fits = [(s, n - (s == size)) for s, n in sorted(self.left.items()) if s <= rest and n > (s == size)]
        if not fits:
            return (size,), self.left[size]
        largest = fits[-1][0]
        smallest = [s for s, n in fits[:3] for _ in range(min(n, 3))][:3]
        if largest < rest and len(smallest) > 1 and sum(smallest[:2]) <= rest:
            # two more documents fit: the largest must outweigh any such two, and no three may fit
            if len(smallest) > 2 and sum(smallest) <= rest or self._best_two(fits, rest) > largest:
                return None
        n = self.left[size] // 2 if largest == size else min(self.left[size], self.left[largest])
        return (size, largest), n

    @staticmethod
    def _best_two(fits: list[tuple[int, int]], rest: int) -> int:
        best, low, high = 0, 0, len(fits) - 1
        while low <= high:
            total = fits[low][0] + fits[high][0]
            if total > rest or low == high and fits[low][1] < 2:
                high -= 1
            else:
                best, low = max(best, total), low + 1
        return best

    def reduce(self) -> None:
        """Fix dominating sets until none is left."""
        changed = True
        while changed:
            changed = False
            for size in sorted(self.left, reverse=True):
                while size in self.left and (found := self.dominating(size)):
                    self.fix(*found)
                    changed = True

    def best_fit(self) -> None:
        """The rest, longest first, into the fullest sequences that have room."""
        for size in sorted(self.left, reverse=True):
            while n := self.left.get(size, 0):
                free = min((f for f, bins in self.open.items() if f >= size and bins), default=0)
                if free:
                    first, bins = self.open[free].pop()
                else:
                    free, bins = self.length, -(-n // (self.length // size))
                    first = self.new(bins)
                each = min(free // size, n)
                filled = min(bins, n // each)
                for k in range(each):
                    self.put(size, first, filled, free - k * size)
                self.open[free - each * size].append((first, filled))
                if bins > filled:
                    self.open[free].append((first + filled, bins - filled))


def packing_plan(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, from rank, to rank, first sequence, offset): ranks go to sequences one by one."""
    plan = _Plan(counts, length)
    plan.reduce()
    plan.best_fit()
    return plan.rows


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text) with their places in sequences of ``length`` tokens.

    A document is its token ids by the tokenizer file ``tokenizer``, then the
    id 0; null text is empty.  Documents longer than a sequence are cut into
    whole sequences and a rest.  Rows: doc_id, piece, start, length, ids_crc32
    (of the ids as little-endian 32-bit numbers), sequence_id, offset.  Rows
    that repeat a doc_id are packed each on its own.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with open(tokenizer, encoding="utf-8") as file:  # here only: tasks get the text
        text = docs.sparkSession.sparkContext.broadcast(file.read())
    with small_text_batches(docs.sparkSession):
        pieces = stored(docs.mapInArrow(_pieces(text, length), "doc_id long, piece int, start long, length long, ids_crc32 long"))

    # one length may hold most documents: ranks are counted in lots, and each lot starts where the ones before it end
    lots = pieces.count() // RANKED_ROWS + 1
    pieces = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)))
    sizes = stored(pieces.groupBy("length", "lot").agg(F.count("*").alias("n")))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("lot")) - F.col("n")).drop("n")
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}  # at most one row a length

    rows = packing_plan(counts, length)
    plan = docs.sparkSession.createDataFrame(rows, "length long, low long, high long, first long, offset long")
    in_lot = F.row_number().over(Window.partitionBy("length", "lot").orderBy("doc_id", "piece", "start")) - 1
    ranked = (pieces.withColumn("in_lot", in_lot).join(before, ["length", "lot"])
              .withColumn("rank", F.col("in_lot") + F.col("before")))
    # the plan has a few rows for each possible length, so it may be sent to every task
    return (ranked.join(F.broadcast(plan), "length").where("low <= rank and rank < high")
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))
