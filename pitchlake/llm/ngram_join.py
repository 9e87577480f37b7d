"""Near-duplicate documents: a similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage.  The join is exact and never lists the pairs of a group:

1. A set is folded into a parity sketch: its hashes toggle bits, so the Hamming
   distance of two sketches never exceeds the size of the sets' symmetric
   difference.  Sets of similar size share a band, and a band cuts its sketches
   into a few times as many blocks.
2. Linked sets differ in at most ``d`` elements, each of which spoils one block.
   If every set shows its ``d + 1`` first non-empty blocks, in one order for
   all sets, a linked pair shows at least one equal block (pigeonhole).  The
   order puts rare blocks first, so passages that many documents quote are
   rarely shown.
   A shown block carries its lateness: how many elements come before it, less the
   set's share of ``d``.  All that comes before the first equal block differs, so
   two sets can't link where their latenesses add up to more than zero.
3. Among the sets that show a block, each is compared with the earliest one, which
   has the least of its own, and with the few just before it.  So a group of copies
   becomes one component after a few comparisons for each member, even if many of
   its pairs are just too far apart.
4. Components that share a block and may still link are compared next.  The sets
   of the smaller one visit the larger one, whose sketches a task holds; only pairs
   that the sketches allow come out, and their whole shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.components import connected_components
from pitchlake.llm.tables import keys_for_join, stored
from pitchlake.llm.text import mix, shingle_sets, slices

WORDS = 5
PERCENT = 75
CELLS = 1 << 20
RUN = 1 << 21
NEIGHBOURS = 1
LEAST_BITS = 256
HELD_BYTES = 16 << 20
GUESTS = 100_000
# A shown block is one number: 48 bits of hash, then its lateness plus this.
ON_TIME = (1 << 15) - 1


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _bands(sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Twice (rows, band, most differing elements): every set's own band, then the next for sets near its end."""
    own = np.frexp(np.maximum(sizes, 1).astype(np.float64))[1].astype(np.int64) - 1
    for rows, band in ((sizes > 0, own), ((sizes > 0) & (100 * sizes >= percent << (own + 1)), own + 1)):
        rows = np.flatnonzero(rows)
        n, band = sizes[rows], band[rows]
        other = np.minimum(100 * n // percent, (2 << band) - 1)
        yield rows, band, (100 - percent) * (n + other) // (100 + percent)


def _blocks(sets: np.ndarray, at: np.ndarray, rows: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every non-empty sketch block of ``rows``: a hash of its bit pattern, its parity; and the offsets of the rows."""
    n = at[rows + 1] - at[rows]
    ends = np.cumsum(n)
    first = ends - n
    take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[rows] - first, n)
    own = sets[take]
    # a band of 2**b to 2**(b+1) elements has 2**(b+6) blocks: the leading bits choose the block
    block = own >> np.repeat(58 - band, n).astype(np.uint64)
    new = np.ones(len(own), bool)
    new[1:] = block[1:] != block[:-1]
    new[first] = True
    starts = np.flatnonzero(new)
    pattern = np.bitwise_xor.reduceat(mix(own), starts) if len(starts) else own
    offsets = np.searchsorted(starts, np.append(first, len(own)))
    hashes = mix(pattern + np.repeat(band, np.diff(offsets)).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    return hashes, np.diff(np.append(starts, len(own))) & 1, offsets


def _set_ids(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets, dtype=np.uint64)])
    return mix(total[at[1:]] - total[at[:-1]] + np.uint64(1))


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch["text"]):
                sets, at = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][rows], "n_shingles": np.diff(at),
                                                  "set_id": _signed(_set_ids(sets, at))})
    return run


def _frequencies(words: int, percent: int):
    """Counts, by hash cell, of blocks that occur again within a run of about two million."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, waiting, held = np.zeros(CELLS, np.int64), [], 0

        def count() -> None:
            blocks = np.concatenate(waiting) if waiting else np.zeros(0, np.uint64)
            blocks.sort()
            again = blocks[1:][blocks[1:] == blocks[:-1]]
            np.add.at(cells, (again % np.uint64(CELLS)).astype(np.int64), 1)
            waiting.clear()

        for batch in batches:
            for _, data, offsets in slices(batch["text"]):
                sets, at = shingle_sets(data, offsets, words)
                for rows, band, _ in _bands(np.diff(at), percent):
                    waiting.append(_blocks(sets, at, rows, band)[0])
                    held += len(waiting[-1])
                if held >= RUN:
                    count()
                    held = 0
        count()
        used = np.flatnonzero(cells)
        for start in range(0, len(used), 1 << 16):
            part = used[start:start + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"cell": part.astype(np.int32), "n": cells[part]})
    return run


def _shown_blocks(words: int, percent: int, frequency):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = frequency.value

        def first(tokens: np.ndarray, odd: np.ndarray, most: int, n: int, band: int) -> np.ndarray:
            order = (rank[(tokens % np.uint64(CELLS)).astype(np.int64)] << np.uint64(40)) | (tokens >> np.uint64(24))
            shown = np.argpartition(order, most - 1)[:most] if len(tokens) > most else np.arange(len(tokens))
            shown = shown[np.argsort(order[shown])]
            # Different patterns in one block differ in at least as many elements as the two have odd parities.
            before = np.cumsum(odd[shown]) - odd[shown]
            late = ((100 + percent) * before - (100 - percent) * n) * 256 >> band
            return (tokens[shown] & np.uint64(0xFFFFFFFFFFFF0000)) | (late + ON_TIME).astype(np.uint64)

        for batch in batches:
            for _, data, offsets in slices(batch["text"]):
                sets, at = shingle_sets(data, offsets, words)
                ids = _set_ids(sets, at)
                keys, owners = [], []
                for rows, band, differing in _bands(np.diff(at), percent):
                    blocks, odd, to = _blocks(sets, at, rows, band)
                    for r, b, d, x, y in zip(rows.tolist(), band.tolist(), differing.tolist(), to[:-1].tolist(), to[1:].tolist()):
                        own = sets[at[r]:at[r + 1]]
                        shown = [first(blocks[x:y], odd[x:y], d + 1, len(own), b)]
                        if y - x <= d:  # too few blocks for the pigeonhole: single elements do
                            shown.append(first(mix(own + np.uint64(b + 1)), np.ones(len(own), np.int64), d + 1, len(own), b))
                        for s in shown:
                            keys.append(s)
                            owners.append((ids[r], len(s)))
                if keys:
                    yield pa.RecordBatch.from_pydict({
                        "block": _signed(np.concatenate(keys)),
                        "set_id": _signed(np.repeat(np.array([o for o, _ in owners], np.uint64), [n for _, n in owners]))})
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by block and set: each further set of a block with the block's first set, and those of it and the sets just before that may link.

    Where the latenesses rule a link out, the set itself stands in.
    """
    blocks, sets, heads, firsts = (np.zeros(0, np.int64) for _ in range(4))
    for batch in batches:
        held = len(blocks)
        blocks, sets = (np.concatenate([old, batch[c].to_numpy()]) for old, c in ((blocks, "block"), (sets, "set_id")))
        new = np.ones(len(blocks), bool)
        new[1:] = (blocks[1:] != blocks[:-1]) | (sets[1:] != sets[:-1])
        new[:held] = True
        blocks, sets = blocks[new], sets[new]
        hashes, at = blocks >> 16, np.arange(len(blocks))
        first = np.ones(len(blocks), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        late = (blocks & 0xFFFF) - ON_TIME
        start = np.maximum.accumulate(np.where(first, at, 0))
        known = heads, firsts
        heads, firsts = sets[start], late[start]
        if held:  # the rows held back know their heads, and so do the rows of the block that they end in
            for now, before in zip((heads, firsts), known):
                now[:held] = before
                now[held:][hashes[held:] == hashes[held - 1]] = before[-1]
        keep = (at >= held) & (sets != heads)
        if keep.any():
            out = {"block": blocks[keep], "member": sets[keep], "head": heads[keep], "near_0": np.where(late + firsts <= 0, heads, sets)[keep]}
            for k in range(1, NEIGHBOURS + 1):
                near = sets.copy()
                near[k:] = np.where((hashes[k:] == hashes[:-k]) & (late[k:] + late[:-k] <= 0), sets[:-k], near[k:])
                out[f"near_{k}"] = near[keep]
            yield pa.RecordBatch.from_pydict(out)
        blocks, sets, heads, firsts = (x[-NEIGHBOURS:] for x in (blocks, sets, heads, firsts))


def _sketch(own: np.ndarray) -> bytes:
    """Bits toggled by the elements of a set, at least two bits for each element."""
    bits = LEAST_BITS << max(0, (2 * len(own) - 1) // LEAST_BITS).bit_length()
    return np.packbits((np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def _each_set(words: int, column: str, encode):
    """(set_id, n, ``column``) for every text, the column being a set as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch["text"]):
                sets, at = shingle_sets(data, offsets, words)
                coded = [encode(sets[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_pydict({"set_id": _signed(_set_ids(sets, at)), "n": np.diff(at), column: pa.array(coded, pa.binary())})
    return run


def _sketches_allow(x: np.ndarray, y: np.ndarray, n: int, percent: int) -> bool:
    """False if two sketches differ in more bits than linked sets with ``n`` elements in all may differ in elements."""
    if len(x) != len(y):  # the longer one folds onto the shorter
        x, y = (np.bitwise_xor.reduce(v.reshape(-1, min(len(x), len(y))), axis=0) for v in (x, y))
    return (100 + percent) * int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) <= (100 - percent) * n


def _sets_link(x: np.ndarray, y: np.ndarray, n: int, percent: int) -> bool:
    both = np.concatenate([x, y])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (n - common)


def _pairs_where(test, column: str, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            keep = pa.array([test(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), k, percent)
                             for x, y, k in zip(batch[f"{column}_a"], batch[f"{column}_b"], n.tolist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])
    return run


class _Hosts:
    """Sketches of sets that visitors are compared with, as one matrix for each length and number of bits compared."""

    def __init__(self) -> None:
        self.added: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        self.made: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, set_id: int, n: int, sketch: np.ndarray) -> None:
        self.added.setdefault(len(sketch), []).append((set_id, n, sketch))

    def _matrix(self, length: int, folded: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if (length, folded) not in self.made:
            ids, n, sketches = zip(*self.added[length])
            matrix = np.bitwise_xor.reduce(np.stack(sketches).reshape(len(ids), -1, folded), axis=1)
            self.made[length, folded] = np.array(ids, np.int64), np.array(n, np.int64), matrix
        return self.made[length, folded]

    def like(self, n: int, sketch: np.ndarray, percent: int) -> np.ndarray:
        """Sets that may link with one of ``n`` elements; a longer sketch folds onto a shorter one."""
        found = []
        for length in self.added:
            folded = min(length, len(sketch))
            ids, sizes, matrix = self._matrix(length, folded)
            differing = np.bitwise_count(matrix ^ np.bitwise_xor.reduce(sketch.reshape(-1, folded), axis=0)).sum(axis=1, dtype=np.int64)
            found.append(ids[((100 + percent) * differing <= (100 - percent) * (n + sizes)) & (100 * n >= percent * sizes) & (100 * sizes >= percent * n)])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _visits(percent: int):
    """Likely pairs from rows sorted by place, hosts before guests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, hosts = None, _Hosts()
        for batch in batches:
            a, b = [], []
            places = zip(*(batch[c].to_pylist() for c in ("host", "lot", "chunk")))
            for at, guest, set_id, n, sketch in zip(places, *(batch[c].to_pylist() for c in ("guest", "set_id", "n")), batch["sketch"]):
                if at != place:
                    place, hosts = at, _Hosts()
                own = np.frombuffer(sketch.as_buffer(), np.uint64)
                if guest:
                    like = hosts.like(n, own, percent)
                    a.append(np.full(len(like), set_id, np.int64))
                    b.append(like)
                else:
                    hosts.add(set_id, n, own)
            if a:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def _with_sides(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``n_shingles`` is the number of distinct shingles of ``words`` words; a text
    of fewer words is one shingle.  ``component_id`` is the smallest doc_id that
    links of at least ``percent`` per cent similarity reach.  Null texts and
    texts without words have no shingles and stand alone; rows without a doc_id
    link nothing and have no component.  Other columns are ignored.  Sets are
    told apart by 64-bit hashes.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summary = stored(docs.mapInArrow(_summaries(words), "doc_id long, n_shingles long, set_id long"))
    first = stored(summary.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))

    counted = docs.mapInArrow(_frequencies(words, percent), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    rank = np.zeros(CELLS, np.uint64)  # at most CELLS rows, whatever the input
    for cell, n in counted.collect():
        rank[cell] = min(n, (1 << 24) - 1)
    frequency = spark.sparkContext.broadcast(rank)

    near = [f"near_{k}" for k in range(NEIGHBOURS + 1)]
    meetings = stored(docs.where("doc_id is not null").mapInArrow(_shown_blocks(words, percent, frequency), "block long, set_id long")
                      .repartition(F.shiftright("block", 16)).sortWithinPartitions("block", "set_id")
                      .mapInArrow(_meetings, ", ".join(f"{c} long" for c in ("block", "member", "head", *near))))

    def encoded(pairs: DataFrame, sides: tuple[str, str], column: str, encode) -> DataFrame:
        """The sets on either side of ``pairs``, read again from one document each."""
        ids = pairs.select(F.explode(F.array(*sides)).alias("set_id")).distinct().join(first, "set_id").select("doc_id").distinct()
        return (docs.join(keys_for_join(stored(ids)), "doc_id", "left_semi")
                .mapInArrow(_each_set(words, column, encode), f"set_id long, n long, {column} binary").dropDuplicates(["set_id"]))

    sketches = stored(encoded(meetings, ("member", "head"), "sketch", _sketch))

    def linked(likely: DataFrame) -> DataFrame:
        """Those of the pairs that link by their whole sets."""
        sets = encoded(likely, ("a", "b"), "shingles", np.ndarray.tobytes)
        return stored(_with_sides(likely, sets, "n", "shingles").mapInArrow(_pairs_where(_sets_link, "shingles", percent), "a long, b long"))

    met = meetings.select(F.col("member").alias("a"), F.explode(F.array(*near)).alias("b")).where("a <> b").distinct()
    sized = (_with_sides(met, sketches, "n", "sketch")
             .where((100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))))
    links = linked(stored(sized.mapInArrow(_pairs_where(_sketches_allow, "sketch", percent), "a long, b long")))
    joined = stored(connected_components(links))

    members = stored(sketches.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    more = linked(stored(_likely_pairs(_components_apart(meetings, joined), members, percent)))
    if not more.isEmpty():
        joined = stored(connected_components(links.unionByName(more)))

    known = first.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = known.select("set_id", "component").join(least, "component").select("set_id", "component_id")
    return summary.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _components_apart(meetings: DataFrame, joined: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of components, or sets without one, whose sets share a block early enough to link."""
    met = meetings.select(F.shiftright("block", 16).alias("block"), (F.col("block").bitwiseAND(0xFFFF) - ON_TIME).alias("late"), "member", "head")
    crowded = met.groupBy("block").count().where(F.col("count") > NEIGHBOURS + 1).select("block")  # in others all have been compared
    named = met.join(crowded, "block", "left_semi")
    for side in ("member", "head"):
        named = (named.join(keys_for_join(joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in"))), side, "left")
                 .withColumn(f"{side}_in", F.coalesce(f"{side}_in", side)))
    parts = stored(named.groupBy("block", F.col("member_in").alias("part"), (F.col("member_in") != F.col("head_in")).alias("odd")).agg(F.min("late").alias("late")))
    odd = parts.where("odd").select("block", F.col("late").alias("late_a"), F.col("part").alias("a"))  # all have been compared with the head
    pairs = odd.join(parts.select("block", F.col("late").alias("late_b"), F.col("part").alias("b")), "block").where("a <> b and late_a + late_b <= 0")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _likely_pairs(components: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets from paired ``components`` that their sketches allow to link.

    The sets of the smaller component are guests of the larger one.  A component
    with many sketches is held in chunks, and many guests come in lots.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum(F.octet_length("sketch")).alias("bytes"))
    for side in ("a", "b"):
        components = components.join(sizes.select(F.col("component").alias(side), F.struct("sets", F.col(side).alias("component"), "bytes").alias(f"{side}_size")), side)
    smaller, larger = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    visits = stored(components.select(smaller.alias("guests"), larger.alias("hosts")).select(
        F.col("guests.component").alias("component"), F.col("guests.sets").alias("guests"),
        F.col("hosts.component").alias("host"), F.col("hosts.bytes").alias("bytes")))
    held = visits.groupBy("host").agg(F.ceil(F.sum("guests") / GUESTS).alias("lots"), F.ceil(F.max("bytes") / HELD_BYTES).alias("chunks"))

    def dealt(n: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(n))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    hosts = members.withColumnRenamed("component", "host").join(held, "host").select(
        "host", every("lots").alias("lot"), dealt("chunks").alias("chunk"), F.lit(False).alias("guest"), "set_id", "n", "sketch")
    guests = visits.select("component", "host").join(held, "host").join(members, "component").select(
        "host", dealt("lots").alias("lot"), every("chunks").alias("chunk"), F.lit(True).alias("guest"), "set_id", "n", "sketch")
    place = ["host", "lot", "chunk"]
    return (hosts.unionByName(guests).repartition(*place).sortWithinPartitions(*place, "guest")
            .mapInArrow(_visits(percent), "a long, b long"))
