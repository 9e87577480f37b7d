"""Document fingerprints: which quarter of all buckets each bucket's count falls in.

Triplets of nearby bytes are hashed into buckets and counted.  The digest keeps
two bits a bucket (the quartile of its count) and the text's length on a log
scale.  Texts that share most of their content agree in most buckets; the
bytes of a triplet lie some way apart, so that buckets reflect a text's own
wording more than the letter habits of its language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
GAPS = (5, 11)
# Mean difference of two unrelated quartile codes.
UNRELATED = 1.25
LENGTH_STEPS = 8
# Where rows without a doc_id stand in falling order.
LAST = -(1 << 63)
_TABLES = np.random.default_rng(7).integers(0, 1 << 32, (3, 256), dtype=np.uint32)


def fingerprint(data: bytes) -> np.ndarray:
    """The length code and one quartile code for each bucket; the text is read as a ring, so no text is too short."""
    x = np.frombuffer(data, np.uint8)
    codes = np.zeros(BUCKETS + 1, np.int16)
    if not len(x):
        return codes
    ring = np.concatenate([x, np.resize(x, GAPS[1])])
    h = _TABLES[0][x] + _TABLES[1][ring[GAPS[0]:GAPS[0] + len(x)]] + _TABLES[2][ring[GAPS[1]:]]
    counts = np.bincount((h * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes[0] = min(255, 1 + round(LENGTH_STEPS * np.log2(len(x))))
    codes[1:] = (counts[:, None] > quartiles).sum(axis=1)
    return codes


def digest(codes: np.ndarray) -> str:
    """The fingerprint in hexadecimal: two digits of length, then two bits a bucket."""
    packed = codes[1:].reshape(-1, 4) @ np.array([64, 16, 4, 1])
    return bytes([codes[0], *packed.tolist()]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, down to 0 for texts that differ like unrelated ones or more."""
    apart = np.abs(a - b)
    return max(0.0, 1.0 - float(apart[1:].sum()) / (UNRELATED * BUCKETS) - min(float(apart[0]), 4.0 * LENGTH_STEPS) / (16 * LENGTH_STEPS))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by lot, in falling order of doc_id; every lot ends with a guest, the document that follows it."""
    held = None
    out: list[tuple] = []

    def ready() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
        out.clear()
        return batch

    for batch in batches:
        for lot, guest, doc, text in zip(*(batch[c].to_pylist() for c in ("lot", "guest", "doc_id")), batch["text"]):
            text = text.as_py()
            codes = fingerprint(text.encode())
            if held and held[0] == lot:
                _, before, own, own_codes = held
                edited = edited_text(own, text)
                data = edited.encode()
                changed = own_codes if edited == own else fingerprint(data)
                out.append((before, len(own), hashlib.sha256(data).hexdigest(), digest(own_codes), digest(changed),
                            likeness(own_codes, changed), likeness(own_codes, codes)))
            held = None if guest else (lot, doc, text, codes)
            if len(out) >= 1000:
                yield ready()
    if out:
        yield ready()


def _lots(bounds: np.ndarray, follower: dict[int, int]):
    """The lot of each doc_id, and the lot that it follows as a guest, if it is the first of its own."""
    def run(ids: pd.Series) -> pd.DataFrame:
        lot = len(bounds) - np.searchsorted(bounds, ids.to_numpy(), "left")
        return pd.DataFrame({"lot": lot, "before": ids.map(follower)}).astype({"before": "Int64"})
    return run


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text) and of an edited version of it.

    The edited version ends in the beginning of the next document in falling
    order of doc_id; after the last comes the first.  Null text is empty.  Rows:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the edited text and to the next document).  A
    document alone is its own next.  Rows with one doc_id follow each other by
    text, and those without a doc_id come last; they meet in one task, which holds
    two texts at a time.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("rank", F.coalesce("doc_id", F.lit(LAST)))
    # Neighbours must meet in one task: lots are ranges of doc_id, as many as the session has shuffle partitions.
    lots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("rank", [k / lots for k in range(1, lots)] or [0.5], 100 * lots)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))
    lot_of = F.pandas_udf(_lots(bounds, {}), "lot long, before long")
    tops = docs.select("rank", lot_of("rank").alias("at")).groupBy("at.lot").agg(F.max("rank")).orderBy("lot").collect()  # one row a lot
    follower = {top: tops[k - 1][0] for k, (_, top) in enumerate(tops)}

    placed = docs.withColumn("at", F.pandas_udf(_lots(bounds, follower), "lot long, before long")("rank"))
    own = F.struct(F.col("at.lot").alias("lot"), F.lit(False).alias("guest"))
    guest = F.when(F.col("at.before").isNotNull(), F.struct(F.col("at.before").alias("lot"), F.lit(True).alias("guest")))
    rows = placed.select("rank", "doc_id", "text", F.explode(F.array_compact(F.array(own, guest))).alias("place")).select("place.*", "rank", "doc_id", "text")
    return (rows.repartition(lots, "lot").sortWithinPartitions("lot", "guest", F.desc("rank"), "text")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
