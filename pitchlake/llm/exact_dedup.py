"""Exact duplicates among documents that arrive in immutable snapshots.

Every snapshot is summed up once: distinct text digests, and a static binary
fuse filter over them, cut into shards of bounded size.  Later arrivals are
screened by the filters, and only digests that a filter lets through look into
the exact buckets, where whole texts are compared byte for byte.  Duplicates
inside one snapshot are found by grouping its own digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import keys_for_join, stored
from pitchlake.llm.text import mix

SHARD_KEYS = 200_000
FILTER_SCHEMA = "shard long, snapshot int, seed long, segment long, segments long, cells binary"


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three cells in neighbouring segments, and a 16-bit fingerprint, for every key."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    slots = np.stack([first, (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inside),
                      (first + np.uint64(2 * segment)) ^ (h & inside)]).astype(np.int64)
    return slots, ((h ^ (h >> np.uint64(32))) & np.uint64(0xFFFF)).astype(np.uint16)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """A binary fuse filter (seed, segment length, segments, cells) over distinct 64-bit ``keys``.

    Keys are peeled in rounds: a cell that one key alone uses settles that key.
    The cells are then filled in the opposite order.
    """
    n = max(2, len(keys))
    segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
    segments = max(1, int(np.ceil(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) / segment)) - 2)
    seed = 0
    while True:
        seed += 1
        slots, prints = _slots(keys, seed, segment, segments)
        size = segment * (segments + 2)
        users = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        order, left = [], len(keys)
        alone = np.flatnonzero(users == 1)
        while len(alone):
            peeled, where = np.unique(owner[alone], return_index=True)
            order.append((peeled, alone[where]))
            left -= len(peeled)
            touched = slots[:, peeled]
            for row in touched:
                np.subtract.at(users, row, 1)
                np.bitwise_xor.at(owner, row, peeled)
            touched = np.unique(touched)
            alone = touched[users[touched] == 1]
        if not left:
            break
    cells = np.zeros(size, np.uint16)
    for peeled, cell in reversed(order):
        a, b, c = slots[:, peeled]
        cells[cell] = prints[peeled] ^ cells[a] ^ cells[b] ^ cells[c]
    return seed, segment, segments, cells


def passes_filter(keys: np.ndarray, seed: int, segment: int, segments: int, cells: np.ndarray) -> np.ndarray:
    """True for every key the filter was built on, and for about one other key in 65,536."""
    (a, b, c), prints = _slots(keys, seed, segment, segments)
    return (cells[a] ^ cells[b] ^ cells[c]) == prints


def _filter_of(group: pd.DataFrame) -> pd.DataFrame:
    seed, segment, segments, cells = build_filter(np.unique(group["key"].to_numpy().view(np.uint64)))
    return pd.DataFrame({"shard": group["shard"].iloc[:1], "snapshot": group["snapshot"].iloc[:1], "seed": seed,
                         "segment": segment, "segments": segments, "cells": [cells.tobytes()]})


def _screen(arrivals: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Keys that the filter of an earlier snapshot lets through."""
    found = []
    for snapshot, group in arrivals.groupby("snapshot"):
        keys = group["key"].to_numpy()
        for f in filters[filters["snapshot"] < snapshot].itertuples():
            found.append(keys[passes_filter(keys.view(np.uint64), f.seed, f.segment, f.segments, np.frombuffer(f.cells, np.uint16))])
    return pd.DataFrame({"key": np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)})


def arrival_halves(docs: DataFrame) -> Column:
    """0 for the earlier half of the doc_ids, 1 for the later: a stored snapshot and a new batch."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5, 1000)).first()[0]
    return F.when(F.col("doc_id") > F.lit(middle), 1).otherwise(0)


def exact_duplicates(docs: DataFrame, snapshot: Column) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    ``snapshot`` is a small number per row, higher for later arrivals; it sets
    what is screened against what and never changes the result.  Rows with the
    same text, null being the empty text, form a group; the largest doc_id of
    the group stays.  Rows that repeat the doc_id and text of a kept row are the
    same document and count as kept.  Other columns are ignored.  Two
    different texts with one SHA-256 digest would stop the job.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), snapshot.cast("int").alias("snapshot"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rows = stored(docs.select("doc_id", "snapshot", digest))
    register = stored(rows.groupBy("snapshot", "digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
                      .withColumn("key", F.xxhash64("digest")))

    shards = register.count() // SHARD_KEYS + 1
    keys = register.select("snapshot", "key", F.pmod("key", F.lit(shards)).alias("shard"))
    filters = keys.groupBy("shard", "snapshot").applyInPandas(_filter_of, FILTER_SCHEMA)
    screened = keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(_screen, "key long")

    suspects = register.join(screened, "key", "left_semi").select("digest").unionByName(register.where("n > 1").select("digest"))
    suspects = stored(suspects.distinct())
    texts = (docs.select("doc_id", "text", digest).join(keys_for_join(suspects), "digest", "left_semi")
             .groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")))
    groups = texts.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts")).where("group_size > 1")
    groups = stored(groups.select("digest", "group_size", F.when(F.col("texts") == 1, F.col("keep_id")).otherwise(
        F.raise_error(F.lit("two different texts have one SHA-256 digest"))).alias("keep_id")))
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
