"""How filters that run one after another hide each other's work.

A document leaves at the first filter it fails, so what a filter removes depends
on the filters before it.  The audit runs every order of the filters at once.
Documents are first summed up by the set of filters they fail.  For set m and
order o, the step that removes a document is the minimum over filters f of
mask[m, f] + position[o, f]: a min-plus product of the mask matrix (0 where the
set has the filter, out of reach elsewhere) and the inverse permutations.
Scattering the counts of the sets to those steps gives every figure.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored
from pitchlake.llm.text import WORD_PATTERN

SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = FILTERS = ("A", "B", "C", "D", "E")
FEWEST_WORDS = 100
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """For each filter that looks at one text alone, whether ``text`` fails it.

    Too few words; fewer than 80 distinct words in 100; more than 10 capitals
    A-Z in 100 characters; any of the signs # $ % & * |.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    return {SHORT: F.size(words) < FEWEST_WORDS,
            REPETITIVE: 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            SHOUTING: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
            SYMBOLS: text.rlike("[#$%&*|]")}


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, A, B, C, D, E, good, toxic) for every row of ``docs`` (doc_id, text, lang).

    ``part`` is the language.  E holds for a text that a row with a smaller
    doc_id has too, so rows that repeat a whole document fail it together or not
    at all, and so do rows without a doc_id.  ``labels`` has doc_id, quality and toxic;
    a document is good or toxic if any of its labels says so.  A null text counts as
    empty, a null language as the empty string.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), *[fails.alias(name) for name, fails in text_failures(text).items()])
    docs = stored(docs)
    # joined by doc_id and digest, so a text that very many documents share makes no large group
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (docs.join(first, ["doc_id", "digest"], "left").join(labels, "doc_id", "left")
            .select("part", SHORT, REPETITIVE, SHOUTING, SYMBOLS, (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias(COPY), "good", "toxic"))


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes each row of ``fails`` (rows x filters); the number of filters if none does."""
    n = fails.shape[1]
    positions = np.argsort(orders, axis=1)  # the inverse permutations
    masks = np.where(fails, 0, n)
    return np.minimum(n, (masks[:, None, :] + positions[None, :, :]).min(axis=2))


def _audit(sets: pd.DataFrame, filters: Sequence[str]) -> pd.DataFrame:
    """Counts for all orders and steps of one part, from its sets of failed filters."""
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    fails = sets[list(filters)].to_numpy(bool)
    steps = removal_steps(fails, orders)
    order = np.broadcast_to(np.arange(len(orders)), steps.shape)

    def scattered(weights: pd.Series) -> np.ndarray:
        out = np.zeros((len(orders), n + 1), np.int64)
        np.add.at(out, (order, steps), weights.to_numpy(np.int64)[:, None])
        return out[:, :n]

    rows = sets["rows"].to_numpy(np.int64)
    removed = scattered(sets["rows"])
    late = fails[:, orders] & (steps[:, :, None] < np.arange(n))  # fails the filter of this step, but went earlier
    alone = rows @ (fails & (fails.sum(axis=1, keepdims=True) == 1))
    shares = np.zeros(n, np.int64)
    np.add.at(shares, orders, removed)
    counts = (rows.sum() - removed.cumsum(axis=1), removed, np.tensordot(rows, late, 1), alone[orders],
              scattered(sets["good"]), scattered(sets["toxic"]), shares[orders])
    return pd.DataFrame({
        "part": sets["part"].iloc[0], "filter_order": np.repeat(["".join(filters[f] for f in o) for o in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)), **{name: c.ravel() for name, c in zip(COUNTS, counts)}})


def audit_filters(failures: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every order of ``filters`` keeps and removes at each step, per part.

    ``failures`` has ``part``, a boolean column for each filter, and the booleans
    ``good`` and ``toxic``; null counts as false.  One row per part, order and step with
    the rows kept after it, removed by it, redundant (failing its filter, but gone
    before), failing its filter only, good and toxic ones among the removed, and
    ``shapley``: all that its filter removes, summed over all orders.  The number of orders
    is the factorial of the number of filters.  Without rows the result is empty.
    """
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in filters]
    sets = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), *flags).agg(
        F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return sets.groupBy("part").applyInPandas(lambda group: _audit(group, filters), schema)
