"""Mixing sources to target weights, with built-in functions only.

Each source is to give a share of the mix.  A share above the source's size
takes whole documents again, up to a limit.  What remains after full rounds is
taken by a threshold on a hash of the doc_id: words are summed by source and
leading hash bits, the bucket in which the sum passes the budget is refined by
its next bits, and at the end a plain comparison picks the documents.  Nothing
is sorted but the few sums of each source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import keys_for_join, stored
from pitchlake.llm.text import word_count

BITS = 12
LEVELS = 3


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with the ``target`` words of each.

    Weights go to sources in code point order, null last, and start over when
    they run out.  All targets add up to ``share`` times all words; a target
    stops at ``repeats`` times its source's size and the others take the excess
    by weight.  That is one water level: with sources in order of limit over
    weight, it is the highest of the levels that hold if all before are full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    limited = sources.withColumn("weight", weight).withColumn("limit", (repeats * F.col("source_size")).cast("double"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    full = F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit")
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (limited.withColumn("level", (total - full) / open_weight).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target")))


def _prefix(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS * level)


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` (key, budget) with the hash prefix below which a source's documents add up to its budget."""
    now = budgets.select("key", "budget", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        inside = sized if level == 1 else sized.withColumn("prefix", _prefix(level - 1)).join(keys_for_join(now.select("key", "prefix")), ["key", "prefix"])
        sums = inside.groupBy("key", _prefix(level).alias("next")).agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("key").orderBy("next"))
        sums = sums.select("key", "next", "words", (so_far - F.col("words")).alias("before"))
        crossed = (sums.join(now.select("key", "budget"), "key").where("before <= budget and budget < before + words")
                   .select("key", F.col("next").alias("prefix"), (F.col("budget") - F.col("before")).alias("budget"), "words"))
        now = stored(crossed)
    # the last bucket holds one document as a rule: it is taken if that comes nearer to the budget
    return now.select("key", (F.col("prefix") + F.when(2 * F.col("budget") >= F.col("words"), 1).otherwise(0)).alias("below"))


def _key() -> Column:
    """The source as a key that is never null: a letter before the name, another one alone for no name."""
    return F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("n"))


def _times() -> Column:
    """How often the mix takes a document, from the plan's columns and the hash of the doc_id."""
    return (F.col("rounds") + F.when(_prefix(LEVELS) < F.col("below"), 1).otherwise(0)).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
                  .select("doc_id", "size", F.col("source").cast("string").alias("source"), _key().alias("key"), F.xxhash64("doc_id").alias("hash")))


def _plan(sized: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """One row per source: key, source_size, target, full rounds, and the hash prefix below which documents count once more."""
    if share > repeats:
        raise ValueError("the mix can't be larger than all sources at their limits")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, repeats).withColumn("key", _key()).drop("source")
                     .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)))
    budgets = targets.select("key", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"))
    return stored(targets.join(_thresholds(sized, budgets), "key", "left"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    ``size`` counts words (null text: 0); ``taken`` counts the words that the
    mix takes, as whole documents up to ``repeats`` times.  Rows that repeat a
    doc_id are taken alike.  A source without words has the target 0.  Other
    columns are ignored.
    """
    sized = _sized(docs)
    return sized.join(keys_for_join(_plan(sized, weights, share, repeats)), "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it, with all its columns."""
    plan = keys_for_join(_plan(_sized(docs), weights, share, repeats).select("key", "rounds", "below"))
    rows = docs.select(F.struct("*").alias("row"), _key().alias("key"), F.xxhash64(F.col("doc_id").cast("long")).alias("hash"))
    return rows.join(plan, "key").select("row", F.explode(F.array_repeat(F.lit(0), _times()))).select("row.*")
