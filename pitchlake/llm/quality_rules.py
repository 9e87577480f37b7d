"""Quality rules whose limits are found by an isolation forest.

Each text is summed up by a few counts: characters in words, signs, repeated
lines and repeated runs of words.  Texts that are too short or mostly
repetition fail outright.  The others are judged by how unusual their counts
are together: random splits cut an odd text off after few steps, so a short mean
path through many random trees marks it.  How short is too short is set by
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored
from pitchlake.llm.text import AS_WRITTEN, mix, slices, span_hashes, word_spans

SIGNS = "#*$%&|<>"
FEWEST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED = 30  # of 100 words

TREES = 200
ROWS_PER_TREE = 256
# Of 1000 good documents, the forest may reject so many.
GOOD_LOST = 5
SCORE_STEPS = 10_000

IS_SIGN = np.zeros(256, bool)
IS_SIGN[[ord(c) for c in SIGNS]] = True
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true ``marks`` between neighbouring ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in windows of WINDOW_WORDS found at least twice in it."""
    if len(words) < WINDOW_WORDS:
        return np.zeros(len(first) - 1, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = len(words) - WINDOW_WORDS + 1
    windows = text[:n].astype(np.uint64)  # windows of different texts differ
    for k in range(WINDOW_WORDS):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + words[k:n + k]
    windows = mix(windows)
    inside = np.flatnonzero(text[:n] == text[WINDOW_WORDS - 1:])
    order = inside[np.argsort(windows[inside])]
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.union1d(order[1:][same], order[:-1][same])
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW_WORDS, -1)
    return _sums(np.cumsum(covered[:-1]) > 0, first)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in slices(batch["text"]):
            starts, ends, first = word_spans(data, offsets)
            words = span_hashes(data, starts, ends, AS_WRITTEN)
            in_words = np.zeros(len(data) + 1, np.int64)
            in_words[starts], in_words[ends] = 1, in_words[ends] - 1
            in_words[starts[1:][starts[1:] == ends[:-1]]] = 0  # a text that begins right where the last one ends
            letters = (np.cumsum(in_words[:-1]) > 0) & ((data & 0xC0) != 0x80)
            counts = (np.diff(first), _sums(letters, offsets), _sums(IS_SIGN[data], offsets),
                      [_repeated_lines(t) for t in batch["text"][rows].to_pylist()], _repeated_words(words, first))
            yield pa.RecordBatch.from_arrays([batch["doc_id"][rows], *[pa.array(c, pa.int64()) for c in counts]], ["doc_id", *STATISTICS])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for every row of ``docs`` (doc_id, text).

    Null counts as an empty text; rows that repeat are counted again; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed)


def _features() -> list[Column]:
    """What the forest looks at: rates per word, so length alone makes no text odd; rounded, so neither does one repeated line."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.col("word_chars") / words, F.col("n_symbols") / words,
            F.round(20 * F.col("n_dup_lines") / words), F.round(5 * F.col("n_repeat_words") / words)]


@dataclass
class Forest:
    """Random trees as arrays (trees x nodes); node n has the children 2n + 1 and 2n + 2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray  # the expected length of a path that ends here, 0 where it goes on
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 for every row: about 0.5 and less for usual rows, more for odd ones."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, split, path in zip(self.feature, self.split, self.path):
            at = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                at = np.where(path[at] > 0, at, 2 * at + 1 + (x[rows, feature[at]] >= split[at]))
            total += path[at]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _mean_path(n: int) -> float:
    """Mean steps of a failed search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, trees: int = TREES, seed: int = 7) -> Forest:
    """A forest over ``x``, which is dealt out to the trees in turn."""
    trees = max(1, min(trees, len(x) // 2))
    depth = int(np.ceil(np.log2(ROWS_PER_TREE)))
    random = np.random.default_rng(seed)
    size = 2 ** (depth + 1) - 1
    feature, split, path = np.zeros((trees, size), np.int64), np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        todo = [(0, 0, x[t::trees])]
        while todo:
            node, steps, rows = todo.pop()
            low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(x.shape[1]),) * 2
            differing = np.flatnonzero(high > low)
            if steps == depth or not len(differing):
                path[t, node] = max(steps + _mean_path(len(rows)), 1e-9)
                continue
            f = random.choice(differing)
            feature[t, node], split[t, node] = f, high[f] - random.uniform(0, high[f] - low[f])  # above the lowest: both sides get rows
            right = rows[:, f] >= split[t, node]
            todo += [(2 * node + 1, steps + 1, rows[~right]), (2 * node + 2, steps + 1, rows[right])]
    return Forest(feature, split, path, max(_mean_path(-(-len(x) // trees)), 1.0))


def train_forest(statistics: DataFrame) -> Forest | None:
    """A forest over TREES x ROWS_PER_TREE documents that pass the plain rules; None if there are none.

    The documents are drawn by a hash of their counts and doc_id, so reruns agree.
    """
    passed, most = statistics.where("not base_failed"), TREES * ROWS_PER_TREE
    drawn = F.xxhash64("doc_id", *STATISTICS)
    # twice as many as needed, so that tasks send few rows to the final choice
    share = min(1.0, 2 * most / max(1, passed.count()))
    rows = (passed.where(F.pmod(drawn, F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))
            .orderBy(drawn).select(*_features()).limit(most).toPandas())
    return grow_forest(rows.to_numpy(float)) if len(rows) else None


def score_documents(statistics: DataFrame, forest: Forest) -> DataFrame:
    """``statistics`` with ``anomaly``, 0 to 1."""
    model = statistics.sparkSession.sparkContext.broadcast(forest)
    score = F.pandas_udf(lambda *x: pd.Series(model.value.scores(np.column_stack(x))), "double")
    return statistics.withColumn("anomaly", score(*_features()))


def highest_anomaly(scored: DataFrame, labels: DataFrame) -> float:
    """The score above which documents go, from all labelled documents that pass the plain rules.

    Of the scores that lose at most GOOD_LOST in 1000 good documents, the one that
    removes the largest share of bad ones beyond the share of good ones lost.
    ``labels`` has doc_id and quality.  Without good or bad documents, all stay.
    """
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    step = F.ceil(F.col("anomaly") * SCORE_STEPS).cast("int").alias("step")
    counts = scored.where("not base_failed").join(labels, "doc_id").groupBy(step).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas().sort_values("step")
    if not counts["good"].sum() or not counts["bad"].sum():
        return 1.0
    good, bad = (1 - counts[c].cumsum() / counts[c].sum() for c in ("good", "bad"))  # shares above each step
    gain = (bad - good).where(good <= GOOD_LOST / 1000)
    return float(counts["step"][gain.idxmax()]) / SCORE_STEPS


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``rule_statistics`` of ``docs`` with ``anomaly`` and ``kept``: passed by the plain rules and by the forest.

    Rows that repeat get the same verdict.  Without documents the result is empty.
    """
    statistics = stored(rule_statistics(docs))
    forest = train_forest(statistics)
    if forest is None:
        return statistics.withColumns({"anomaly": F.lit(None).cast("double"), "kept": F.lit(False)})
    scored = stored(score_documents(statistics, forest))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= highest_anomaly(scored, labels)))
