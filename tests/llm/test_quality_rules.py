"""Rule statistics against plain Python, and the forest on invented documents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pitchlake.llm.language_id import held_out
from pitchlake.llm.quality_rules import STATISTICS, grow_forest, judge_documents, rule_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def test_statistics_equal_plain_counts(spark, documents_of):
    r = random.Random(3)
    pieces = ["a", "A", "é", "ñandú", "#x", "\n", " ", "\t", "\r\n", "\x0b", " ", "漢字", "😀|", "a b c d e f g h", "\na b\n", "<", "$$"]
    texts = ["".join(r.choice(pieces) for _ in range(r.choice([0, 1, 5, 80, 400]))) for _ in range(150)]
    texts += [None, "", " \n ", "one", "w " * 200_000, ("x y z q\n" * 3), "A b c d e f g h a b c d e f g h"]
    found = {row.doc_id: tuple(row[c] for c in STATISTICS) for row in rule_statistics(documents_of(list(enumerate(texts)))).collect()}
    assert found == {i: counted(t) for i, t in enumerate(texts)}


def test_odd_rows_have_short_paths():
    x = np.random.default_rng(0).normal(size=(4000, 3))
    x[:20] += 9
    scores = grow_forest(x).scores(x)
    assert scores[:20].min() > np.quantile(scores[20:], 0.999)


def test_forest_without_differing_rows():
    assert len(set(grow_forest(np.ones((50, 2))).scores(np.ones((9, 2))))) == 1


def test_rejects_bad_documents_that_no_label_shows(spark, data_root):
    """Labels of a part of the documents set the limit; the others tell how good it is."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    out = held_out(F.col("doc_id"))
    rows = judge_documents(docs, labels.where(~out)).where("not base_failed").join(labels.where(out), "doc_id").collect()
    bad, good = ([row.kept for row in rows if row.quality == q] for q in (0, 1))
    assert np.mean(bad) < 0.15 and np.mean(good) > 0.98


def test_few_documents(spark, documents_of):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert judge_documents(documents_of([]).where("false"), labels).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = judge_documents(documents_of([(1, None), (1, None), (2, text), (3, "short")]), labels).collect()
    assert sorted((r.doc_id, r.kept) for r in rows) == [(1, False), (1, False), (2, True), (3, False)]
