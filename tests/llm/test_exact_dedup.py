from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from pitchlake.llm.exact_dedup import arrival_halves, build_filter, exact_duplicates, passes_filter


def test_filter_knows_its_keys_and_few_others():
    r = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 100, 20_000):
        keys = np.unique(r.integers(0, 1 << 63, n, dtype=np.uint64))
        seed, segment, segments, cells = build_filter(keys)
        assert passes_filter(keys, seed, segment, segments, cells).all()
        other = r.integers(1 << 63, (1 << 64) - 1, 50_000, dtype=np.uint64)
        assert passes_filter(other, seed, segment, segments, cells).mean() < 0.001


def test_groups_equal_grouping_by_text(documents_of):
    texts = ["a", "a ", "A", None, "", "b" * 50_000, "b" * 50_000, "a", "é", "é", *(f"t{k % 7}" for k in range(60))]
    rows = [(3 * k - 20, t) for k, t in enumerate(texts)]
    docs = documents_of(rows)
    for snapshot in (arrival_halves(docs), F.lit(0), F.pmod("doc_id", F.lit(4))):
        found = {x.doc_id: tuple(x)[1:] for x in exact_duplicates(docs, snapshot).collect()}
        for i, text in rows:
            group = [j for j, t in rows if (t or "") == (text or "")]
            assert found[i] == (max(group), len(group), i == max(group), hashlib.sha256((text or "").encode()).hexdigest())
    empty = docs.where("false")
    assert exact_duplicates(empty, arrival_halves(empty)).count() == 0
