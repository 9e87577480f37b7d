from __future__ import annotations

from collections import defaultdict

import pytest

from pitchlake.llm.mixing import mix_sources, mixed_documents


def targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Shares by weight, reshared until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    out, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > repeats * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in free}
        for s in over:
            out[s] = repeats * sizes[s]
            left -= out[s]
        free -= over
    return out


def test_sources_come_near_their_targets(documents_of):
    sources = ["b", "a", None, "", "Z", "é"]
    rows = [(k, " ".join(["w"] * (k * 7 % 40)), "en", sources[min(k % 11, 5)]) for k in range(3000)]
    rows += [(-1, None, "en", "a"), (-2, "", None, "only empty")]
    docs = documents_of(rows)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and {tuple(x) for x in found} == {tuple(x) for x in mix_sources(docs).collect()}
    source, sizes, taken, target = {r[0]: r[3] for r in rows}, defaultdict(int), defaultdict(int), {}
    for x in found:
        s = source[x.doc_id]
        sizes[s] += x.size
        taken[s] += x.taken
        target[s] = x.target
        assert x.taken in (0, x.size, 2 * x.size)
    for s, expected in targets(sizes).items():
        assert target[s] == pytest.approx(expected)
        assert abs(taken[s] - expected) <= 40
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((x.text or "").split()) for x in mixed.collect()) == sum(taken.values())


def test_odd_tables(documents_of):
    docs = documents_of([(1, None, None, None), (2, None, None, "x")])
    assert [tuple(x)[1:] for x in mix_sources(docs).collect()] == [(0, 0, 0.0, 0)] * 2
    assert mix_sources(docs.where("false")).count() == 0 and mixed_documents(docs.where("false")).count() == 0
