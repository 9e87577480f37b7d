"""The filter audit against a direct run of every order over small invented documents."""

from __future__ import annotations

import re
from itertools import permutations

from pitchlake.llm.filter_audit import COUNTS, audit_filters, document_failures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text: str) -> set[str]:
    words = WORD.findall(text)
    out = set()
    if len(words) < 100:
        out.add("A")
    if 100 * len(set(words)) < 80 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
        out.add("C")
    if re.search(r"[#$%&*|]", text):
        out.add("D")
    return out


def run_all_orders(docs, labels) -> dict:
    """Every document through every order, one after another."""
    docs = [(i, text or "", lang or "") for i, text, lang in docs]
    fails = [failed(text) | ({"E"} if any(j < i and other == text for j, other, _ in docs) else set()) for i, text, _ in docs]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    out = {}
    for part in {lang for _, _, lang in docs}:
        rows = [(i, f) for (i, _, lang), f in zip(docs, fails) if lang == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                before = left
                left = [r for r in left if r not in gone]
                out[part, order, step] = [
                    len(left), len(gone), sum(name in f for _, f in rows) - sum(name in f for _, f in before),
                    sum(f == {name} for _, f in rows), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for name in "ABCDE":
            share = sum(v[1] for (p, order, step), v in out.items() if p == part and order[step - 1] == name)
            for (p, order, step), v in out.items():
                if p == part and order[step - 1] == name:
                    v.append(share)
    return out


def test_counts_equal_a_run_of_every_order(spark, prose):
    long, other = " ".join(prose(1, 150, 100_000)), " ".join(prose(2, 120, 100_000))
    texts = [long, long, other, other + " #", "w w w", None, "", " ".join(["again"] * 200), long.upper(), long.upper() + " |", "SHORT &", long]
    docs = [(i * 3 % 13, text, (None, "en", "de")[i % 3]) for i, text in enumerate(texts)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 13, 2)] + [(3, None, None), (9, 1, None)]
    frame = spark.createDataFrame([(*d, "x", True) for d in docs], "doc_id long, text string, lang string, part string, good boolean")
    rows = audit_filters(document_failures(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert len(rows) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in rows} == run_all_orders(docs, labels)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (2, "a", "en")], "doc_id long, text string, lang string")
    rows = document_failures(docs, spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")).collect()
    assert sorted((r.E, bool(r.good), bool(r.toxic)) for r in rows) == [(False, False, False), (False, True, True), (False, True, True), (True, False, False)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(document_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
