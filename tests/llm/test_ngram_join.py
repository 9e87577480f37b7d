from __future__ import annotations

import random
import re

from pitchlake.llm.ngram_join import near_duplicates


def brute(rows, words=5, percent=75):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(words, r, share):
    out = list(words)
    for _ in range(max(1, int(share * len(out)))):
        out[r.randrange(len(out))] = f"x{r.randrange(10**6)}"
    return out


def test_components_equal_all_pairs(spark, documents_of, prose):
    r = random.Random(3)
    rows, passage = [], prose(99, 60)
    for base in range(40):
        words = prose(base, r.choice([1, 3, 5, 6, 9, 14, 30, 64, 130, 400]))
        rows.append(" ".join(words))
        for _ in range(r.randrange(6)):
            words = edited(words, r, r.choice([0.004, 0.01, 0.03, 0.06]))  # later copies drift away: chains of links
            rows.append(" ".join(words) if r.random() < 0.8 else "\n".join(words).upper())
    rows += [" ".join(prose(500 + k, 20 + 4 * k) + passage) for k in range(25)]
    rows += [None, "", " \n\t ", "one", "One ", "two words", "Été été", "été été", "same text here", "same text here"]
    rows = [(3 * k - 50, t) for k, t in enumerate(rows)]
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicates(documents_of(rows)).collect()}
    assert found == brute(rows)


def test_large_group_of_near_copies(spark, documents_of, prose):
    r, base = random.Random(5), prose(1, 150)
    rows = [(k, " ".join(edited(base, r, 0.01))) for k in range(600)] + [(1000, " ".join(prose(2, 150)))]
    found = near_duplicates(documents_of(rows)).collect()
    assert {x.component_id for x in found if x.doc_id < 1000} == {0}
    assert [x.component_id for x in found if x.doc_id == 1000] == [1000]


def test_empty_table_and_repeated_rows(spark, documents_of):
    assert near_duplicates(documents_of([(1, "a")]).where("false")).count() == 0
    found = near_duplicates(documents_of([(4, "a b c"), (4, "a b c"), (None, "a b c"), (2, "A  b\nc")])).collect()
    assert sorted((x.doc_id or 0, x.n_shingles, x.component_id or 0) for x in found) == [(0, 1, 0), (2, 1, 2), (4, 1, 2), (4, 1, 2)]
