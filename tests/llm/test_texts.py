"""Page text, fingerprints, languages, model scores, licences and chats on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import fingerprints, language_id, licence_texts, licences, lm_scoring
from pitchlake.llm.chat import render_conversations
from pitchlake.llm.html_extraction import extract_pages, main_text


def test_page_text_is_the_article():
    body = "The quick fox is in the garden and it was not with the dog that you have seen by the river."
    page = f"""<!doctype html><html><head><title>No</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Tom &amp; Co</h1><p><b>{body}<br>More.<p>Short.</p><form><input>Mail</form><div class=ad>Buy</div><p>a&nbsp;b &lt;c></p>
      <section id="comments"><p>{body}</p></section></article><aside>{body}</aside><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == f"Tom & Co\n\n{body} More.\n\nShort.\n\na b <c>"
    assert main_text(f"<div><a href=/a>One</a> <a href=/b>Two</a></div><p>{body}</p><p>Short.</p>") == f"{body}\n\nShort."


def test_drawings_and_wrappers_hide_no_article():
    body = "The quick fox is in the garden and it was not with the dog that you have seen by the river."
    for tag in ("<svg/>", '<svg width="1" />', "<math/>", "<svg width=1><text>no</text></svg>"):
        assert main_text(f"<p>{body}</p>{tag}<p>{body}</p>") == f"{body}\n\n{body}"
    teaser = '<div class="related"><article><p>Read on.</p></article></div>'
    for inner in ("article", "main"):
        assert main_text(f'<div class="layout sidebar-right"><{inner}><p>{body}</p></{inner}><div class="sidebar">{body}</div></div>{teaser}') == body
    assert main_text(f"<article><p>{body}</p></article>{teaser}") == body
    assert main_text(f"<div hidden><article><p>{body}</p></article></div>") == ""


BODY = "The quick fox is in the garden and it was not with the dog that you have seen by the river."


@pytest.mark.parametrize("source", [
    f'<p class="a"">{BODY}', f"<img alt=John's><p>{BODY}", f'<p title="a > b">{BODY}', f'<!--><p>{BODY}<!-- x --!>', f'<div title="my class=ad">{BODY}</div>',
    f'<p>{BODY}</p><a title="never closed>{BODY}</a>'])
def test_tags_are_read_as_browsers_do(source):
    assert main_text(source) == BODY


def test_articles_keep_their_sections_and_links():
    kept = f"""<section id="related-work"><p>{BODY}</p></section><div class="social history">One</div><div id="search-algorithms">Two</div>
      <p><a href=/z>{BODY}</a></p><ul><li><a href=/x>Smith 2001</a></li><li><a href=/y>Jones 2003</a></li></ul>"""
    gone = "".join(f"<div class='{name}'>{BODY}</div>" for name in ("ad", "ad slot-3", "related-posts", "share-buttons", "cookie-notice", "comments", "newsletter signup"))
    assert main_text(f"<article>{kept}{gone}</article>") == f"{BODY}\n\nOne\n\nTwo\n\n{BODY}\n\nSmith 2001\n\nJones 2003"


class ArticleText(HTMLParser):
    """Text of an article by the standard library's parser, for pages with plain markup."""

    def __init__(self, source: str):
        super().__init__()
        self.inside, self.hidden, self.blocks = False, [], [""]
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attributes):
        if tag == "article":
            self.inside = True
        elif self.hidden and tag == self.hidden[0] or tag in ("script", "style", "form", "aside", "nav", "footer") or dict(attributes).get("class") == "ad":
            self.hidden.append(tag)
        if tag == "br":
            self.blocks[-1] += " "
        elif tag not in ("a", "b", "i", "em", "span"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "article"
        if self.hidden and tag == self.hidden[-1]:
            self.hidden.pop()
        if tag not in ("a", "b", "i", "em", "span"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside and not self.hidden:
            self.blocks[-1] += data


def test_page_text_agrees_with_another_parser(spark):
    pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet")
    found = {(x.page_id, x.url): x.text for x in extract_pages(pages).collect()}
    for page in pages.collect():
        blocks = (" ".join(b.split()) for b in ArticleText(page.html or "").blocks)
        assert found[page.page_id, page.url] == "\n\n".join(b for b in blocks if b)


def test_long_page_and_empty_table(spark):
    page = f"<article>{f'<p>{BODY}</p>' * 50_000}</article>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert [x.n_chars for x in extract_pages(pages).collect()] == [50_000 * (len(BODY) + 2) - 2]
    assert extract_pages(pages.where("false")).count() == 0


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "<!--", "<script>x", "</p></div>", "<a href='", "&#xD800;"])
def test_odd_pages_do_not_fail(html):
    assert isinstance(main_text(html), str)


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, "<p>a  b"), (2, "u", None), (1, None, "<p>a  b")], "page_id long, url string, html string")
    assert sorted(tuple(x) for x in extract_pages(pages.withColumn("text", F.lit(1))).na.fill("").collect()) == [(1, "", "a b", 3), (1, "", "a b", 3), (2, "u", "", 0)]


def test_fingerprints_of_neighbours(documents_of, prose):
    rows = [(7 * k - 30, " ".join(prose(k, 5 * k))) for k in range(60)] + [(1000, None), (1001, "é"), (1002, "ab")]
    found = {x.doc_id: x for x in fingerprints.fingerprint_documents(documents_of(rows)).collect()}
    order = sorted(rows, reverse=True)
    for (doc, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following, x = text or "", following or "", found[doc]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (x.n_chars, x.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert x.fingerprint == fingerprints.digest(fingerprints.fingerprint(text.encode()))
        assert x.edited_fingerprint == fingerprints.digest(fingerprints.fingerprint(edited.encode()))
        assert 0 <= x.near_next <= 1 and 0 <= x.near_edited <= 1
    assert len(found) == len(rows)
    one = documents_of([(5, "alone")])
    assert [x.near_next for x in fingerprints.fingerprint_documents(one).collect()] == [1.0]
    assert fingerprints.fingerprint_documents(one.where("false")).count() == 0


def test_fingerprints_of_rows_with_null_and_repeated_ids(documents_of):
    text = {"a": "first text", "b": "second text", "c": "third text"}
    for ids in ((None, None, None), (None, 4, None), (4, 4, 4), (4, 4, -2)):
        found = fingerprints.fingerprint_documents(documents_of(list(zip(ids, text.values())))).collect()
        assert sorted((x.doc_id or 0, x.n_chars) for x in found) == sorted((i or 0, len(t)) for i, t in zip(ids, text.values()))
        assert {x.fingerprint for x in found} == {fingerprints.digest(fingerprints.fingerprint(t.encode())) for t in text.values()}


def test_languages_of_held_out_texts(documents_of):
    r = random.Random(1)
    parts = {"x": ["ba", "bo", "ku", "ri"], "y": ["sch", "ung", "ei", "tz"], None: ["ba", "ung"]}
    rows = [(k, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(30)), lang, "s") for k in range(200) for lang in [r.choice(["x", "y", "y", None])]]
    docs = documents_of(rows + [(900, None, "x", "s"), (901, "12 !!", "x", "s"), (902, "", None, None)])
    small = language_id.Training(updates=150, hidden=6)
    network = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))), small)
    found = {x.doc_id: x for x in language_id.identify_languages(docs, network).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang, _ in rows if lang)
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (900, 901, 902))
    assert language_id.train(docs.where("false"), small) is None
    assert {x.lang_pred for x in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_scores_prefer_texts_like_the_target(spark, documents_of, prose):
    rows = [(k, " ".join(w if k % 2 else w.replace("w", "v") for w in prose(k, 200, 50))) for k in range(40)] + [(100, None), (101, " ")]
    target = spark.createDataFrame([(k,) for k in range(1, 20, 2)], "doc_id long")
    found = {x.doc_id: x for x in lm_scoring.score_documents(documents_of(rows), target).collect()}
    assert min(found[k].score for k in range(21, 40, 2)) > max(found[k].score for k in range(20, 40, 2))
    assert found[100].score is None and found[101].n_words == 0


def test_scores_count_every_word_and_pair_apart(spark, documents_of, monkeypatch):
    """Against counts in dictionaries, with more distinct words than any small table holds, in many blocks."""
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 1 << 20)
    r = random.Random(2)
    # words made up for the test
    texts = {k: [f"w{r.randrange(400_000)}" if r.random() < 0.9 else f"c{r.randrange(20)}" for _ in range(20_000)] for k in range(30)}
    good = range(0, 30, 3)
    found = {x.doc_id: x for x in lm_scoring.score_documents(documents_of([(k, " ".join(t)) for k, t in texts.items()]), spark.createDataFrame([(k,) for k in good], "doc_id long")).collect()}
    vocabulary = len({w for t in texts.values() for w in t})
    for doc in (0, 1):
        for name, ids in (("target_loss", good), ("background_loss", texts)):
            others = [texts[k] for k in ids if k != doc]
            words, pairs = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
            total, loss = sum(words.values()), 0.0
            for before, word in zip([None, *texts[doc]], texts[doc]):
                alone = (1 - lm_scoring.EVEN_WEIGHT) * words[word] / total + lm_scoring.EVEN_WEIGHT / vocabulary
                weight = lm_scoring.PAIR_WEIGHT if words[before] else 0
                loss -= math.log((weight * pairs[before, word] / words[before] if weight else 0) + (1 - weight) * alone)
            assert found[doc][name] == pytest.approx(loss / len(texts[doc]), rel=1e-9)


def test_licences_by_canonical_text(documents_of):
    known = [("A", "You may use this licence.\nNo warranty, 'as is'."), ("B", "Released under B")]
    rows = [(1, "Copyright (c) 2020 Somebody\n\nYOU MAY USE THIS LICENSE -- no warranty as is"), (2, "Some text.\nReleased under \"B\".\nMore."), (3, None), (4, "released under b or c")]
    found = {x.doc_id: (x.whole_text, x.notices) for x in licences.find_licences(documents_of(rows), known).collect()}
    assert found == {1: ("A", ["A"]), 2: (None, ["B"]), 3: (None, []), 4: (None, [])}


def test_full_licences_and_their_paragraphs(documents_of):
    full = {spdx: licence_texts._read(spdx) for spdx in (*licence_texts.FULL_TEXTS, "BSD-2-Clause")}
    full["BSD-3-Clause"] = full["BSD-2-Clause"].replace("THIS SOFTWARE IS PROVIDED", f"3. {licence_texts.NO_ENDORSEMENT}\n\nTHIS SOFTWARE IS PROVIDED")
    names = sorted(full)
    rows = [(k, full[name]) for k, name in enumerate(names)] + [(100 + k, f"Our tool.\n\n{full[name]}\n\nEnjoy.") for k, name in enumerate(names)]
    rows.append((200, "Our tool.\n\n" + licence_texts.MIT_GRANT.replace("\n", "\n\n").replace(" to ", "\nto ") + "\n\nEnjoy."))
    found = {x.doc_id: x for x in licences.find_licences(documents_of(rows)).collect()}
    assert [found[k].whole_text for k in range(len(names))] == names
    assert {name: found[100 + k].notices for k, name in enumerate(names) if name != "BSD-2-Clause"} == {name: [name] for name in names if name != "BSD-2-Clause"}
    assert (found[200].whole_text, found[200].notices) == (None, ["MIT"])


def test_snapshots_collapse_into_the_longest_chat(spark):
    turns = [(1, 1, "user", "hi"), (2, 1, "user", "hi"), (2, 2, "assistant", "yes"), (3, 1, "user", "hi"), (3, 2, "assistant", "yes"), (3, 2, "assistant", "yes"),
             (4, 1, "user", "hi"), (4, 2, "assistant", "no <|im_end|>"), (5, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {x.conv_id: (x.n_turns, x.text) for x in render_conversations(table).collect()}
    assert found == {2: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"),
                     4: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno < |im_end|><|im_end|>\n"), 5: (1, "<|im_start|>user\n<|im_end|>\n")}
    assert render_conversations(table.where("false")).count() == 0


def test_turns_without_a_conversation_id_are_one_chat(spark):
    # turns made up for the test
    turns = [(None, 1, "user", "hi"), (None, 2, "assistant", "yes"), (1, 1, "user", "hi"), (2, 1, "user", "bye")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert {(x.conv_id, x.n_turns) for x in render_conversations(table).collect()} == {(None, 2), (2, 1)}
    again = table.union(spark.createDataFrame([(3, 1, "user", "hi"), (3, 2, "assistant", "yes")], "conv_id long, turn long, role string, text string"))
    assert {(x.conv_id, x.n_turns) for x in render_conversations(again).collect()} == {(3, 2), (2, 1)}
