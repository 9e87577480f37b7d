"""Main text of web pages, by two passes of block rules.

A page is cut into blocks of text.  The first pass judges each block by its
length, the density of stop words and the density of links; short or middling
blocks stay undecided.  The second pass gives those the label of the nearest
decided neighbour.  What stands in menus, page headers and footers, sidebars,
notices, adverts, forms or reader comments is never text of the article, and
where a page marks its article, the blocks outside it aren't either.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the they this to was we were which with you "
    "aber als am an auch auf aus bei das dem den der des die du ein eine er es für hat ich im in ist mit nicht sich sie sind um und von war wie wir zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou où par pas pour que qui sa se ses son sont sur un une vous "
    "al como con de del el en era es esta este ha la las lo los más mi no o para pero por que se ser si sin su sus un una y".split())

# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "select", "object", "canvas", "math"}
# Elements that hold what surrounds an article.
SURROUNDINGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
# Elements that hold the article.
ARTICLE = {"article", "main"}
# Elements that a line of text runs through.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words of class, id and role attributes that name surroundings.
NAMED = re.compile(
    r"(?<!has)(?<!with)(?<!no)(?:^|[\s_\-\"'=])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disclaimer|footer|gdpr|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_\-\"'])", re.I)
# In an article a name hides text only if it says nothing else: all its words are of NAMED or of these, as in "share-buttons" but not in "related-work".
PLAIN = frozenset("a area articles bar block bottom box btn button buttons center column container content entry first form group header icons inline inner item items label last "
                  "left link links list media medium message more outer page panel post posts right row section sign signup site slot small stories text thread title top "
                  "unit up wrap wrapper".split())
# Attributes as browsers read them: a value without quotes may hold quotes, and a missing end quote takes all that follows.
KEY, VALUE = r"[^\s/>][^\s/>=]*+", r"""(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)"""
ATTRIBUTES = re.compile(rf"({KEY})(?:\s*+=\s*+({VALUE})?+)?+")
# A comment, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|{KEY}(?:\s*+=\s*+{VALUE}?+)?+)*+)(?:>|\Z)", re.S)

# The end of attributes whose last value has no quotes: a slash there belongs to the value.
BARE_VALUE = re.compile(r"""=\s*[^\s"']+\Z""")
# Why text is outside: a name on a wrapper may be wrong about an article inside it, an element or a hidden one isn't.
BY_NAME, FOR_SURE = 1, 2

LONG = 70
STOP_LOW, STOP_HIGH, LINKS_HIGH = 0.1, 0.2, 0.5


def _only_surroundings(value: str) -> bool:
    """Whether all words of a class, id or role name surroundings or nothing in particular."""
    return all(w in PLAIN or w.isdigit() or NAMED.fullmatch(w) for w in re.split(r"[\s_\-\"']+", value.lower()) if w)


class _Page:
    """Blocks of one page, gathered tag by tag: [text pieces, characters in links, article].

    The article is 0 for none, 1 for one in plain sight, and a number of its own
    from 2 for each inside a wrapper that is named like surroundings.
    """

    def __init__(self) -> None:
        self.blocks: list[list] = []
        self.stack: list[tuple[str, int, int]] = []
        self.wrapped = 1
        self.links = 0
        self.fresh = True

    def text(self, piece: str) -> None:
        outside, article = self.stack[-1][1:] if self.stack else (0, 0)
        if outside or not piece:
            return
        if self.fresh:
            if piece.isspace():
                return
            self.blocks.append([[], 0, article])
            self.fresh = False
        self.blocks[-1][0].append(piece)
        if self.links:
            self.blocks[-1][1] += len(piece)

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self.links = 1
        if name == "br":
            self.text(" ")
        if self.stack and self.stack[-1][0] == "p" and name not in INLINE or self.stack and self.stack[-1][0] == name == "li":
            self.stack.pop()  # a paragraph or list item ends where the next begins
        if name in INLINE and not (attributes and self._surrounds(attributes, self.stack[-1][2] if self.stack else 0)):
            return
        self.fresh = self.fresh or name not in INLINE
        if name in VOID or name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and not attributes:
            return
        outside, article = self.stack[-1][1:] if self.stack else (0, 0)
        if outside == BY_NAME and name in ARTICLE and not any(x[0] == "article" for x in self.stack):
            outside = 0
            if name == "article":
                self.wrapped += 1
            article = self.wrapped if name == "article" else 1
        elif name in SURROUNDINGS or not article and name == "header":
            outside = FOR_SURE
        elif not article and "banner" in attributes:
            outside = max(outside, BY_NAME)
        elif name not in ("html", "body", *ARTICLE):
            outside = max(outside, self._surrounds(attributes, article))
        self.stack.append((name, outside, article or int(name in ARTICLE)))

    @staticmethod
    def _surrounds(attributes: str, article: int) -> int:
        found = 0
        for key, value in ATTRIBUTES.findall(attributes):
            key = key.lower()
            if key == "hidden" or key == "aria-hidden" and "true" in value.lower():
                return FOR_SURE
            if value and key in ("class", "id", "role") and NAMED.search(value) and (not article or _only_surroundings(value)):
                found = BY_NAME
        return found

    def close(self, name: str) -> None:
        if name == "a":
            self.links = 0
        if name not in INLINE:
            self.fresh = True
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == name:
                del self.stack[k:]
                break
            if self.stack[k][0] in SURROUNDINGS | ARTICLE and name in INLINE | {"p", "li", "div"}:
                break  # a stray end tag doesn't close what is around it


def page_blocks(source: str) -> list[tuple[str, float, bool]]:
    """(text, share of it in links, inside an article) of every block outside the page's surroundings."""
    page, at = _Page(), 0
    while found := MARKUP.search(source, at):
        page.text(source[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            page.close(name)
        elif name in ("svg", "math") and found[3].endswith("/") and not BARE_VALUE.search(found[3]):
            continue  # closed by its own tag
        elif name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
        else:
            page.open(name, found[3])
    page.text(source[at:])
    blocks = []
    for pieces, linked, article in page.blocks:
        raw = "".join(pieces)
        text = " ".join(html.unescape(raw).split())
        if text:
            blocks.append((text, linked / len(raw), article))
    # a wrapped article is the page's if it is longer than all the rest, else a teaser or a comment
    size = Counter()
    for text, _, article in blocks:
        size[article] += len(text)
    own = {k for k, n in size.items() if k == 1 or k > 1 and 2 * n > size.total()}
    return [(text, links, article in own) for text, links, article in blocks if article in own or not article]


def judge(text: str, links: float) -> bool | None:
    """First pass: True for running text, False for what lists links, None if the block alone doesn't tell."""
    if links > LINKS_HIGH:
        return False
    if len(text) < LONG:
        return None
    words = text.lower().split()
    density = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    return True if density >= STOP_HIGH else None if density >= STOP_LOW else (False if links > 0.2 else None)


def main_text(source: str | None) -> str:
    """The article of a page, blocks parted by an empty line; empty for null and for pages without text."""
    blocks = page_blocks(source or "")
    if any(article for *_, article in blocks):
        blocks = [b for b in blocks if b[2]]
    # links rule no block of a marked article out: it may cite or list its sources
    first = [judge(text, links) or (None if article else judge(text, links)) for text, links, article in blocks]
    decided = [k for k, label in enumerate(first) if label is not None]
    kept = []
    for k, (text, _, article) in enumerate(blocks):
        label = first[k]
        if label is None:
            # nearest decided neighbour; of two as near, running text wins; with none at all the block stays
            near = min(decided, key=lambda d: (abs(d - k), not first[d]), default=None)
            label = near is None or first[near] or article
        if label:
            kept.append(text)
    return "\n\n".join(kept)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        for k in range(0, len(pages), 500):
            part = pages.iloc[k:k + 500]
            text = part["html"].map(main_text, na_action=None)
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": text, "n_chars": text.str.len()})


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Null html has an empty text, as has a page without an article; a page of any
    length is read whole.  Repeated rows are extracted each on its own; other
    columns are ignored, and an empty table gives an empty one.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInPandas(_extract, "page_id long, url string, text string, n_chars long")
