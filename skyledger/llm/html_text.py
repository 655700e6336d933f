"""Main text of web pages by boosted trees over the nodes of the document tree.

Each element is described by its subtree (text, links, density), its attributes'
words, its depth and its siblings. Trees give the odds that it belongs to the
article. The choice is then made for the page as a whole: an element can only be
kept with all elements around it, and of all such choices the likeliest is taken.
"""

from __future__ import annotations

import functools
import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import parts
from skyledger.llm.boosting import BoostedTrees
from skyledger.llm.page_layouts import layout
from skyledger.sources.tables import read_table

_TOKENS = re.compile(
    r"<!--.*?(?:-->|$)|<svg(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*)?/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)"
    # A quote matters only as the start of a value; elsewhere it is a stray character.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?].*", re.S)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: An element that ends when the next of its kind, or of another of its set, begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_TAGS = ["article main", "nav", "header", "footer", "aside", "form button input label", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol li dl", "div section", "a", "html body"]
_TAG_KIND = {tag: k for k, tags in enumerate(_TAGS) for tag in tags.split()}
#: Whole words of class names, ids and roles.
_GOOD = re.compile(r"\b(?:article|content|main|post|entry|story|text|body)\b")
_BAD = re.compile(
    r"\b(?:nav|navbar|navigation|menu|header|masthead|footer|side|sidebar|ads?|adverts?|advertisement|sponsor|sponsored|promo|banner|cookies?|notice|consent|alert|"
    r"comments?|responses?|share|sharing|social|related|widget|subscribe|newsletter|search|login|breadcrumbs?|tags|pagination|copyright)\b"
)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|_")


class Page:
    """Elements of a page in document order, with their texts. The head has none."""

    def __init__(self, source: str):
        self.tag, self.parent, self.names, self.other = ["html"], [-1], [""], [False]
        #: (element, text, whether a new block begins before it)
        self.texts: list[tuple[int, str, bool]] = []
        stack, gap = [0], True
        #: Open elements by tag, so that the stack is only searched for what is in it.
        waiting: Counter[str] = Counter()

        def end(at: int) -> None:
            waiting.subtract(self.tag[k] for k in stack[at:])
            del stack[at:]

        # A tag that the end of the page cuts off is no text.
        whole = source[: source.rfind(">") + 1]
        rest = source[len(whole) :]
        for token in itertools.chain(_TOKENS.finditer(whole), _TOKENS.finditer(_CUT_OFF.sub("", rest))):
            close, tag, attributes = token.group(2, 3, 4)
            if tag is None:
                text = token.group()
                if text[0] != "<" or text == "<":
                    self.texts.append((stack[-1], text, gap))
                    gap = False
                continue
            tag = tag.lower()
            gap |= tag not in _INLINE
            if close:
                if waiting[tag]:
                    end(next(k for k in range(len(stack) - 1, 0, -1) if self.tag[stack[k]] == tag))
            elif tag == "html":
                continue
            elif tag not in _VOID:
                ends = _ENDED_BY.get(tag) or ({"p"} if tag not in _INLINE else ())
                for k in range(len(stack) - 1, 0, -1) if any(waiting[t] for t in ends) else ():
                    if self.tag[stack[k]] in ends:
                        end(k)
                        break
                    if self.tag[stack[k]] not in _INLINE:
                        break
                # What a whole page is called says nothing of its parts.
                names = _CAMEL.sub("-", " ".join(m.strip("\"'") for m in _NAMES.findall(attributes))).lower() if attributes and tag != "body" else ""
                self.tag.append(tag)
                self.parent.append(stack[-1])
                self.names.append(names)
                self.other.append("data-other" in attributes)
                if not attributes.endswith("/"):
                    stack.append(len(self.tag) - 1)
                    waiting[tag] += 1

    def features(self) -> np.ndarray:
        n = len(self.tag)
        chars, links, marks, size, children = (np.zeros(n) for _ in range(5))
        depth, place = np.zeros(n), np.zeros(n)
        linked = [t == "a" for t in self.tag]
        for k in range(1, n):
            p = self.parent[k]
            depth[k], place[k] = depth[p] + 1, children[p]
            children[p] += 1
            linked[k] = linked[k] or linked[p]
        for k, text, _ in self.texts:
            length = len(text) if not text.isspace() else 0
            chars[k] += length
            links[k] += length * linked[k]
            marks[k] += text.count(".") + text.count(",")
        size += 1
        for k in range(n - 1, 0, -1):
            p = self.parent[k]
            for x in (chars, links, marks, size):
                x[p] += x[k]
        parent = np.maximum(self.parent, 0)
        kind = np.array([_TAG_KIND.get(t, len(_TAGS)) for t in self.tag])
        good = np.array([bool(_GOOD.search(x)) for x in self.names], float)
        bad = np.array([bool(_BAD.search(x)) for x in self.names], float)
        around_bad, around_good = bad.copy(), good + (kind == 0)
        # Which of the two the nearest element with such a name is, and how much of an element's text lies in good ones.
        nearest = np.where(around_good > 0, 1.0, -bad)
        held = np.where(around_good > 0, chars, 0.0)
        for k in range(n - 1, 0, -1):
            held[self.parent[k]] = max(held[self.parent[k]], held[k])
        outer = np.isin(kind, (1, 2, 3, 4, 5)).astype(float)
        for k in range(1, n):
            p = self.parent[k]
            around_bad[k] += around_bad[p]
            around_good[k] += around_good[p]
            outer[k] += outer[p]
            nearest[k] = nearest[k] or nearest[p]
        return np.column_stack([
            *(kind == k for k in range(len(_TAGS))), good, bad, around_good, around_bad, outer, nearest, held / (chars + 1),
            np.log1p(chars), chars / size, links / (chars + 1), marks / (chars + 1), chars / (chars[0] + 1), chars / (chars[parent] + 1),
            np.log1p(size), children, depth, place, children[parent] - place,
        ]).astype(float)

    def chosen(self, margin: np.ndarray) -> np.ndarray:
        """The likeliest set of elements that holds with each element the one around it."""
        gain = margin.copy()
        for k in range(len(gain) - 1, 0, -1):
            if gain[k] > 0:
                gain[self.parent[k]] += gain[k]
        keep = gain > 0
        for k in range(1, len(keep)):
            keep[k] &= keep[self.parent[k]]
        return keep

    def blocks(self, keep: np.ndarray) -> list[str]:
        """Texts of the kept elements by block, character references decoded and white space made one space."""
        out: list[str] = []
        new = True
        for k, text, gap in self.texts:
            new |= gap
            if keep[k]:
                if new:
                    out.append("")
                out[-1] += html.unescape(text)
                new = False
        return [b for b in (" ".join(b.split()) for b in out) if b]


def article_elements(page: Page) -> np.ndarray:
    """The marked truth of a training page: elements with article text in them."""
    other, full = np.array(page.other), np.zeros(len(page.tag), bool)
    for k in range(1, len(other)):
        other[k] |= other[page.parent[k]]
    for k, text, _ in page.texts:
        full[k] |= not other[k] and not text.isspace()
    for k in range(len(full) - 1, 0, -1):
        full[page.parent[k]] |= full[k]
    return full


@functools.lru_cache(maxsize=2)
def trained(pages: int = 500) -> BoostedTrees:
    """Trees fitted on `pages` annotated layouts."""
    examples = [Page(layout(seed)) for seed in range(pages)]
    x = np.concatenate([p.features() for p in examples])
    return BoostedTrees(trees=80, depth=4).fit(x, np.concatenate([article_elements(p) for p in examples]).astype(float))


def extract_text(pages: DataFrame, html_col: str = "html", model: BoostedTrees | None = None) -> DataFrame:
    """The pages with their article as `blocks` in place of their source.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments go. Other columns stay. A null or empty page has no blocks, and
    plain text is one block.
    """
    model = model or trained()
    others = [c for c in pages.columns if c not in (html_col, "blocks")]
    source = pages.select(F.struct(*others).alias("row"), F.col(html_col).cast("string").alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*others).schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts(batches):
            found = [Page(t or "") for t in rows["text"]]
            features = [p.features() for p in found]
            margins = np.split(model.margin(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
            yield pd.DataFrame({"row": rows["row"], "blocks": [p.blocks(p.chosen(m)) for p, m in zip(found, margins)]})

    return source.mapInPandas(run, f"row struct<{fields.replace('` ', '`: ')}>, blocks array<string>").select("row.*", "blocks")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page as one text."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    text = F.array_join("blocks", " ")
    return extract_text(pages).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
