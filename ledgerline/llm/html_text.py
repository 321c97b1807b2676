"""Main text of web pages: flat text blocks, each judged by its own and its neighbours' shape.

A page becomes a list of text blocks.  For every block we know its words and the share of
them inside links, the same of the blocks before and after it, and what kind of element
holds it.  A decision tree, grown from the labelled blocks in ``html_blocks.csv``, tells
text from the page's furniture.
"""

from __future__ import annotations

import html
import io
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)"  # comment
    r"|<svg(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*(?<=/)>"  # drawing that ends in its own tag
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|object|button)(?=[\s/>]).*?(?:</\1\s*>|\Z)"  # no text
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"  # tag
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)  # declaration

BLOCK = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
            "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section "
            "summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = {"nav", "footer", "header", "aside", "form", "menu", "dialog", "fieldset"}
#: Words in class, id and role that name furniture.
HINT = re.compile(
    r"(?:class|id|role|aria-label)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|"
    r"consent|contentinfo|cookies?|copyright|disqus|footer|header|login|masthead|menu|modal|nav\w*|newsletter|notice|"
    r"notification|pager|pagination|popup|promo\w*|recommend\w*|related|replies|reply|respond|search|share|sharing|"
    r"side-?bar|signup|social|sponsor\w*|subscribe|toolbar|widget|warning|alert)(?![a-z])", re.I)
#: A section's id is often its heading, such as "related-work"; it names furniture only as a whole.
SECTION_ID = re.compile(r"\bid\s*=\s*(?:\"[^\"]*[-_\s][^\"]*\"|'[^']*[-_\s][^']*'|[^\s\"'>]*[-_][^\s\"'>]*)", re.I)
TEXT = {"article", "main"}
#: An article holds the page's text if it has at least this share of the words outside links.
LEAST_SHARE = 0.25
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")


def hinted(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role names furniture."""
    return bool(HINT.search(SECTION_ID.sub("", attributes) if name == "section" else attributes))


def wrappers(found: list[tuple], marks: list[bool], cores: list[tuple[str, tuple[int, ...], bool]]) -> set[int]:
    """Elements that look like furniture but hold the page's text.

    They hold its main element or else its longest article.  In a page without either they are
    forms and hinted elements (true in ``marks``) with most of the words.  Articles that are named
    like furniture, such as comments, do not count.  Words in links do not count.
    """
    inside, of = [0] * len(marks), [0] * len(cores)
    for _, words, linked, around, within in found:
        for i in around:
            inside[i] += words - linked
        for i in within:
            of[i] += words - linked
    total = sum(b[1] - b[2] for b in found)
    best = [i for i, c in enumerate(cores) if c[0] == "main" and of[i]]
    if not best:
        best = [i for i, c in enumerate(cores) if not c[2] and of[i] and of[i] >= LEAST_SHARE * total]
    if best:
        return set(cores[max(best, key=lambda i: of[i])][1])
    if any(n and not c[1] and not c[2] for n, c in zip(of, cores)):
        return set()  # a short article with, say, long comments
    return {i for i, soft in enumerate(marks) if soft and inside[i] > total / 2}


def blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text blocks in page order: text, words, words in links, inside furniture, inside an article."""
    found, pieces, linked = [], [], []
    stack: list[tuple[str, tuple[int, ...], tuple[int, ...]]] = []
    marks: list[bool] = []
    cores: list[tuple[str, tuple[int, ...], bool]] = []
    link, at = 0, 0
    # numbers of the open elements that look like furniture, and of the open articles
    furniture: tuple[int, ...] = ()
    article: tuple[int, ...] = ()

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((text, len(text.split(" ")), len(html.unescape(" ".join(linked)).split()), furniture, article))
        pieces.clear()
        linked.clear()

    for m in TOKEN.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
            if link:
                linked.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            link = 0 if m[2] else 1
        elif name in BLOCK:
            close()
            link = 0
            if m[2]:
                # an end tag closes what it names, and all that was left open inside
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    furniture, article = stack[depth][1:]
                    del stack[depth:]
            elif name not in VOID:
                if name == "p" and stack and stack[-1][0] == "p":  # a paragraph ends where the next begins
                    furniture, article = stack.pop()[1:]
                stack.append((name, furniture, article))
                if name in TEXT:
                    cores.append((name, furniture, hinted(name, m[4])))
                    article += (len(cores) - 1,)
                # the heading part of an article belongs to it
                elif (name in FURNITURE and not (name == "header" and article)) \
                        or (name not in ("html", "body") and hinted(name, m[4])):
                    marks.append(name == "form" or name not in FURNITURE)
                    furniture += (len(marks) - 1,)
    pieces.append(page[at:])
    close()
    lifted = wrappers(found, marks, cores)
    return [(*b[:3], not lifted.issuperset(b[3]), bool(b[4])) for b in found]


def features(found: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    own = np.array([(b[1], b[2] / b[1]) for b in found], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    kind = np.array([b[3:] for b in found], dtype=float).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), kind])


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | float:
    """Decision tree by Gini impurity: (feature, limit, tree if at most the limit, tree if above)."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= limit
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[low], y[~low]))
            best = min(best, (impurity, f, float(limit)))
    if best[0] == np.inf:
        return share
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def judge(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """Probability of text for each row of features."""
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, limit, low, high = tree
    return np.where(x[:, feature] <= limit, judge(low, x), judge(high, x))


@cache
def default_tree() -> tuple | float:
    with open(os.path.join(os.path.dirname(__file__), "html_blocks.csv"), encoding="utf-8") as f:
        table = pd.read_csv(io.StringIO(f.read()), comment="#")
    return grow(table[list(FEATURES)].to_numpy(float), table["text"].to_numpy(float))


def main_text(page: str | None, tree: tuple | float) -> str:
    found = blocks(page or "")
    if not found:
        return ""
    kept = judge(tree, features(found)) >= 0.5
    return "\n\n".join(b[0] for b, k in zip(found, kept) if k)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Input: page_id, url, html; other columns are ignored.  Output, one row per input row:
    page_id, url, text (blocks joined by an empty line; empty if the page has none or is
    null) and n_chars.  Character references are decoded and white space inside a block
    becomes one blank.  Cut-off and badly nested pages are read as far as they go.
    """
    tree = default_tree()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, tree) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text,
                                "n_chars": [len(t) for t in text]})

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInPandas(extract, schema)
