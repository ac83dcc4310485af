"""Main text of web pages.

A page is read as a flat list of text blocks: the text between one block-level
tag and the next. Each block is described by its number of words, the share of
them inside links, the same two figures of its neighbours, and its place (in an
article, in a part of the page that is named as something else, or neither). A
decision tree, learned from a small table of labelled blocks, tells the
article's blocks from menus, adverts, notices, forms and comments.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose start and end divide blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements without text for readers.
SILENT_TAGS = "script style title textarea template noscript iframe object svg select button"
MAIN_TAGS = frozenset(["article", "main"])
ASIDE_TAGS = frozenset("aside dialog footer form head header menu nav".split())
# Names in a class, id or role for a part of the page beside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form login menu modal nav navbar navigation newsletter notice popup promo promotion related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
# Words that go with such a name; with any other, as in has-sidebar or comments-open, it tells about something else.
NAME_FORMS = frozenset("area bar block body box buttons container inner item items links list posts section site slot wrapper".split())
# Parts whose own article elements aren't the page's.
REPLY_NAMES = frozenset("comment comments disqus related replies respond".split())
WHOLE_TAGS = frozenset(["html", "body", *MAIN_TAGS])  # names don't put these aside
NAMED_ASIDE = -2  # a place beside the article by name only, where an article may still begin

_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<svg\b(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>  # empty, without an end tag
    |<(?P<silent>{SILENT_TAGS.replace(" ", "|")})\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=silent)\s*>|\Z)
    |<[!?][^>]*>
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Labelled blocks. Place: 1 article, -1 named otherwise, 0 neither. Words and per cent of them in links, of the block,
# the one before and the one after. Last: 1 for article text.
LABELLED_BLOCKS = """
 1   9   0    6 100   48   0  1
 1  62   0    9   0   71   0  1
 1   1   0   40   0   38   0  1
 1   3   0   55   0    0   0  1
 1  25  12   60   0   80   0  1
 1   4 100   70   0   33   0  1
 1 140   3    4   0    7  40  1
 1   2   0    1   0    2   0  1
 1   1 100    3 100    2 100  1
 1  18  60    2 100   16   0  1
 1   7   0    5   0    6   0  1
 1  12  50    9  90    4 100  1
 1   6   0   12   0   15   0  1
 1  15   0   40   0    3 100  1
 1   5   0    9   0    2 100  1
 1  38   0    7   0    1  90  1
 1   2   0    1 100    4  80  1
 1  70   0   66   0    6 100  1
 1   1   0    5   0    1 100  1
 1   2  90   12   0   30   0  1
 1   5 100    6 100    7 100  1
-1   1 100    0   0    1 100  0
-1   2 100    1 100   14   0  0
-1  14   0    2 100   10   0  0
-1  45   0    5 100   60   0  0
-1  80   4   90   0   12   0  0
-1   6   0   85   0    0   0  0
-1  30  10   20   0   25   0  0
-1   3   0    4   0    3   0  0
-1 120   0  100   0  130   0  0
-1  70   2   60   0   75   0  0
-1  52   0   48   5   66   0  0
-1  16   0   70   0   58   0  0
-1 210   1   30   0   41   0  0
-1  22   0   12   0   90   0  0
 0   2 100    0   0    2 100  0
 0   3 100    3 100    8   0  0
 0   8   0    3 100   55   0  1
 0  55   0    8   0   64   2  1
 0  64   2   55   0   12   0  1
 0  12   0   64   2   47   0  1
 0  47   5   12   0    5  80  1
 0   5  80   47   5    4 100  0
 0   4   0    3 100    2 100  0
 0  11   0    4 100    3 100  0
 0  21  90   30 100   18  95  0
 0  35  70    6  50    9  60  0
 0   7   0    5   0    4  50  0
 0 110   1   70   0   90   0  1
 0  28   0   35   4   41   0  1
 0  24   0    3 100    3   0  1
 0  31   6    4   0    2 100  1
 0  19   0    6   0    7   0  1
 0  40   0    2   0    4   0  1
 0  45   0   50   0    3 100  1
 0  90   0   20   0    1 100  1
 0  26   0   80   0    5  90  1
 0  13   0    5   0    6  40  0
 0  60  85   20  70   50  90  0
 0   9 100   40   0   52   0  0
 0   6   0   33   0    0   0  1
"""


class Block(NamedTuple):
    text: str
    words: int
    link_share: float
    place: int


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order; markup that is cut short or badly nested is read as browsers do, roughly."""
    found: list[Block] = []
    open_tags: list[tuple[str, int]] = [("", 0)]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            found.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), max(-1, open_tags[-1][1])))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        text = page[at : tag.start()]
        parts.append(text)
        linked += len(text.split()) if in_link else 0
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        elif name == "br":
            parts.append(" ")
        if name not in BLOCK_TAGS:
            continue
        close_block()
        if tag["end"]:
            depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == name), None)
            if depth:
                del open_tags[depth:]
        elif name != "hr":
            if open_tags[-1][0] == "p" or open_tags[-1][0] == name == "li":  # these end where the next block begins
                open_tags.pop()
            open_tags.append((name, _place(name, tag["rest"], open_tags[-1][1])))
    parts.append(page[at:])
    close_block()
    return found


def _aside_names(attributes: str) -> set[str]:
    found = set()
    for name in " ".join(value.strip("\"'") for value in _NAMED.findall(attributes)).lower().split():
        parts = set(re.findall("[a-z]{2,}", name))
        if parts <= ASIDE_NAMES | NAME_FORMS:
            found |= parts & ASIDE_NAMES
    return found


def _place(name: str, attributes: str, outer: int) -> int:
    if outer == -1 or (name in ASIDE_TAGS and not (outer == 1 and name == "header")):
        return -1
    if name in MAIN_TAGS:
        return 1
    names = _aside_names(attributes) if attributes and name not in WHOLE_TAGS else set()
    if names:
        return NAMED_ASIDE if REPLY_NAMES.isdisjoint(names) else -1
    return outer


def describe(page: list[Block]) -> np.ndarray:
    """One row per block: place, then words and link share of the block, the one before and the one after."""
    own = np.array([[b.words, 100 * b.link_share] for b in page]).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([np.array([[b.place] for b in page]).reshape(-1, 1), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def learn_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree by the least Gini impurity: (column, limit, tree up to it, tree above) or the label at a leaf."""
    if len(set(labels.tolist())) == 1:
        return int(labels[0])
    splits = []
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            sides = labels[rows[:, column] <= limit], labels[rows[:, column] > limit]
            splits.append((sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), column, float(limit)))
    if not splits:
        return int(labels.mean() >= 0.5)
    _, column, limit = min(splits)
    low = rows[:, column] <= limit
    return column, limit, learn_tree(rows[low], labels[low]), learn_tree(rows[~low], labels[~low])


def default_tree() -> tuple | int:
    """The tree of ``LABELLED_BLOCKS``."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return learn_tree(table[:, :-1], table[:, -1])


def is_article(tree: tuple | int, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return bool(tree)


def main_text(page: str, tree: tuple | int) -> str:
    """The article's blocks, one a line."""
    found = blocks(page)
    if not found:
        return ""
    return "\n".join(b.text for b, row in zip(found, describe(found), strict=True) if is_article(tree, row))


def extract(pages: DataFrame, html_col: str = "html", tree: tuple | int | None = None) -> DataFrame:
    """Add ``text``, the main text of the page's markup, to every row.

    A NULL or empty page, or one without an article, gives ''. Repeated rows
    stay; a column named ``text`` is replaced. Pages are read whole, in Arrow
    batches without a shuffle.
    """
    tree = default_tree() if tree is None else tree

    @F.pandas_udf("string")
    def read(column):
        return column.map(lambda page: main_text(page, tree))

    return pages.withColumn("text", read(F.coalesce(F.col(html_col), F.lit(""))))
