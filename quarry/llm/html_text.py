"""The main text of web pages.

The page's elements form a tree. Each paragraph passes points for its length and its commas to
the elements around it, fewer the further away they are. An element's points are discounted by
the share of its text that is links. The best element is the article; elements beside it that
score well enough belong to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li dt dd td th tr caption figcaption".split())
# Elements that never hold the article's text.
SKIPPED = frozenset("""script style noscript template title nav menu footer aside form button select textarea dialog
iframe object svg canvas audio video""".split())
ARTICLE = frozenset("article main".split())
# Words in an element's class, id or role that mark menus, notices, adverts, comments and the like.
SKIPPED_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|
    contentinfo|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|
    promo\w*|related|respond|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)
    (?:$|[\s_-])""", re.VERBOSE)
# Names that tell of a page's layout or of an article's own parts.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|(?:entry|post|article|page|content)[_-]header)(?!\S)")
# An element that opens closes an open one of these kinds, up to the element that holds them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
COMMAS = re.compile("[,،、，;；]")

# Points that an article or main element has from the start.
ARTICLE_POINTS = 25.0
# Shares of a paragraph's points for the elements around it, nearest first.
POINT_SHARES = (1.0, 0.5, 1 / 6, 1 / 9, 1 / 12)
# An element beside the best one is kept from this share of its score.
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "skipped", "named", "link", "in_article", "points", "chars", "linked", "kept")

    def __init__(self, tag: str, parent: Element | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.named = False  # by its own name a menu, notice, advert or the like
        self.link = tag == "a" or parent is not None and parent.link
        self.in_article = tag in ARTICLE or parent is not None and parent.in_article
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.kept = False

    def with_parents(self) -> Iterator[Element]:
        """The element and all that hold it, inside out."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.chars, 1))


class PageReader(HTMLParser):
    """Collects a page's elements and its blocks of text in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = Element("", None, False)
        self.elements = [self.current]
        self.blocks: list[tuple[Element, str, int]] = []
        self.text: list[str] = []
        self.linked = 0
        self.open = Counter()

    def updatepos(self, i, j):
        return j  # line numbers are of no use here

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            element = self.current
            while element.tag in INLINE:
                element = element.parent
            self.blocks.append((element, text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def close_to(self, tags: set[str], within: set[str] | None) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` (null: any block) holds it."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.current
        while element.parent is not None:
            if element.tag in tags:
                while self.current is not element.parent:
                    self.open[self.current.tag] -= 1
                    self.current = self.current.parent
                return
            if element.tag in within if within is not None else element.tag not in INLINE:
                return
            element = element.parent

    def handle_starttag(self, tag, attrs):
        if tag in EMPTY:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.text.append(" ")
            return
        skipped = self.current.skipped
        if tag not in INLINE:
            self.end_block()
            self.close_to({"p"}, None)
            if tag in CLOSES:
                self.close_to(*CLOSES[tag])
            skipped = self.current.skipped or tag in SKIPPED or tag == "header" and not self.current.in_article
        named = False
        if attrs and not skipped and tag not in ARTICLE and tag not in ("html", "body"):
            names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
            named = bool(names and SKIPPED_NAMES.search(LAYOUT_NAMES.sub(" ", names)))
            # a part of a line has no score of its own
            skipped = named and tag in INLINE or any(name == "hidden" for name, _ in attrs)
        self.current = Element(tag, self.current, skipped)
        self.current.named = named
        self.elements.append(self.current)
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag in EMPTY:
            return
        if tag in INLINE:
            self.close_to({tag}, None)
        else:
            self.end_block()
            self.close_to({tag}, set())

    def handle_data(self, data):
        if not self.current.skipped:
            self.text.append(data)
            if self.current.link:
                self.linked += len(data.strip())


def _left_out(elements: list[Element], wrappers: set[Element]) -> set[Element]:
    """Elements that their own name or that of one around them marks as no part of the article.

    The names of ``wrappers`` do not count.
    """
    out: set[Element] = set()
    for element in elements:
        if element.named and element not in wrappers or element.parent in out:
            out.add(element)
    return out


def _best(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> tuple[Element | None, float]:
    """The element that scores best with these blocks, and its score; all elements get their points."""
    for element in elements:
        element.points = ARTICLE_POINTS if element.tag in ARTICLE else 0.0
        element.chars = element.linked = 0
    for element, text, linked in blocks:
        element.chars += len(text)
        element.linked += linked
        if element.tag in HEADINGS:
            continue
        points = 1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)
        around = element.parent if element.tag in PARAGRAPHS else element
        for share in POINT_SHARES:
            if around is None:
                break
            around.points += points * share
            around = around.parent
    # elements are listed parents first, so sums pass upwards from the end
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.linked += element.linked
    best = max((e for e in elements if e.points > 0 and e.chars > 0), key=Element.score, default=None)
    return best, best.score() if best else 0.0


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a null page or one without text.

    An element named like a menu, notice or comments is left out, unless it holds the main element
    or nearly all that scores on the page: then it is a wrapper whose name tells of something else.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    elements, blocks = reader.elements, reader.blocks
    wrappers = set().union(*(e.with_parents() for e in elements if e.tag == "main"))
    out = _left_out(elements, wrappers)
    if any(element in out for element, _, _ in blocks):
        likely, score = _best(elements, blocks)
        blocks = [block for block in reader.blocks if block[0] not in out]
        best, score_outside = _best(elements, blocks)
        if likely in out and score_outside < SIBLING_SHARE * score:
            out = _left_out(elements, wrappers.union(likely.with_parents()))
            blocks = [block for block in reader.blocks if block[0] not in out]
            best, _ = _best(elements, blocks)
    else:
        best, _ = _best(elements, blocks)
    if best is None:
        return "\n".join(text for _, text, _ in blocks)
    enough = SIBLING_SHARE * best.score()
    # an article that holds the best element is kept whole
    best = next((e for e in best.with_parents() if e.tag in ARTICLE), best)
    for element in elements:
        beside = element.parent is best.parent and (
            element.tag == "h1"
            or element.tag == "p" and element.linked < 0.25 * element.chars
            or element.points > 0 and element.score() >= enough)
        element.kept = element is best or beside or element.parent is not None and element.parent.kept
    return "\n".join(text for element, text, _ in blocks if element.kept)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)


def extract_main_text(pages, html: str = "html", text: str = "text"):
    """``pages`` with the column ``text``: the main text of each whole page in column ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    are left out. Character references are decoded and white space inside a block becomes one
    space. A null or empty page gives an empty text. An existing column ``text`` is replaced.
    """
    return pages.withColumn(text, _main_texts(F.col(html)))
