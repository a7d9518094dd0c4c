"""Main text of web pages by scoring the element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from roadgrid.session import ship_package

#: Elements whose content is never text of the article.
SKIPPED = frozenset("script style noscript template head title nav header footer aside form button select textarea iframe object svg canvas menu dialog".split())
#: Elements whose content the parser takes as it is up to the end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: An element with one of these words in its class, id or role is no part of the article around it.
ASIDE = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|adsense|advertising|banner|sponsor(ed)?|promos?|comments?|respond|replies|disqus|cookies?|consent|gdpr|notices?|notification|alert|popup|modal"
    r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|related|recommended|share|sharing|social|subscribe|newsletter|footer|header|masthead|widget|toolbar|complementary)(?![a-z])",
    re.I,
)
#: Names that a topic can have as well, as in "social-policy".  An element with no other of the words above
#: belongs to the article if it holds more text than the rest of it.
TOPICAL = re.compile(r"(?<![a-z])(sponsor(ed)?|notices?|notification|alert|menu|navigation|related|recommended|share|sharing|social|header|banner)(?![a-z])", re.I)
#: Class names and ids of ``article`` elements that are reader comments; "comments-open" tells about the article itself.
COMMENT = re.compile(r"(?<![^\s\"'])(?:div-|user-|reader-)?(?:comment|reply|replies|response)(?:s?(?=[\s\"']|\Z)|[-_](?!open|closed|enabled|count))", re.I)
#: From this share of links on, a text is a list of links.
LINKED = 0.25
#: What the scores in such an element count, as a layout around the whole article may have such a name too,
#: and the least score there that can be an article without an ``article`` element.
ASIDE_SHARE, ASIDE_LEAST = 0.2, 3.0
#: A block that starts ends these.
LINES = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: A sibling of the best element is kept with it from this share of its score.
SIBLING_SHARE = 0.2

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_CUT = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?\Z")
_SPACE = re.compile(r"\s+")


class _Element:
    __slots__ = ("tag", "parent", "aside", "topical", "share", "blocks", "score", "text", "links", "children")

    def __init__(self, tag: str, parent: _Element | None, aside: bool = False, topical: bool = False):
        self.tag, self.parent, self.aside, self.topical = tag, parent, aside, topical
        self.share = 1.0 if parent is None or tag == "main" else parent.share * (ASIDE_SHARE if aside else 1.0)
        self.blocks: list[tuple[int, str]] = []
        self.children: list[_Element] = []
        self.score, self.text, self.links = 0.0, 0, 0
        if parent is not None:
            parent.children.append(self)

    def density(self) -> float:
        return self.links / self.text if self.text else 0.0

    def weight(self) -> float:
        return self.score * (1 - self.density())

    def rank(self) -> float:
        """The weight by which elements compete for being the article."""
        return self.weight() * self.share if self.share == 1 or self.score >= ASIDE_LEAST or self.tag == "article" and not self.aside else 0.0

    def all_blocks(self) -> list[tuple[int, str]]:
        found, todo = [], [self]
        while todo:
            element = todo.pop()
            found += element.blocks
            todo += [x for x in element.children if not x.aside or x.topical and x.text > self.text and x.density() < LINKED]
        return found


def _parse(html: str) -> _Element:
    """The tree of block elements with their lines of text.

    Elements that never hold an article are left out.  Those that are named
    like something beside it keep their text and points to themselves.
    """
    root = here = _Element("html", None)
    elements, opened = [root], Counter(["html"])
    line: list[str] = []
    linked = order = 0
    skipping: list[str] = []
    in_link = False

    def flush() -> None:
        nonlocal linked, order
        text = _SPACE.sub(" ", unescape("".join(line))).strip()
        line.clear()
        if text:
            here.blocks.append((order, text))
            order += 1
            points = 1 + text.count(",") + text.count("，") + text.count("、") + min(len(text) // 100, 3)
            up, share = here if here.tag not in ("pre", "li", *LINES) or here.parent is None or here.aside else here.parent, 1.0
            for _ in range(3):
                up.score += points * share
                if up.parent is None or up.aside:
                    break
                up, share = up.parent, share / 2
            here.text += len(text)
            here.links += min(linked, len(text))
        linked = 0

    def leave() -> None:
        nonlocal here
        if here.parent is not None:
            opened[here.tag] -= 1
            here = here.parent

    at, end = 0, len(html)
    while at < end:
        found = _TOKEN.search(html, at)
        piece = html[at : found.start()] if found else _CUT.sub("", html[at:])
        if piece and not skipping:
            line.append(piece)
            linked += len(piece) * in_link
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing = bool(found[1])
        if skipping and tag not in INLINE and tag not in skipping and (opened[tag] > 0 if closing else skipping[0] in INLINE and here.tag in LINES and tag not in VOID):
            skipping.clear()  # The end of what is around it, or the next block after an unclosed part of a line.
        names = "" if closing or tag in ("html", "body", "main") else " ".join(_NAMES.findall(found[3]))
        aside = bool(names) and bool((COMMENT if tag == "article" else ASIDE).search(names))
        if skipping:
            if tag == "body":
                skipping.clear()
            elif closing and tag in skipping:
                while skipping.pop() != tag:
                    pass
            elif not closing and tag not in VOID and not found[3].endswith("/"):
                skipping.append(tag)
        elif not closing and tag not in VOID and (tag in SKIPPED or aside and tag in INLINE):
            if tag not in INLINE:
                flush()
            skipping.append(tag)
        elif tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                line.append(" ")
        elif closing:
            flush()
            if tag != "html" and opened[tag]:
                while here.tag != tag:
                    leave()
                leave()
            in_link = False
        elif tag not in ("html", "body"):
            flush()
            if here.tag in LINES:
                leave()
            if here.tag == tag == "li":
                leave()
            if tag not in VOID:
                here = _Element(tag, here, aside, aside and tag != "article" and not ASIDE.search(TOPICAL.sub(" ", names)))
                elements.append(here)
                opened[tag] += 1
            in_link = False
        if tag in RAW and not closing:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = stop.start() if stop else end
    flush()
    for element in reversed(elements):  # Children come after their parents.
        if element.parent is not None and not element.aside:
            element.parent.text += element.text
            element.parent.links += element.links
    return root


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Every block of text gives points for its length and commas to the element
    around it, half as many to the next and a quarter to the one after.  The
    points count less the more of an element's text is links.  The best
    element is the article, together with siblings that score well.  If it
    lies in an ``article`` or ``main`` element, that is the article, together
    with elements of the same kind beside it that score well and are not mostly links.  What is
    named like an advert, a sidebar or comments counts a fifth and is left out
    of the article around it, unless the name can be a topic too and most of
    the article's text is there.
    """
    root = _parse(html or "")
    best, todo = root, [root]
    while todo:
        element = todo.pop()
        if element.rank() > best.rank():
            best = element
        todo += element.children
    up = best
    while up is not None:
        if up.tag in ("article", "main"):
            best = up
            break
        up = up.parent
    kept, blocks = [best], []
    if best.parent is not None:
        whole = best.tag in ("article", "main")
        enough = SIBLING_SHARE * best.weight()
        for sibling in best.parent.children:
            good, linked = sibling.weight() >= enough, sibling.density() >= LINKED
            if whole:
                good = good and not linked and sibling.tag == best.tag
            elif sibling.tag in ("p", "pre", "blockquote", "h1", "h2", "h3"):
                good = good or not linked
            if good and sibling is not best and not sibling.aside:
                kept.append(sibling)
        blocks = [] if whole else list(best.parent.blocks)
    blocks += [b for x in kept for b in x.all_blocks()]
    return "\n\n".join(text for _, text in sorted(blocks))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Takes ``page_id, url, html`` (other columns are ignored) and returns one
    row per page: ``page_id, url, text`` (see ``main_text``) and ``n_chars``,
    its code points.  Pages whose html is null, empty or without an article
    have an empty text.  Broken markup and cut pages are read as far as they go.
    Repeated rows are separate pages.  An empty table gives an empty result.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
