"""The main text of web pages.

A page is cut into blocks of text at the tags that start a new line.  Two
passes sort the blocks:

1. Blocks inside menus, page headers and footers, sidebars, notices, adverts,
   forms and comments are boilerplate, and so are blocks made up of links.
   Elsewhere, running text is content: blocks that are very long, or long with
   many stop words.  So are other blocks inside an article element.  The rest
   stays open.
2. An open block takes the label of the nearest block that was decided by its
   text or links.  If one on either side is as near, content wins, so headings
   stay with what they introduce.  Where a page has article elements, only
   blocks outside them count, and without any the open ones are boilerplate.

Forms and class names can also wrap a whole page.  They make nothing
boilerplate if the longest article or main element is inside, or most of the
page's text with some running text.  Article elements without running text are
teasers of other pages if there is running text elsewhere.

Broken markup ends where HTML says: a paragraph with the next one, a link with
the element around it.  The time taken follows the length of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block with more of its characters in links than this is boilerplate.
MOST_LINKED = 0.5
#: From so many characters on, a block is decided in the first pass.
LONG = 70
#: Share of stop words from which a long block is content, whatever else it looks like.
STOP_WORDS_SHARE = 0.2

STOP_WORDS = frozenset(
    # English
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or our she that the their they this to was we were which will with you "
    # French
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour qu que qui sa se ses son sur un une vous "
    # German
    "als am auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im in ist mit nach nicht sich sie sind und von war wie wir zu zum zur "
    # Spanish
    "al como con de del el ella en era es esta este ha la las lo los más no o para pero por que se si sin su sus un una y ya".split()
)

#: Elements whose content is never text of the page.
_SKIPPED = frozenset("script style template noscript iframe object svg math canvas select button textarea title head".split())
#: Elements whose content is markup-free: it ends at their end tag, whatever stands in between.
_RAW = frozenset("script style textarea title iframe".split())
_BOILERPLATE = frozenset("nav aside footer dialog menu".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
_ROLES = re.compile(r"\brole\s*=\s*[\"']?(navigation|banner|contentinfo|complementary|search|dialog|alert|form|menu)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Parts of class names and ids. The first mark boilerplate wherever they stand; the next only beside words for page layout, since texts have subjects too.
_BOILERPLATE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|newsletter|subscribe|signup|popup|modal|nav\w*|menu\w*|breadcrumbs?|sidebar|"
    r"comments?|disqus|footer|masthead|pagination|pager|toolbar",
    re.I,
)
_LAYOUT_NAMES = re.compile(
    r"banner|notices?|side|widget\w*|related|recommended|share|sharing|social|replies|login|search|"
    r"\d*|bars?|box|boxes|buttons?|links?|icons?|lists?|items?|forms?|inputs?|fields?|wrap|wrapper|container|content|inner|outer|area|section|block|panel|"
    r"left|right|top|bottom|header|main|media|posts?|articles?|stories|site|page|global|mobile|desktop|text|js",
    re.I,
)
_SUBJECTS = re.compile(r"banner|notices?|side|widget\w*|related|recommended|share|sharing|social|replies|login|search", re.I)
#: Names of what stands beside a text and can be longer.
_BESIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|comments?|replies|disqus)(?:$|[\s_-])", re.I)
#: A comment, a declaration, or a tag. A tag that isn't closed ends where the next one starts, so no text is looked at again and again.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?=<))", re.S
)
_TAG_START = re.compile(r"<[/!?a-zA-Z]")
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"\w+")


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    boilerplate: bool  # by the elements around it
    article: bool
    running: bool  # long, and very long or with many stop words
    inside: int | None  # number of the innermost named element


class Element(NamedTuple):
    """An element that may be boilerplate by its name, or an article or main element."""

    tag: str
    named: bool  # a form, or one whose class or id is that of boilerplate
    beside: bool
    parent: int | None


#: Inline elements between a start tag and an open paragraph that it ends, at most.
DEEPEST = 32
#: Elements that a start tag ends if it finds them open.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_ENDED_BY = {"p": _ENDS_PARAGRAPH, "li": {"li"}, "option": {"option"}, "tr": {"tr"}}
_ENDED_BY |= dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(("td", "th"), {"td", "th", "tr"})


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is boilerplate whatever it holds."""
    if tag in _BOILERPLATE or (tag == "header" and not in_article):
        return True
    return bool(attributes and tag not in ("html", "body", "article", "main") and (_ROLES.search(attributes) or _HIDDEN.search(attributes)))


def _names_boilerplate(name: str) -> bool:
    """Whether a class or id is one of boilerplate: ``search-box`` is, ``search-and-rescue`` isn't."""
    for word in name.split():
        parts = re.split("[_-]+", word)
        if any(map(_BOILERPLATE_NAMES.fullmatch, parts)) or (any(map(_SUBJECTS.fullmatch, parts)) and all(map(_LAYOUT_NAMES.fullmatch, parts))):
            return True
    return False


def _element(tag: str, attributes: str, parent: int | None) -> Element | None:
    names = [next(filter(None, m.groups()), "") for m in _NAMED.finditer(attributes)] if tag not in ("html", "body", "main") else []
    named = tag == "form" or any(map(_names_boilerplate, names))
    if not named and tag not in ("article", "main"):
        return None
    return Element(tag, named, any(map(_BESIDE_NAMES.search, names)), parent)


def _boilerplate_elements(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Which elements are boilerplate, or inside one that is.

    That are named ones that hold neither the main article nor most of the
    page's text, and articles without running text on a page that has some:
    teasers of others.
    """
    size, running = [0] * len(elements), [False] * len(elements)
    total = 0
    for block in blocks:
        own = 0 if block.boilerplate else len(block.text) - block.linked
        total += own
        if block.inside is not None:
            size[block.inside] += own
            running[block.inside] |= own > 0 and block.running
    for number in range(len(elements) - 1, -1, -1):  # an element comes after the one around it
        if (parent := elements[number].parent) is not None:
            size[parent] += size[number]
            running[parent] |= running[number]
    wrappers: set[int] = set()
    for tag in ("article", "main"):
        around = max((i for i, x in enumerate(elements) if x.tag == tag and not x.named and size[i]), key=size.__getitem__, default=None)
        while around is not None and around not in wrappers:
            wrappers.add(around)
            around = elements[around].parent
    beside = [x.named and number not in wrappers and (x.beside or not running[number] or 2 * size[number] <= total) for number, x in enumerate(elements)]
    out = _with_inner(elements, beside)
    if any(block.running and not block.boilerplate and (block.inside is None or not out[block.inside]) for block in blocks):
        out = _with_inner(elements, [out[number] or (x.tag == "article" and not running[number]) for number, x in enumerate(elements)])
    return out


def _with_inner(elements: list[Element], marked: list[bool]) -> list[bool]:
    """The marks, passed on to the elements inside marked ones."""
    out: list[bool] = []
    for x, mark in zip(elements, marked):
        out.append(mark or (x.parent is not None and out[x.parent]))
    return out


def _is_running(text: str) -> bool:
    if not LONG <= len(text) < 3 * LONG:
        return len(text) >= LONG
    words = _WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) >= STOP_WORDS_SHARE * max(1, len(words))


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in order, with single spaces and decoded character references."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    elements: list[Element] = []
    # Tag, whether text inside is skipped, boilerplate, in an article, and the number of the innermost named element.
    open_tags: list[tuple[str, bool, bool, bool, int | None]] = []
    n_open: Counter[str] = Counter()
    skipped = boilerplate = article = False
    inside: int | None = None
    in_link, opened_in_link = False, 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, linked, boilerplate, article, _is_running(text), inside))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not skipped:
            parts.append(text)
            if in_link:
                linked += len(text.strip())

    def close(depth: int) -> None:
        """End the open element at ``depth`` and all inside it."""
        nonlocal skipped, boilerplate, article, inside
        n_open.subtract(tag for tag, *_ in open_tags[depth:])
        del open_tags[depth:]
        _, skipped, boilerplate, article, inside = open_tags[-1] if open_tags else ("", False, False, False, None)

    at, stop = 0, html.rfind(">") + 1
    while token := _TOKEN.search(html, at, stop):
        add(html[at : token.start()])
        at = token.end()
        if not token[2]:
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                at = stop = len(html)
            continue
        closing, tag, attributes = token[1], token[2].lower(), token[3]
        if tag not in _INLINE:
            end_block()
            # A link left open ends with the element that it stands in.
            opened_in_link += -1 if closing else tag not in _VOID
            in_link = in_link and opened_in_link >= 0
        if tag == "br":
            add(" ")
        if tag == "a":
            in_link, opened_in_link = not closing and "href" in attributes.lower(), 0
        elif closing:
            if n_open[tag]:
                close(next(depth for depth in range(len(open_tags) - 1, -1, -1) if open_tags[depth][0] == tag))
        elif tag not in _VOID and not attributes.endswith("/"):
            for depth in range(len(open_tags) - 1, max(-1, len(open_tags) - DEEPEST), -1):
                if tag in _ENDED_BY.get(open_tags[depth][0], ()):
                    close(depth)
                    break
                if open_tags[depth][0] not in _INLINE:
                    break
            if tag in _RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at, stop)
                at = end.end() if end else len(html)
            elif tag not in _INLINE and tag not in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or attributes:
                boilerplate = boilerplate or _is_boilerplate(tag, attributes, article)
                skipped, article = skipped or tag in _SKIPPED, article or tag in ("article", "main")
                if element := _element(tag, attributes, inside):
                    elements.append(element)
                    inside = len(elements) - 1
                open_tags.append((tag, skipped, boilerplate, article, inside))
                n_open[tag] += 1
    rest = html[at:]
    unfinished = _TAG_START.search(rest)
    add(rest[: unfinished.start()] if unfinished else rest)
    end_block()
    named = _boilerplate_elements(elements, blocks)
    return [block._replace(boilerplate=block.boilerplate or (block.inside is not None and named[block.inside])) for block in blocks]


def _first_pass(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is content; None if that is open.

    Blocks made up of links are a menu, but one such paragraph alone in an
    article belongs to it.
    """
    in_links = [block.linked > MOST_LINKED * len(block.text) for block in blocks]
    labels: list[bool | None] = []
    for at, block in enumerate(blocks):
        menu = in_links[at] and not (block.article and not any(in_links[max(0, at - 1) : at] + in_links[at + 1 : at + 2]))
        labels.append(False if block.boilerplate or menu else True if block.running or block.article else None)
    return labels


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty for null, empty and text-free pages."""
    blocks = page_blocks(html or "")
    has_article = any(block.article and not block.boilerplate for block in blocks)
    labels = _first_pass(blocks)
    decided = [at for at, label in enumerate(labels) if label is not None and not blocks[at].boilerplate and not blocks[at].article]
    kept, after = [], 0
    for at, (block, label) in enumerate(zip(blocks, labels)):
        while after < len(decided) and decided[after] < at:
            after += 1
        if label is None:
            before = decided[after - 1] if after else None
            following = decided[after] if after < len(decided) else None
            near = sorted((abs(x - at), not labels[x]) for x in (before, following) if x is not None)
            label = not near[0][1] if near else not has_article
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points), one
    row per input row.  Pages that are null, empty or without main text have an
    empty text.  Unclosed tags end with the element around them.  Other columns
    are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                sizes = pa.array([len(text) for text in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"]
                )

    known = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return known.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
