"""The text of web pages as blocks, each with its place in the page's structure.

A small reader of HTML as it is found: tags may be left open, nested wrongly
or cut off. It keeps what is needed to tell an article from its surroundings:
the path of styles (tags and their classes) that leads to each text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TAG = re.compile(
    r"<(?:!--(?:.*?-->|.*+)|[!?][^>]*+>"
    r"|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements without content, with content that is not text of the page, and those that don't end a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ANNOTATIONS = frozenset({"annotation", "annotation-xml"})  # other ways to write a formula that stands before them
MATH = ANNOTATIONS | frozenset(
    "maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
HIDDEN = ANNOTATIONS | frozenset(
    "canvas datalist head iframe noembed noframes noscript object option script select style svg template textarea title".split()
)
RAW = ANNOTATIONS | frozenset("iframe noembed noframes script style textarea title".split())
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# An opening tag on the left ends an open element on the right, unless it lies outside the limits.
ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    **dict.fromkeys(["tr"], ({"tr"}, {"table"})),
}

# Elements, and words in classes, ids and roles, that set page furniture apart from an article.
# Discussions, links to other articles and adverts change from page to page as articles do, so only names tell them.
FURNITURE_TAGS = frozenset("aside button dialog footer menu nav".split())
DISCUSSION_WORDS = frozenset("comment comments disqus related respond responses".split())
ADVERT_WORDS = frozenset("ad ads advert advertisement adverts promo promoted promotion sponsor sponsored".split())
# These may as well stand on a wrapper around the article, as may the elements form and header.
DOUBTFUL_WORDS = frozenset(
    "alert alerts banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog disclaimer footer "
    "masthead menu modal navbar nav navigation newsletter notice notices notification pagination popup search share sharing "
    "sidebar signup social subscribe toolbar widget".split()
)
# Names that say what else a page has, or what it is about, not what the element is.
_ABOUT_THE_PAGE = re.compile(
    r"(?<!\S)(?:(?:has|with|no|without|tag|category)[-_]\S+|\S+[-_](?:open|closed|on|off|enabled|disabled))(?!\S)"
)

# What the names say of a place, from "removed with all it holds" and "removed but for an article in it" up.
FURNITURE, ADVERT, DOUBTFUL, PLAIN, ARTICLE = -3, -2, -1, 0, 1


@dataclass
class _Element:
    tag: str
    path: str
    kind: int
    hidden: bool
    children: list[str] = field(default_factory=list)


@dataclass
class Chunk:
    """Text at one place: its style path, what the names on it say, and the element around its own."""

    path: str
    kind: int
    around: _Element
    text: str


def _style(tag: str, attributes: str, in_article: bool) -> tuple[str, set[str], bool]:
    """Name of a style (classes with their digits left out), the words in its names, and whether it is hidden.

    In an article, ids are often made from headings and classes say what a part
    is about, so only whole classes and roles count there, and the id of a part that is a discussion.
    """
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}
    names = " ".join(found.get(a, "") for a in ("class", "id", "role")).lower()
    hidden = re.search(r"(?:^|\s)hidden(?:\s|/|$)", _ATTRIBUTE.sub(" ", attributes), re.I) is not None if attributes else False
    hidden |= "display:none" in found.get("style", "").replace(" ", "").lower()
    label = ".".join([tag, *sorted(set(re.sub(r"\d+", "", found.get("class", "").lower()).split()))])
    if in_article or tag in ("article", "main"):
        whole = set(f"{found.get('class', '')} {found.get('role', '')}".lower().split())
        ids = {found.get("id", "").lower()} & DISCUSSION_WORDS if tag in ("div", "section") else set()
        return label, whole | ids, hidden
    return label, set(re.findall(r"[a-z]+", _ABOUT_THE_PAGE.sub(" ", names))), hidden


def _kind(tag: str, words: set[str], around: int) -> int:
    """What the names on an element say, given what those around it say."""
    if tag == "main":
        return ARTICLE
    if around == FURNITURE or tag in FURNITURE_TAGS or words & DISCUSSION_WORDS:
        return FURNITURE
    if words & ADVERT_WORDS:
        return ADVERT
    if tag == "article":
        return ARTICLE
    if around > DOUBTFUL and (words & DOUBTFUL_WORDS or tag == "form" or tag == "header" and around != ARTICLE):
        return DOUBTFUL
    return around


def _open(tag: str, attributes: str, parent: _Element) -> _Element:
    label, words, hidden = _style(tag, attributes, parent.kind == ARTICLE)
    if tag in ("html", "body"):
        label, words = tag, set()
    kind = _kind(tag, words, parent.kind)
    parent.children.append(label)
    if kind == DOUBTFUL != parent.kind:
        label += "!" + ".".join(sorted(words & DOUBTFUL_WORDS))
    return _Element(tag, f"{parent.path}/{label}", kind, parent.hidden or hidden or tag in HIDDEN)


def page_blocks(page: str) -> list[list[Chunk]]:
    """The blocks of text of a page in order; a block is a list of chunks, one per place it takes text from.

    Text that the names on its elements tell to be furniture or an advert is left out.
    """
    root = _Element("", "", PLAIN, False)
    stack, blocks, block, at = [root], [], [], 0

    def add(text: str) -> None:
        if text and not stack[-1].hidden and stack[-1].kind > ADVERT:
            k = len(stack) - 1
            while k > 1 and stack[k].tag in INLINE and stack[k - 1].kind == stack[k].kind:
                k -= 1
            # Of a doubtful element only the inside counts, not the page that it stands in.
            own = stack[k].kind == DOUBTFUL != stack[k - 1].kind
            block.append(Chunk(stack[k].path, stack[k].kind, stack[k if own else max(k - 1, 0)], html.unescape(text)))

    def close(tags: set[str], limits: set[str] = frozenset()) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                del stack[k:]
                return
            if stack[k].tag in limits:
                return

    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            add(page[at:])
            break
        m = _TAG.match(page, start)
        if m is None:
            if page.find(">", start) < 0 and re.match(r"</?[a-zA-Z]", page[start : start + 3]):
                add(page[at:start])  # cut off within a tag
                break
            add(page[at : start + 1])
            at = start + 1
            continue
        add(page[at:start])
        at = m.end()
        if m["name"] is None:
            continue
        tag = m["name"].lower()
        if tag not in INLINE:
            if block:
                blocks.append(block)
                block = []
        elif tag == "br":
            add(" ")
        if m["end"]:
            close({tag}, set() if tag in ("table", "body", "html") else {"td", "th"} - {tag})
            continue
        if tag == "body":
            close({"head"})
        if tag not in INLINE and tag not in VOID and tag not in HIDDEN:
            close({"p"}, {"td", "th", "button", "table"})
        if tag in ENDS:
            close(*ENDS[tag])
        element = _open(tag, m["attributes"], stack[-1])
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
            if end or tag not in ANNOTATIONS:
                at = end.start() if end else len(page)
        stack.append(element)
    if block:
        blocks.append(block)
    return blocks
