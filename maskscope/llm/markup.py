"""The text lines of an HTML page, and what its markup says about each."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# What a line is, as far as the markup tells.
FORM, CLUTTER, UNKNOWN, MAIN, ARTICLE = -2, -1, 0, 1, 2

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"']++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"']++)))?")
# Elements whose content is no markup, and how each ends.
_RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")}
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_CLUTTER_TAGS = frozenset("aside button canvas datalist dialog footer form head menu nav noscript object search select svg template".split())
_CLUTTER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that name what surrounds an article.
_CLUTTER_WORDS = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar header footer copyright "
    "sidebar aside widget related recommended share sharing social comment comments disqus replies "
    "cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup login search form".split()
)
# Beside one of these, such a word describes the layout of what is inside ("content with-sidebar").
_LAYOUT_WORDS = frozenset("with has no without content layout".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def _names_clutter(names: str, around: int) -> bool:
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)}
        found = words & _CLUTTER_WORDS
        if around >= MAIN:
            found.discard("header")  # the article's own: its title
        if found and not words & _LAYOUT_WORDS:
            return True
    return False


def _meaning(tag: str, attributes: str, around: int) -> int:
    """What the lines inside an element are, given what those around it are."""
    if around == FORM and tag in ("article", "main"):  # some sites wrap the page in one form
        around = UNKNOWN
    if around < UNKNOWN:
        return around
    if tag in _CLUTTER_TAGS or (tag == "header" and around < MAIN):
        return FORM if tag == "form" else CLUTTER
    if attributes and not attributes.isspace() and tag not in ("html", "body"):
        known = _attributes(attributes)
        role = known.get("role", "").lower()
        if "hidden" in known or role in _CLUTTER_ROLES or re.search(r"display\s*:\s*none", known.get("style", "")):
            return CLUTTER
        if _names_clutter(f"{known.get('class', '')} {known.get('id', '')}", around):
            return CLUTTER
        if role == "article" or known.get("itemprop") == "articleBody":
            return ARTICLE
        if role == "main":
            return max(around, MAIN)
    return ARTICLE if tag == "article" else max(around, MAIN) if tag == "main" else around


def text_lines(page: str) -> list[tuple[str, int]]:
    """(text, meaning) of every block with text, in page order.

    Character references are decoded and white space inside a block is one
    space; a line break (``br``) is white space. Comments, scripts and styles
    have no lines, and clutter inside a sentence (a button) is left out of it.
    Unclosed and stray tags are read roughly as browsers do.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int, int]] = []  # open elements, with the two values below as they were before
    open_tags: Counter[str] = Counter()
    here = block = UNKNOWN  # what text is at this place, and in the innermost block around it
    at = 0

    def add(text: str) -> None:
        if here >= UNKNOWN or block < UNKNOWN:
            parts.append(unescape(text))

    def end_line() -> None:
        if parts and (text := " ".join("".join(parts).split())):
            lines.append((text, block))
        parts.clear()

    def close(tag: str) -> tuple[int, int]:
        """Leave elements up to and including the innermost ``tag``."""
        while True:
            name, *before = stack.pop()
            open_tags[name] -= 1
            if name == tag:
                return before[0], before[1]

    while found := _TAG.search(page, at):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in _RAW and not found[1]:
            end = _RAW[tag].search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in _BLOCKS:
            end_line()
        if found[1]:
            if open_tags[tag]:
                here, block = close(tag)
            continue
        if tag in _EMPTY:
            parts.append(" " if tag == "br" else "")
            continue
        if open_tags["head"] and tag not in _IN_HEAD:
            here, block = close("head")
        if tag in _BLOCKS and open_tags["p"]:
            here, block = close("p")
        if tag in ("li", "td", "th", "tr", "dt", "dd") and stack and stack[-1][0] == tag:
            here, block = close(tag)
        stack.append((tag, here, block))
        open_tags[tag] += 1
        here = _meaning(tag, found[3], here)
        if tag in _BLOCKS:
            block = here
    add(page[at:])
    end_line()
    return lines
