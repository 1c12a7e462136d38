"""Product cards out of one listing page's HTML.

Pages are read the way a browser repairs them: void elements never hold
children, an unclosed ``td``/``th``/``tr``/``li``/``p`` is closed by the next
sibling of its kind, a ``tr`` directly under ``table`` gets an implied
``tbody``, stray end tags are ignored and script text is not markup.

No tree is built.  One pass over the tags keeps the place in the page: the open
elements, and how far the selectors of the card fields have matched on the way
down to them.  Text is kept only where a selector has matched in full.  Pages
repeat their markup from card to card, so where a tag leads from a place is
remembered.

This is the per-page helper of the extraction job; Spark hands it pages in
Arrow batches and does all the grouping and joining.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"})
RAW_TAGS = ("script", "style")

CARD_CLASS = "product-item"
#: Selectors of the card fields, as the shop's listing markup lays them out.  Every part matches below the card and below the part before it.
SELECTORS = (
    ".product-img a img",
    ".product-info .product-title a",
    ".product-info .product-price .price-top .old-price",
    ".product-info .product-price .price-bottom .item-price",
    ".product-info .product-promotion table tbody tr",
)
IMAGE, NAME, OLD_PRICE, CURRENT_PRICE, SPEC_ROW = range(len(SELECTORS))
_PARTS = tuple(tuple(s.split()) for s in SELECTORS)
_START = (0,) * len(SELECTORS)

_TABLE_SECTIONS = ("tbody", "thead", "tfoot")
_TABLE_PARTS = frozenset({"table", "caption", "tr", "td", "th", *_TABLE_SECTIONS})
_BLOCK_CLOSES_P = frozenset({
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1",
    "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
    "table", "ul"})
#: Start tags that close an open element of these kinds, unless one of the others is nearer.
_CLOSES = {"td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")), "tr": (("tr",), ("table",)),
           **dict.fromkeys(_TABLE_SECTIONS, (_TABLE_SECTIONS, ("table",))), "li": (("li",), ("ul", "ol")),
           "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",))}
_P_SCOPE = ("button", "table", "td", "th")

_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(?!["'])([^\s>]*+)))?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_TAG_END = rf"(?:[\s/]++|{re.sub(r'[(](?![?])', '(?:', _ATTRIBUTE)})*+"
_RAW = "|".join(rf"(?i:{tag})(?=[\s/>]){_TAG_END}>.*?(?=(?i:</{tag})[\s/>]|\Z)" for tag in RAW_TAGS)
#: Tags, comments and the like; elements whose content is no markup up to their end tag.
_MARKUP = re.compile(rf"(<(?:{_RAW}|/?[a-zA-Z][^\s/>]*+{_TAG_END}>|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>))", re.S)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_END})>")


def _attribute(attributes: str, name: str) -> str | None:
    """The value of the first attribute called ``name``; '' if it has none."""
    for m in _ATTRIBUTES.finditer(attributes):
        if m[1].lower() == name:
            return unescape(m[2] or m[3] or m[4] or "")
    return None


class _Place:
    """The innermost open element, with those around it in ``above``."""

    __slots__ = ("above", "inside", "tag", "texts")

    def __init__(self, above: _Place | None, tag: str, inside: tuple[tuple[int, ...], ...], texts: int) -> None:
        self.above, self.tag = above, tag
        #: For each card around this place, from outside in, how many parts of its selectors have matched.
        self.inside = inside
        #: The number of texts being collected here.
        self.texts = texts


_PAGE = _Place(None, "#document", (), 0)

#: What an element matches: numbers of cards around it, each with a field, or with None for a card that begins here.
_Found = tuple[tuple[int, int | None], ...]
#: How many texts and cards go on after a tag has closed elements, what it matches then, its ``src``, and the raw text after it.
_Change = tuple[int, int, _Found, str | None, str]

#: Longer markup is not remembered.
LONG_MARKUP = 400


def _close(place: _Place, kinds: tuple[str, ...], scope: tuple[str, ...]) -> _Place:
    """The place after closing the innermost open element among ``kinds``, unless a ``scope`` element is nearer."""
    at = place
    while at.above:
        if at.tag in kinds:
            return at.above
        if at.tag in scope:
            break
        at = at.above
    return place


@lru_cache(maxsize=1 << 14)
def _open(above: _Place, tag: str, classes: str) -> tuple[_Place, _Found]:
    """The place after opening an element, and what the element matches."""
    names = classes.split()
    named = {tag, *("." + c for c in names)}
    inside, found = [], []
    for card, reached in enumerate(above.inside):
        hit = [parts[n] in named for parts, n in zip(_PARTS, reached, strict=True)]
        full = [k for k, h in enumerate(hit) if h and reached[k] + 1 == len(_PARTS[k])]
        found += [(card, k) for k in full]
        inside.append(tuple(n + (h and k not in full) for k, (n, h) in enumerate(zip(reached, hit, strict=True))))
    texts = above.texts + sum(k != IMAGE for _, k in found)
    if CARD_CLASS in names:
        found.append((len(inside), None))
        inside.append(_START)
    return above if tag in VOID_TAGS else _Place(above, tag, tuple(inside), texts), tuple(found)


def _start(place: _Place, tag: str, classes: str) -> tuple[_Place, _Place, _Found]:
    """The place after a start tag has closed what it closes, the place after it, and what it matches."""
    if tag in _CLOSES:
        place = _close(place, *_CLOSES[tag])
    if tag in _BLOCK_CLOSES_P:
        place = _close(place, ("p",), _P_SCOPE)
    kept, found = place, ()
    if tag in ("td", "th", "tr") and place.tag == "table":
        place, found = _open(place, "tbody", "")
    if tag in ("td", "th") and place.tag in _TABLE_SECTIONS:
        place, more = _open(place, "tr", "")
        found += more
    # A browser ignores the self-closing slash on elements that are not void.
    place, more = _open(place, tag, classes)
    return kept, place, found + more


def _end(place: _Place, tag: str) -> _Place:
    """The place after an end tag."""
    if tag == place.tag:
        return place.above
    if tag in VOID_TAGS:
        return place
    # Inside a table cell, only end tags of table parts reach what was opened before the cell.
    return _close(place, (tag,), ("table",) if tag in _TABLE_PARTS else ("td", "th", "caption", "table"))


@lru_cache(maxsize=1 << 14)
def _follow(place: _Place, markup: str) -> tuple[_Place, _Change | None]:
    """The place after a piece of markup, and what changes there for texts and cards, if anything does."""
    m = _TAG.match(markup)
    if not m:
        return place, None
    tag, attributes, raw = m[2].lower(), m[3], markup[m.end():]
    if m[1]:
        kept = after = _end(place, tag)
        found, src = (), None
    else:
        classes = (_attribute(attributes, "class") or "") if place.inside or CARD_CLASS in attributes else ""
        kept, after, found = _start(place, tag, classes)
        src = _attribute(attributes, "src") if any(field == IMAGE for _, field in found) else None
    if found or raw or (kept.texts, len(kept.inside)) != (place.texts, len(place.inside)):
        return after, (kept.texts, len(kept.inside), found, src, raw)
    return after, None


def extract_cards(html: str) -> list[tuple]:
    """(card_pos, image, name, old_price_text, current_price_text, spec_rows) per card.

    Cards are the elements whose class list holds ``product-item``, in
    document order.  Text fields join the text of every match ('' if none);
    image is the ``src`` of the first matching img, None if there is none.
    """
    place = _PAGE
    cards: list[list[list]] = []
    # The cards around the place and the texts being collected there, from outside in.
    around: list[list[list]] = []
    texts: list[list[str]] = []
    pieces = iter(_MARKUP.split(html))
    for data in pieces:
        if texts and data:
            data = unescape(data)
            for text in texts:
                text.append(data)
        markup = next(pieces, "")
        place, change = _follow(place, markup) if len(markup) < LONG_MARKUP else _follow.__wrapped__(place, markup)
        if not change:
            continue
        n_texts, n_cards, found, src, raw = change
        del texts[n_texts:], around[n_cards:]
        for card, field in found:
            if field is None:
                cards.append([[] for _ in SELECTORS])
                around.append(cards[-1])
            elif field == IMAGE:
                around[card][IMAGE].append(src)
            else:
                texts.append([])
                around[card][field].append(texts[-1])
        # An element that holds nothing is over at once.
        del texts[place.texts:], around[len(place.inside):]
        if raw:
            for text in texts:
                text.append(raw)
    joined = lambda texts: "".join("".join(t) for t in texts)
    return [(pos, card[IMAGE][0] if card[IMAGE] else None, joined(card[NAME]), joined(card[OLD_PRICE]), joined(card[CURRENT_PRICE]),
             ["".join(t) for t in card[SPEC_ROW]]) for pos, card in enumerate(cards)]
