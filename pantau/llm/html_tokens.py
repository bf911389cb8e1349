"""An HTML page as a stream of tokens: tags with the elements around them, and texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?][^>]*>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([a-zA-Z][\w:-]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their own end tag.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that stand within a line; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold an article's text.
OUTSIDE = frozenset("""nav footer aside form script style noscript template head title button select option textarea
iframe object svg math canvas audio video dialog menu noembed noframes datalist""".split())
#: Words in an element's class, id or role that say that it is no part of an article.
ASIDE = frozenset("""ad ads adv advert adverts advertisement advertisements advertising sponsor sponsored promo promos
promotion promoted banner cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter
subscribe subscription signup login menu menus nav navbar navigation breadcrumb breadcrumbs sidebar widget widgets
related recommended recommendations share sharing social comment comments disqus reply replies respond footer masthead
topbar toolbar pagination pager copyright disclaimer search contentinfo complementary tags hidden""".split())
#: Words that say that an element holds the article.
INSIDE = frozenset("article main content post entry story articlebody".split())


class Element(NamedTuple):
    name: str
    key: str  # the name and the words of class and id, without numbers
    outside: bool
    inside: bool


class Text(NamedTuple):
    text: str


class Open(NamedTuple):
    element: Element


class Close(NamedTuple):
    element: Element


def element(name: str, attributes: str) -> Element:
    words: list[str] = []
    hidden = False
    for found in ATTRIBUTE.finditer(attributes) if attributes.strip() else ():
        label, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if label in ("class", "id", "role", "itemprop"):
            words += re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())
            if label == "itemprop" and value.lower() == "articlebody":
                words.append("articlebody")
        elif label == "hidden" or label == "style" and re.search(r"display\s*:\s*none", value):
            hidden = True
    inside = name in ("article", "main") or not INSIDE.isdisjoint(words)
    return Element(name, ".".join([name, *dict.fromkeys(words)]),
                   hidden or name in OUTSIDE or name not in ("html", "body", "article", "main") and not ASIDE.isdisjoint(words), inside)


def tokens(page: str) -> Iterator[Text | Open | Close]:
    """The page's tokens. Every element that opens closes: at its end tag, at one further out, where a
    paragraph or item can't go on, or at the end of the page. Comments are left out."""
    at, stack = 0, []
    known: dict[tuple[str, str], Element] = {}

    def text(piece: str) -> Iterator[Text]:
        if piece:
            yield Text(unescape(piece) if "&" in piece else piece)

    while found := TOKEN.search(page, at):
        yield from text(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            if any(e.name == name for e in stack):
                while (last := stack.pop()).name != name:
                    yield Close(last)
                yield Close(last)
            continue
        own = known.get((name, found[3])) or known.setdefault((name, found[3]), element(name, found[3]))
        if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or name not in INLINE:
            ended = {"p"} if name not in ("li", "dt", "dd", "tr", "td", "th", "option") else {"p", name}
            while stack and (stack[-1].name in ended or stack[-1].name in INLINE and any(e.name == "p" for e in stack)):
                yield Close(last := stack.pop())
                if last.name in ended:
                    break
        yield Open(own)
        if name in VOID or found[3].endswith("/") and name in ("svg", "path"):
            yield Close(own)
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>|\Z", re.IGNORECASE).search(page, at)
            yield Close(own)
            at = end.end()
        else:
            stack.append(own)
    yield from text(page[at:])
    while stack:
        yield Close(stack.pop())
