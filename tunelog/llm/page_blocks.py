"""Text blocks of web pages with the tags around them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

#: Elements whose content is not text.
RAW = frozenset("script style noscript template svg iframe object canvas textarea select option title head".split())
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start and end blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: Elements that an opening tag of the same kind closes, if no other block lies between.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    """One leaf block: its text, the names of the elements around it with the innermost last, and its share of linked text."""

    path: tuple[str, ...]
    text: str
    linked: float


@dataclass
class _Open:
    tag: str
    names: tuple[str, ...]
    is_block: bool = field(default=True)


def blocks(page: str | None) -> list[Block]:
    """Leaf text blocks in page order, with references decoded and white space as single spaces.

    A null page has none. Unclosed and stray tags are tolerated; text behind an
    unclosed script or style element belongs to that element.
    """
    page = page or ""
    found: list[Block] = []
    stack: list[_Open] = []
    parts: list[str] = []
    tags: Counter[str] = Counter()  # open elements by tag
    around: Counter[str] = Counter()  # names of open blocks
    linked = 0
    at = 0

    def close(depth: int) -> None:
        for element in stack[depth:]:
            tags[element.tag] -= 1
            if element.is_block:
                for name in (element.tag, *element.names):
                    around[name] -= 1
                    if not around[name]:
                        del around[name]
        del stack[depth:]

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            last = next((o for o in reversed(stack) if o.is_block), None)
            innermost = (last.tag, *last.names)[-1:] if last else ()
            found.append(Block((*around, *innermost), text, linked / len(text)))
        parts.clear()
        linked = 0

    while at < len(page):
        tag = _TOKEN.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if tags["a"] else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in INLINE and name != "a":
            parts.append(" " if name in ("br", "img") else "")
            continue
        if name != "a":
            finish()
        if tag[1]:
            if tags[name]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == name))
        elif name in RAW and name != "head":
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in SELF_CLOSING and tags[name]:
                last = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].is_block)
                if stack[last].tag == name:
                    close(last)
            names = tuple(x.lower() for groups in _NAMES.findall(tag[3]) for x in re.split(r"[\s_-]+", "".join(groups)) if x)
            stack.append(_Open(name, names, name != "a"))
            tags[name] += 1
            if name != "a":
                around.update((name, *names))
    finish()
    return found
