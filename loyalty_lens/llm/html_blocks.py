"""Cut a web page into its text blocks, each with the path of open elements above it."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Every alternative that begins ends too, as the text is searched up to its last ">" only, and no
# attempt to read attributes goes beyond the next "<". So broken pages take no longer than others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"<]*\"|'[^'<]*'|[^<>\"'])*+(?=>)|[^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that stand inside a line of text and do not end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new paragraph ends an open one, and so on.
_ENDS_BEFORE = {"p": "p", "li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th", "option": "option"}


#: Elements below this depth count as siblings, as in browsers; they add nothing to the path.
DEEPEST = 256


@dataclass
class Block:
    """A run of text without a block-level tag in it; ``path`` has each tag above it, and the words of class, id and role, once."""

    text: str
    path: tuple[str, ...]
    link_share: float


def text_blocks(page: str) -> list[Block]:
    """All blocks of a page in order. References are decoded once, white space is one space, empty blocks are left out.

    Scripts, styles and comments are no text. Unclosed and stray tags are tolerated:
    an end tag closes everything opened since its start tag, or nothing.
    """
    blocks: list[Block] = []
    open_tags: list[str] = []
    still_open: Counter[str] = Counter()
    # The path of each open element; those that add no name share it.
    paths: list[tuple[str, ...]] = [()]
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                blocks.append(Block(text, paths[-1], min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if still_open["a"]:
                linked += len(text)

    def close(tag: str) -> None:
        while still_open[tag]:
            closed = open_tags.pop()
            paths.pop()
            still_open[closed] -= 1
            if closed == tag:
                break

    end, unfinished = page.rfind(">") + 1, False
    for match in _MARKUP.finditer(page, 0, end):
        add(page[at : match.start()])
        at = match.end()
        unfinished = match["open_comment"] is not None or match["open_raw"] is not None
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if match["close"]:
            close(tag)
        elif tag not in VOID:
            if _ENDS_BEFORE.get(tag) in open_tags[-4:]:
                close(_ENDS_BEFORE[tag])
            above, attributes = paths[-1], match["attributes"] or ""
            if len(open_tags) < DEEPEST:
                found = _NAMES.findall(attributes) if "=" in attributes else ()
                words = [w for group in found for value in group for w in re.split(r"[\s_-]+", value.lower()) if w]
                new = [name for name in dict.fromkeys((tag, *words)) if name not in above]
                above = (*above, *new) if new else above
            open_tags.append(tag)
            still_open[tag] += 1
            paths.append(above)
    if not unfinished:
        add(page[at:end] + page[end:].partition("<!--")[0])
    end_block()
    return blocks
