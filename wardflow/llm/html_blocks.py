"""Leaf text blocks of a web page, each with the elements it stands in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)",
    re.DOTALL)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

# Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "title", "textarea", "select",
          "button", "math", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; every other one starts a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "br"}
# An open element of the first kind ends where one of the second kind starts.
_ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
         "th": {"td", "th", "tr"}, "option": {"option"}}
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}


class Block(NamedTuple):
    text: str
    linked: int
    path: tuple[str, ...]


def _names(tag: str, attributes: str) -> str:
    """The tag, then the words of its class, id and role."""
    marks = " ".join(a or b or c for a, b, c in _MARKS.findall(attributes)) if attributes else ""
    return f"{tag} {marks.lower()}".strip()


def leaf_blocks(page: str) -> list[Block]:
    """Non-empty blocks in page order, with decoded characters and single spaces.

    ``linked`` counts the characters inside links.  Unclosed elements end with
    the one around them; tags that close nothing are skipped.
    """
    blocks: list[Block] = []
    stack: list[str] = []
    paths: list[str] = []
    parts: list[str] = []
    linked = silent = at = 0

    def close_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, min(linked, len(text)), tuple(paths)))
        parts.clear()
        linked = 0

    def pop() -> None:
        nonlocal silent
        silent -= stack.pop() in SILENT
        paths.pop()

    while True:
        tag = _TAG.search(page, at)
        text = page[at: tag.start() if tag else len(page)]
        if text and not silent:
            parts.append(text)
            if "a" in stack:
                linked += len(text.strip())
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close_block()
        if tag[1]:
            if name in stack:
                while stack[-1] != name:
                    pop()
                pop()
            continue
        if name in VOID:
            continue
        if name == "body":
            while "head" in stack:
                pop()
        if name not in INLINE and stack:
            last = next((t for t in reversed(stack) if t not in INLINE), None)
            if last in _ENDS and (_ENDS[last] is None or name in _ENDS[last]):
                while stack[-1] != last:
                    pop()
                pop()
        if name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        stack.append(name)
        paths.append(_names(name, tag[3]))
        silent += name in SILENT
    close_block()
    return blocks
