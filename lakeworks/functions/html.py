"""Small per-page HTML helpers for the page clean-up jobs.

Spark's regular expressions cannot match an element to its own end tag when elements of the same
name nest, so the few operations that need that (removing a cell with everything inside it,
cutting out an editor paragraph) use the balanced ``div`` scanner below, called from a vectorised
pandas UDF one page at a time. Everything else in the clean-up is built-in Spark string functions.
"""

from __future__ import annotations

import re

_DIV_TAG = re.compile(r"<(/?)div\b[^>]*>", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_TAG = re.compile(r"<[^>]*>")

# The entities decoded in editor code lines, with the characters they stand for (&nbsp; is U+00A0).
CODE_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&", "&quot;": '"', "&#39;": "'", "&nbsp;": "\u00a0"}
_ENTITY = re.compile("|".join(re.escape(k) for k in CODE_ENTITIES))


def div_end(html: str, start: int) -> int | None:
    """End offset (exclusive) of the ``div`` whose start tag begins at ``start``; None if unclosed."""
    depth = 0
    for m in _DIV_TAG.finditer(html, start):
        depth += -1 if m.group(1) else 1
        if depth == 0:
            return m.end()
    return None


def div_spans(html: str, start_tag: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, end of start tag, end)`` of every balanced div whose start tag matches ``start_tag``."""
    out = []
    for m in start_tag.finditer(html):
        end = div_end(html, m.start())
        if end is not None:
            out.append((m.start(), m.end(), end))
    return out


def inner(html: str, span: tuple[int, int, int]) -> str:
    """Inner HTML of a div span: between its start tag and its ``</div>``."""
    start, tag_end, end = span
    close = html.rfind("</", tag_end, end)
    return html[tag_end:close]


def remove_spans(html: str, spans: list[tuple[int, int]]) -> str:
    """The text with every (possibly overlapping or nested) span cut out."""
    if not spans:
        return html
    out, pos = [], 0
    for s, e in sorted(spans):
        if e <= pos:
            continue
        if s > pos:
            out.append(html[pos:s])
        pos = max(pos, e)
    out.append(html[pos:])
    return "".join(out)


_CODE_CELL = re.compile(r'<div\s+class="cell border-box-sizing code_cell[^"]*"[^>]*>')
_PROMPT = re.compile(r'<div\s+class="prompt[^"]*"[^>]*>')
_PRE = re.compile(r"<pre\b[^>]*>(.*?)</pre>", re.DOTALL)
DEAD_LINK = '<link rel="stylesheet" href="custom.css">'


def _empty_code(cell: str) -> bool:
    codes = _PRE.findall(cell)
    return bool(codes) and all(_SPACE.sub("", c) == "<span></span>" for c in codes)


def strip_page(html: str | None) -> str | None:
    """Removes empty code cells, prompt divs and the dead stylesheet link; all else stays."""
    if html is None:
        return None
    cuts = [(s, e) for s, _, e in div_spans(html, _CODE_CELL) if _empty_code(html[s:e])]
    cuts += [(s, e) for s, _, e in div_spans(html, _PROMPT)]
    pos = html.find(DEAD_LINK)
    while pos >= 0:
        cuts.append((pos, pos + len(DEAD_LINK)))
        pos = html.find(DEAD_LINK, pos + 1)
    return remove_spans(html, cuts)


_PARAGRAPH = re.compile(r'<div\s+class="paragraph"[^>]*>')
_TEXT = re.compile(r'<div\s+class="text"[^>]*>')
_PLAIN = re.compile(r'<div\s+class="text plain"[^>]*>')
_ACE = re.compile(r'<div\s+class="(?:[^"]*\s)?ace_line(?:\s[^"]*)?"[^>]*>')


def decode_code_entities(text: str) -> str:
    return _ENTITY.sub(lambda m: CODE_ENTITIES[m.group(0)], text)


def paragraph_blocks(html: str | None) -> list[tuple[int, int, str, str]]:
    """``(container, block, kind, content)`` for every editor paragraph, text → code → output."""
    if html is None:
        return []
    out = []
    for ci, span in enumerate(div_spans(html, _PARAGRAPH)):
        body = html[span[0]:span[2]]
        blocks = []
        text = div_spans(body, _TEXT)
        if text:
            blocks.append(("text", inner(body, text[0])))
        lines = div_spans(body, _ACE)
        if lines:
            blocks.append(("code", "\n".join(decode_code_entities(_TAG.sub("", inner(body, s))) for s in lines)))
        plain = div_spans(body, _PLAIN)
        if plain:
            blocks.append(("output", inner(body, plain[0])))
        out.extend((ci, bi, kind, content) for bi, (kind, content) in enumerate(blocks))
    return out
