"""The main text of web pages, by a minimum cut over their blocks.

Every block of a page is a node.  What its tags, names and text say about it
becomes a capacity to the source (content) or the sink (boilerplate); blocks next
to each other or under one parent are joined by edges that cost something to cut.
The minimum cut is the labelling that contradicts the evidence least.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_DROPPED = "script|style|noscript|template|textarea|select|button|svg|iframe|object|canvas|audio|video|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_DROPPED})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of these kinds ends where the next one of its group starts.
_ENDS = {"p": _BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
         "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

# Evidence for content (positive) or boilerplate (negative), as log odds.
_TAG_EVIDENCE = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0}
_BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|promo|promotion|sponsor(?:ed)?|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?"
    r"|comments?|disqus|repl(?:y|ies)|respond|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|share|sharing|social|related|recommended"
    r"|footer|header|masthead|toolbar|subscribe|subscription|newsletter|signup|login|search|widget|copyright|legal|disclaimer|pagination|pager|tags?)(?=$|[\s_-])",
    re.I,
)
_CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|text|body|main)(?=$|[\s_-])", re.I)
# Names that tell what a page has or lacks, or where a story is placed, not what the element is.
_MODIFIER = re.compile(
    r"(?<![^\s_-])(?:(?:has|with|without|no)[-_]\S*|comments?[-_](?:open|closed|enabled|disabled)(?!\S)"
    r"|(?:side|search|header|notice|alert|legal|tags?|share|widget)[-_](?=(?:story|article|post|page|entry|text)(?!\S)))", re.I,
)
# Boxes filled with articles other than the page's own.
_OTHER_ARTICLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|promo|promotion|sponsor(?:ed)?|comments?|disqus|repl(?:y|ies)|respond|related|recommended)(?=$|[\s_-])", re.I
)
_SENTENCE_END = re.compile(r"[.!?:;]")


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with what is known about it."""

    text: str
    parents: tuple[int, ...]  # numbers of the open block elements, outermost first
    evidence: float
    # For text in an article or main element: what the names of the elements around it
    # took from the evidence; infinite in a box of other articles.
    around: float | None = None


def _own_evidence(tag: str, attributes: str, in_article: bool) -> tuple[float, float]:
    """An element's evidence, and how much its name took from it (see ``Block.around``)."""
    evidence = _TAG_EVIDENCE.get(tag, 0.0)
    if tag == "header" and not in_article:
        evidence -= 9.0
    if attributes:
        if _HIDDEN.search(attributes):
            return -99.0, math.inf
        names = _MODIFIER.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)))
        if names and tag not in ("html", "body"):
            # An article's own names often list its tags; they count only if they make it another kind of text.
            if (_OTHER_ARTICLES if tag in ("article", "main") else _BOILERPLATE_NAME).search(names):
                return evidence - 9.0, math.inf if _OTHER_ARTICLES.search(names) else 9.0
            if _CONTENT_NAME.search(names):
                evidence += 2.0
    return evidence, 0.0


def _free_wrapped_articles(blocks: list[Block]) -> None:
    """Take back what the names of wrappers say against the page's own article.

    A name that stands around all articles of a page, and around more text than is
    content without them, belongs to a wrapper of the page, not to a box beside it.
    """
    inside = [b for b in blocks if b.around is not None and b.around < math.inf]
    shared = min((b.around for b in inside), default=0.0)
    if shared and sum(len(b.text) for b in inside) > sum(len(b.text) for b in blocks if b.evidence > 0):
        for block in inside:
            block.evidence += shared


def page_blocks(html: str) -> list[Block]:
    """Split a page into its text blocks; unclosed and misnested tags are tolerated."""
    blocks: list[Block] = []
    # Tag, number, evidence with that of all parents, what names took from it, and that around the outermost article.
    stack: list[tuple[str, int, float, float, float | None]] = [("", 0, 0.0, 0.0, None)]
    text: list[str] = []
    linked = links = count = at = 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split()) if text else ""
        text.clear()
        if joined:
            evidence = stack[-1][2] + min(2.0, len(joined) / 100)
            if _SENTENCE_END.search(joined[-1]):
                evidence += 0.5
            if linked > 0.5 * len(joined):
                evidence -= 3.0
            if any(s[0] in ("h1", "h2", "h3") for s in stack[-2:]):
                evidence += 0.5
            blocks.append(Block(joined, tuple(s[1] for s in stack if s[0] in _BLOCKS), evidence, stack[-1][4]))
        linked = 0

    for match in _MARKUP.finditer(html):
        if match.start() > at:
            piece = html[at : match.start()]
            text.append(piece)
            linked += len(piece) if links else 0
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag == "a":
            links = 0 if match[2] else 1
        is_block = tag in _BLOCKS
        if is_block:
            close()
        if match[2]:
            # Close the element and what was left open in it; a stray end tag closes nothing.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in _BLOCKS and not is_block:
                    break
        elif tag not in _VOID:
            if is_block:
                links = 0
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in _BLOCKS:
                        if tag in _ENDS.get(stack[i][0], ()):
                            del stack[i:]
                        break
            count += 1
            evidence, named, around = stack[-1][2:]
            if around is None and tag in ("article", "main"):
                around = named
            if is_block or match[4]:
                own, by_name = _own_evidence(tag, match[4], any(s[0] == "article" for s in stack))
                evidence, named = evidence + own, named + by_name
            if is_block:
                # Inline elements left open do not reach into the next block.
                while stack[-1][0] and stack[-1][0] not in _BLOCKS:
                    stack.pop()
            stack.append((tag, count, evidence, named, around))
    text.append(html[at:])
    close()
    _free_wrapped_articles(blocks)
    return blocks


def _edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Smoothness: neighbours in the page, stronger the more parents they share; next under the same parent."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].parents
            shared = sum(a == b for a, b in zip(before, block.parents, strict=False))
            edges.append((i - 1, i, 1.5 * shared / max(len(before), len(block.parents), 1)))
        parent = block.parents[:-1]
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, 0.5))
        last[parent] = i
    return edges


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source.

    ``evidence`` is a node's capacity to the source if positive, to the sink if
    negative; ``edges`` are undirected.  Maximum flow by shortest augmenting paths,
    from one node at a time.  What such a search reaches without finding the sink
    never will, so no later search enters it.
    """
    room: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in edges:
        if weight > 0:
            room[a][b] = room[a].get(b, 0.0) + weight
            room[b][a] = room[b].get(a, 0.0) + weight
    left = list(evidence)
    kept = [False] * len(evidence)
    for source in range(len(evidence)):
        while left[source] > 1e-9 and not kept[source]:
            came, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                node = queue.popleft()
                for other, free in room[node].items():
                    if free > 1e-9 and other not in came and not kept[other]:
                        came[other] = node
                        if left[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in came:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(-left[end], left[source], *(room[b][a] for a, b in zip(path, path[1:], strict=False)))
            left[end] += flow
            left[source] -= flow
            for a, b in zip(path, path[1:], strict=False):
                room[b][a] -= flow
                room[a][b] += flow
    return kept


def main_text(html: str | None) -> str:
    """The article's blocks, one per line, without what surrounds it."""
    blocks = page_blocks(html or "")
    keep = minimum_cut([b.evidence for b in blocks], _edges(blocks))
    return "\n".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def with_main_text(pages: DataFrame, html_column: str = "html", text_name: str = "text") -> DataFrame:
    """Replace the markup of whole pages by their main text.

    A NULL or empty page, and one without any content, gives an empty text.  Other
    columns are kept, but for one already named ``text_name``.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_name)]
    schema = pages.select(*[f"`{c}`" for c in kept]).withColumn(text_name, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(html_column)], pa.string())
            yield pa.record_batch([*(batch.column(c) for c in kept), texts], [*kept, text_name])

    return pages.mapInArrow(run, schema)
