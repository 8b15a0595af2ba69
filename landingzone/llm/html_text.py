"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks. A classifier turns what is known of each block (the elements around it, their
class names, its share of link text, its length) into a cost for calling it boilerplate or content; these are the
capacities to the two terminals. Neighbouring blocks, and blocks under one parent, are tied to each other, the more
closely the nearer they stand in the document tree. The cheapest cut separates content from boilerplate.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text no reader sees as text.
SILENT = frozenset(
    "script style noscript template svg math head title iframe object embed canvas audio video map "
    "select option datalist button textarea input".split()
)
# Elements that end the block before them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements that may stand in a head; any other ends it, even without an end tag.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Elements that a slash in their start tag closes, as it does for all elements inside the first two.
SELF_CLOSED = frozenset(["svg", "math", "iframe"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
# Words in class names, ids and roles.
CONTENT_WORDS = frozenset("article articlebody content entry main post story text".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adbox adsense advert advertisement adverts alert alertdialog author-box banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus feedback "
    "footer gdpr legal links login masthead menu menubar modal nav navbar navigation newsletter notice notification overlay "
    "pager pagination paywall popup promo promoted promotion recommended related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar topbar tracking widget".split()
)
_WORD = re.compile(r"[a-z]+(?:-box)?")
_CAMEL = re.compile(r"([a-z])([A-Z])")
_OPEN_END = re.compile(r"<[!/a-zA-Z][^<>]*\Z")


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]
    belief: float
    doubtful: tuple[int, ...]


class _Blocks(HTMLParser):
    """Collects text blocks with the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, float, bool]] = [("", 0, 0.0, False)]
        # Open elements that a form or a name marks as boilerplate, which holds only if they enclose little of the page.
        self.doubtful: list[tuple[int, ...]] = [()]
        self.articles = 0
        self.count = self.silent = self.links = self.linked = 0
        self.parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, belief, inside = self.open[-1]
            words = text.count(" ") + 1
            share = min(1.0, self.linked / max(1, sum(map(len, self.parts))))
            belief += min(words, 40) / 20 - 0.6 - 4 * share + (0.5 if text[-1] in ".!?" else 0) + (2 if inside else 0)
            self.blocks.append(Block(text, tuple(i for _, i, _, _ in self.open), belief, self.doubtful[-1]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.close_to("head")
        if tag in BLOCKS:
            self.flush()
            if any(t == "p" for t, *_ in self.open):
                self.close_to("p")
            if tag in ("li", "dt", "dd", "tr", "td", "th") and self.open[-1][0] == tag:
                self.close_to(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, _, belief, inside = self.open[-1]
        doubtful = self.doubtful[-1]
        self.count += 1
        if tag in CONTENT_TAGS:
            inside = True
            # Later articles may be comments or teasers.
            if tag == "main" or not self.articles:
                doubtful = ()
            self.articles += tag == "article"
        if tag in BOILERPLATE_TAGS or (tag == "header" and not inside):
            belief -= 8
        if tag == "form":
            doubtful += (self.count,)
        if attrs and tag not in ("html", "body"):
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label"))
            words = set(_WORD.findall(_CAMEL.sub(r"\1 \2", named).lower())) if named else set()
            if any(k == "hidden" for k, _ in attrs):
                belief -= 8
            elif words & BOILERPLATE_WORDS:
                doubtful += (self.count,)
            elif words & CONTENT_WORDS:
                belief += 1
            elif "header" in words and not inside:
                belief -= 8
        self.open.append((tag, self.count, belief, inside))
        self.doubtful.append(doubtful)
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.open[-1][0] == tag and any(t in SELF_CLOSED for t, *_ in self.open):
            self.close_to(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if any(t == tag for t, *_ in self.open):
            self.close_to(tag)

    def close_to(self, tag: str) -> None:
        while True:
            name = self.open.pop()[0]
            self.doubtful.pop()
            self.silent -= name in SILENT
            self.links -= name == "a"
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close_to("head")
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order. A tag or comment that the page's end cuts off is left out."""
    parser = _Blocks()
    parser.feed(_OPEN_END.sub("", html))
    # What the parser still holds is not complete.
    if parser.rawdata.startswith("<!--"):
        parser.rawdata = ""
    parser.close()
    parser.flush()
    return _weighed(parser.blocks)


def _weighed(blocks: list[Block]) -> list[Block]:
    """Blocks in doubtful elements lose belief, the less the larger the part of the page's text that the element encloses."""
    size: dict[int, int] = {}
    for block in blocks:
        for i in block.doubtful:
            size[i] = size.get(i, 0) + len(block.text)
    total = sum(len(b.text) for b in blocks)
    return [b._replace(belief=b.belief - sum(8 * (1 - size[i] / total) ** 2 for i in b.doubtful)) for b in blocks]


def ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and between blocks that follow each other under one parent."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            shared = sum(1 for _ in _common(before, block.path))
            edges.append((i - 1, i, 1.5 * 0.5 ** (len(before) + len(block.path) - 2 * shared)))
        parent = block.path[-2] if len(block.path) > 1 else 0
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, 0.5))
        last[parent] = i
    return edges


def _common(a: tuple[int, ...], b: tuple[int, ...]) -> Iterator[int]:
    for x, y in zip(a, b, strict=False):
        if x != y:
            return
        yield x


def source_side(beliefs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source under a minimum cut.

    A node's belief is its capacity from the source if positive, else to the sink. Flow is pushed along shortest
    paths until none is left; then the source still reaches exactly its own side.
    """
    n = len(beliefs)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, belief in enumerate(beliefs):
        a, b = (source, i) if belief > 0 else (i, sink)
        room[a][b] = abs(belief)
        room[b][a] = 0.0
    for a, b, tie in edges:
        room[a][b] = room[a].get(b, 0.0) + tie
        room[b][a] = room[b].get(a, 0.0) + tie
    while True:
        came: dict[int, int] = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return [i in came for i in range(n)]
        path, at = [], sink
        while at != source:
            path.append((came[at], at))
            at = came[at]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def content_side(beliefs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The minimum cut, with flow only where it is in doubt.

    A node whose belief outweighs its undecided ties is on its own side in every minimum cut, and then its ties count
    as belief for its neighbours. That settles most pages, so a page with very many blocks stays cheap.
    """
    beliefs, near = list(beliefs), [{} for _ in beliefs]
    for a, b, tie in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + tie
    side: list[bool | None] = [None] * len(beliefs)
    queue = list(range(len(beliefs)))
    while queue:
        i = queue.pop()
        if side[i] is None and abs(beliefs[i]) > sum(near[i].values()):
            side[i] = beliefs[i] > 0
            for j, tie in near[i].items():
                del near[j][i]
                beliefs[j] += tie if side[i] else -tie
                queue.append(j)
    left = [i for i, s in enumerate(side) if s is None]
    if left:
        at = {i: k for k, i in enumerate(left)}
        within = [(at[i], at[j], tie) for i in left for j, tie in near[i].items() if i < j]
        for i, kept in zip(left, source_side([beliefs[i] for i in left], within), strict=True):
            side[i] = kept
    return [bool(s) for s in side]


def main_text(html: str | None) -> str:
    """The blocks on the content side, one a line. Empty if there are none, or no page."""
    blocks = blocks_of(html or "")
    beliefs = [b.belief for b in blocks]
    if not blocks or max(beliefs) <= 0:
        return ""
    kept = [True] * len(blocks) if min(beliefs) > 0 else content_side(beliefs, ties(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract(pages: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of each page with its main ``text`` and ``n_chars``, the number of its code points."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch["__html"]]
            columns = [batch[k] for k in keep] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "text", "n_chars"])

    schema = pages.select(*keep).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*keep, F.col("html").alias("__html")).mapInArrow(read, schema)
