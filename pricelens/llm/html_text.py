"""Main text of web pages by composite text density.

Every element gets a density: its characters for each tag, lowered by the share of them
that stands in links.  The element whose children have the largest sum of densities
holds the article.  Beside it, parts of its ancestors count as text when their own
density reaches the lowest density on the way from that element up to the body.
Elements that are never article text by their tag are left out first, and so are those
whose class, id or role has a word for another part of the page.  Such a word may also
describe the frame around the article ("has-sidebar"), so an element that holds the
article or most of the text stays, and the densities decide.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements without article text.
DROPPED_TAGS = frozenset("head nav header footer aside form script style template noscript iframe object svg math button select textarea dialog canvas audio video menu".split())
# Words in a class, id or role that mark other parts of a page.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs header masthead footer "
    "sidebar aside complementary cookie cookies consent gdpr notice notices alert popup modal overlay comment comments disqus reply replies share sharing social related "
    "recommended newsletter subscribe signup login search pagination pager widget toolbar contentinfo hidden".split()
)
_KEPT_TAGS = frozenset(("body", "html", "main", "article"))
# Blocks of an article's own text.  Their names often come from their words, such as the id of a heading.
_TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption dt dd td th".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = frozenset("script style textarea title iframe noscript".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section "
    "summary table tbody tfoot thead tr ul".split()
)
# An opening tag ends these open elements, up to the nearest of the enclosing ones.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}
_P_ENDS = ({"p"}, {"button", "table", "td", "th", "object"})

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is surely another part of the page; an article's own header holds its title."""
    if tag in DROPPED_TAGS and not (in_article and tag == "header"):
        return True
    return bool(attributes) and tag not in _KEPT_TAGS and bool(_HIDDEN.search(_NAMES.sub(" ", attributes)))


def _marked(tag: str, attributes: str, in_article: bool) -> str:
    """How the names of an element mark another part of the page: by a ``whole`` name, by a ``part`` of one, or not at all."""
    if not attributes or tag in _KEPT_TAGS or tag in _TEXT_TAGS:
        return ""
    words = DROPPED_WORDS - {"header"} if in_article else DROPPED_WORDS
    names = [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    if any(name.lower() in words for name in names):
        return "whole"
    return "part" if any(w.lower() in words for name in names for w in _WORD.findall(name)) else ""


class _Page:
    """Elements of a page in order, and its pieces of text with the element that holds each."""

    def __init__(self, source: str):
        self.tag, self.parent, self.last = ["html"], [0], [0]
        self.pieces: list[tuple[int, str | None]] = []  # None: a block begins or ends
        self.marked: dict[int, str] = {}
        self._read(source)
        if self.marked:
            self._leave_out()

    def _read(self, source: str) -> None:
        open_, dropped, at = [0], 0, 0  # dropped: depth of the outermost element left out
        while at < len(source):
            m = _TAG.search(source, at)
            if text := source[at : m.start() if m else len(source)]:
                if not dropped:
                    self.pieces.append((open_[-1], text))
            if not m:
                break
            at = m.end()
            name = (m[2] or m[5] or "").lower()
            if not name:
                continue
            if m[1] or m[4]:
                depth = next((k for k in range(len(open_) - 1, 0, -1) if self.tag[open_[k]] == name), 0)
                if depth:
                    dropped = self._close(open_, depth, dropped)
                elif name == "p" and not dropped:
                    self.pieces.append((open_[-1], None))
                continue
            for ends, within in filter(None, (_ENDS.get(name), _P_ENDS if name in BLOCK_TAGS else None)):
                for k in range(len(open_) - 1, 0, -1):
                    if self.tag[open_[k]] in within:
                        break
                    if self.tag[open_[k]] in ends:
                        dropped = self._close(open_, k, dropped)
                        break
            if name == "body" and dropped and self.tag[open_[dropped]] == "head":
                dropped = self._close(open_, dropped, dropped)
            attributes = m[3] or m[6] or ""
            node = len(self.tag)
            self.tag.append(name)
            self.parent.append(open_[-1])
            self.last.append(node)
            if not dropped and (name in BLOCK_TAGS or name in ("br", "td", "th")):
                self.pieces.append((node, None if name in BLOCK_TAGS else " "))
            if name in VOID_TAGS:
                continue
            open_.append(node)
            if not dropped:
                in_article = any(self.tag[k] == "article" for k in open_)
                if _is_dropped(name, attributes, in_article):
                    dropped = len(open_) - 1
                elif mark := _marked(name, attributes, in_article):
                    self.marked[node] = mark
            if name in RAW_TAGS:
                end = re.compile(rf"</{name}\b", re.I).search(source, at)
                at = end.start() if end else len(source)
        self._close(open_, 1, dropped)
        self.last[0] = len(self.tag) - 1

    def _close(self, open_: list[int], depth: int, dropped: int) -> int:
        """End the open elements from ``depth`` on; the new depth of what is left out."""
        for node in open_[depth:]:
            self.last[node] = len(self.tag) - 1
            if self.tag[node] in BLOCK_TAGS and (not dropped or depth <= dropped):
                self.pieces.append((node, None))
        del open_[depth:]
        return dropped if dropped < depth else 0

    def _leave_out(self) -> None:
        """Remove the text of marked elements, except those that hold the article or most of the text outside links."""
        n = len(self.tag)
        plain, linked, under = [0] * n, [False] * n, [False] * n
        for k in range(1, n):
            linked[k] = linked[self.parent[k]] or self.tag[k] == "a"
            under[k] = under[self.parent[k]] or k in self.marked
        unmarked = 0
        for node, text in self.pieces:
            if text and not linked[node]:
                plain[node] += len(text.strip())
                unmarked += 0 if under[node] else len(text.strip())
        for k in range(n - 1, 0, -1):
            plain[self.parent[k]] += plain[k]
        # An article inside a marked element counts if the page has no longer text outside of them.
        article = max((k for k in range(n) if self.tag[k] in ("main", "article")), key=lambda k: (self.tag[k] == "main", plain[k]), default=0)
        if plain[article] <= unmarked:
            article = 0
        out = bytearray(n)
        for k, mark in self.marked.items():
            if not out[k] and not k < article <= self.last[k] and not (mark == "part" and 2 * plain[k] > plain[0]):
                out[k : self.last[k] + 1] = b"\2" * (self.last[k] + 1 - k)
                out[k] = 1
        self.pieces = [(node, text) for node, text in self.pieces if not out[node] or out[node] == 1 and text is None]

    def chosen(self) -> list[tuple[int, int]]:
        """Ranges of elements that hold the article."""
        n = len(self.tag)
        chars, tags, link_chars, link_tags = [0] * n, [1] * n, [0] * n, [0] * n
        for node, text in self.pieces:
            if text:
                chars[node] += len(text.strip())
        for k in range(n - 1, 0, -1):
            if self.tag[k] == "a":
                link_chars[k], link_tags[k] = chars[k], tags[k]
            up = self.parent[k]
            for counts in (chars, tags, link_chars, link_tags):
                counts[up] += counts[k]
        share = link_chars[0] / max(1, chars[0])

        def density(k: int) -> float:
            c, linked = chars[k], link_chars[k]
            if not c:
                return 0.0
            base = math.log(c / max(1, c - linked) * linked + share * c + math.e)
            return c / tags[k] * math.log(1 + c / max(1, linked) * tags[k] / max(1, link_tags[k])) / max(1.0, base)

        own = [density(k) for k in range(n)]
        sums = [0.0] * n
        for k in range(1, n):
            sums[self.parent[k]] += own[k]
        best = max(range(n), key=lambda k: (sums[k], own[k]))
        path, k = [best], best
        while k:
            k = self.parent[k]
            path.append(k)
        landmark = [k for k in path if self.tag[k] == "article"]
        if landmark:
            return [(landmark[-1], self.last[landmark[-1]])]
        least, above = min(own[k] for k in path), set(path)
        beside = [k for k in range(1, n) if self.parent[k] in above and self.parent[k] != best and k not in above]
        headings = ("h1", "h2", "h3", "h4", "h5", "h6")
        keep = [k for k in beside if own[k] >= least and own[k] and 2 * link_chars[k] < chars[k] or self.tag[k] in headings and not link_chars[k]]
        return [(k, self.last[k]) for k in [best, *keep]] + [(k, k) for k in path[1:]]


def main_text(source: str) -> str:
    """The article of an HTML page: blocks joined by line ends, white space inside them by single spaces."""
    page = _Page(source)
    if not any(text and text.strip() for _, text in page.pieces):
        return ""
    inside = bytearray(len(page.tag))
    for a, b in page.chosen():
        inside[a : b + 1] = b"\1" * (b + 1 - a)
    blocks: list[list[str]] = [[]]
    for node, text in page.pieces:
        if text is None:
            if blocks[-1]:
                blocks.append([])
        elif inside[node]:
            blocks[-1].append(text)
    return "\n".join(filter(None, (" ".join(html.unescape("".join(b)).split()) for b in blocks)))


def _extract(batches):
    for batch in batches:
        for k in range(0, len(batch), 200):
            part = batch.slice(k, 200)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([main_text(x or "") for x in part.column(len(part.columns) - 1).to_pylist()], pa.string())], [*part.schema.names[:-1], "text"])


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of each page and its main text as ``text``.

    NULL counts as an empty page; a page without text gives an empty text.  Pages are
    read whole, however long or malformed.
    """
    source = pages.select(*keep, F.col(html_column).alias("__html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(_extract, f"{fields}, text string")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all stored web pages and its length in characters."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
