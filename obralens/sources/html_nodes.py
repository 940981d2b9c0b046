"""Captured pages to an element table.

Browser locators ("the element containing this text", "its nearest card",
"the next link") become filters and joins once a page is a table of
elements with pre-order intervals: ``node_id`` is the element's position in
document order and ``end_id`` the id of its last descendant, so ``a`` is an
ancestor of ``n`` exactly when ``a.node_id < n.node_id <= a.end_id``.

Tokenising runs in Python workers through ``mapInArrow`` with the standard
library's HTML parser, one page at a time; everything after it is Spark.
A page's text is kept once, and
elements point into it.  Script and style text is dropped.  A node is hidden when it or an ancestor
has the ``hidden`` attribute or an inline ``display:none`` or
``visibility:hidden`` style.  ``text`` joins all text of an element as it
stands in the markup; ``reader_text`` is what a reader sees of it: visible
parts only, with a line break between blocks and a blank between table cells.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.session import make_importable

# One row for each page.  The lists have one entry for each element, in document order; an element's text is
# a stretch of ``parts`` and what a reader sees of it one of ``seen_parts``, so no text is stored twice for its depth.
_PAGE_SCHEMA = pa.schema([
    ("capture_id", pa.int64()), ("parts", pa.list_(pa.string())), ("seen_parts", pa.list_(pa.string())),
    ("ends", pa.list_(pa.int32())), ("parents", pa.list_(pa.int32())), ("depths", pa.list_(pa.int32())),
    ("tags", pa.list_(pa.string())), ("attributes", pa.list_(pa.map_(pa.string(), pa.string()))),
    ("own_texts", pa.list_(pa.string())), ("part_from", pa.list_(pa.int32())), ("part_to", pa.list_(pa.int32())),
    ("seen_from", pa.list_(pa.int32())), ("seen_to", pa.list_(pa.int32())), ("visibles", pa.list_(pa.bool_())),
    ("read_by", pa.list_(pa.string())),
])
_PAGE_COLUMNS = (
    "capture_id bigint, parts array<string>, seen_parts array<string>, ends array<int>, parents array<int>, "
    "depths array<int>, tags array<string>, attributes array<map<string,string>>, own_texts array<string>, "
    "part_from array<int>, part_to array<int>, seen_from array<int>, seen_to array<int>, visibles array<boolean>, "
    "read_by array<string>"
)

# Elements that never have content, so they close themselves.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "source", "track", "wbr"}
# A batch of elements ends with the page that reaches this many.
NODES_PER_BATCH = 20_000
# Elements whose text is not page text.
SKIPPED_TEXT = {"script", "style"}
# Elements that a reader never sees, and those that part neither lines nor words.
UNSEEN = {"head", "script", "style", "template", "noscript"}
INLINE = {"a", "abbr", "b", "button", "cite", "code", "em", "font", "i", "img", "input", "label", "mark", "small", "span",
          "strong", "sub", "sup", "time", "u"}
CELLS = {"td", "th"}
# What an element's start ends if it is still open: the open elements, and those whose borders hold it back.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
} | {tag: ({"p"}, {"td", "th", "li", "div", "button", "table"}) for tag in (
    "p", "div", "ul", "ol", "table", "section", "article", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "form", "header", "footer")}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = []
        self.stack: list[dict] = []
        self.texts: list[str] = []
        self.shown: list[str] = []

    def _open(self, tag: str, attrs) -> dict:
        parent = self.stack[-1] if self.stack else None
        a = {k: (v if v is not None else "") for k, v in attrs}
        hides = "hidden" in a or bool(_HIDING_STYLE.search(a.get("style", "")))
        node = {
            "id": len(self.nodes), "parent": parent["id"] if parent else None,
            "depth": len(self.stack), "tag": tag, "attrs": a, "own": [],
            "hidden": hides or (parent["hidden"] if parent else False),
            "skip": tag in SKIPPED_TEXT or (parent["skip"] if parent else False),
            "unseen": hides or tag in UNSEEN or (parent["unseen"] if parent else False),
            "text_from": len(self.texts), "text_to": None, "end": None,
        }
        self._part(node)
        node["shown_from"] = len(self.shown)
        self.nodes.append(node)
        return node

    def _close(self, node: dict) -> None:
        node["end"] = len(self.nodes) - 1
        node["text_to"] = len(self.texts)
        node["shown_to"] = len(self.shown)
        self._part(node)

    def _part(self, node: dict) -> None:
        """What parts a seen element from the text before and after it."""
        if not node["unseen"] and node["tag"] not in INLINE:
            self.shown.append(" " if node["tag"] in CELLS else "\n")

    def reader_text(self, start: int = 0, stop: int | None = None) -> str:
        """Lines of seen text, each trimmed and with single blanks, without empty ones."""
        lines = ("".join(self.shown[start:stop])).split("\n")
        return "\n".join(line for line in (" ".join(line.split()) for line in lines) if line)

    def handle_starttag(self, tag, attrs):
        ended, borders = IMPLIED_ENDS.get(tag, ((), ()))
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] in ended:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                break
            if self.stack[i]["tag"] in borders:
                break
        node = self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._close(node)
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._close(self._open(tag, attrs))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        if not (self.stack and self.stack[-1]["unseen"]):
            self.shown.append(" ".join(f"|{data}|".split())[1:-1])
        if self.stack and not self.stack[-1]["skip"]:
            self.stack[-1]["own"].append(data)
            self.texts.append(data)

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        return self.nodes


def parse_page(html: str) -> list[dict]:
    """Elements of one page in document order, with intervals, text and visibility."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


def _pages_to_lines(batches):
    def batch_of(ids, numbers, texts):
        return pa.RecordBatch.from_pydict({"capture_id": pa.array(ids, pa.int64()), "line_no": pa.array(numbers, pa.int32()),
                                           "text": pa.array(texts, pa.string())})

    ids, numbers, texts = [], [], []
    for batch in batches:
        for cid, html in zip(batch.column("capture_id").to_pylist(), batch.column("html")):
            builder = _TreeBuilder()
            builder.feed(html.as_py())
            builder.finish()
            lines = [line for line in builder.reader_text().split("\n") if line]
            ids += [cid] * len(lines)
            numbers += range(1, len(lines) + 1)
            texts += lines
            if len(ids) >= NODES_PER_BATCH:
                yield batch_of(ids, numbers, texts)
                ids, numbers, texts = [], [], []
    yield batch_of(ids, numbers, texts)


def page_text_lines(captures: DataFrame) -> DataFrame:
    """One row per line of text that a reader of each captured page sees."""
    make_importable(captures.sparkSession)
    pages = captures.filter(F.col("html").isNotNull()).select("capture_id", "html")
    return pages.mapInArrow(_pages_to_lines, "capture_id bigint, line_no int, text string")


def _pages_to_elements(batches):
    for batch in batches:
        rows, n_nodes = [], 0
        for cid, html, read_by in zip(batch.column("capture_id").to_pylist(), batch.column("html"), batch.column("read_by").to_pylist()):
            builder = _TreeBuilder()
            builder.feed(html.as_py())
            nodes = builder.finish()
            rows.append({
                "capture_id": cid, "parts": builder.texts, "seen_parts": builder.shown,
                "ends": [n["end"] for n in nodes], "parents": [n["parent"] for n in nodes],
                "depths": [n["depth"] for n in nodes], "tags": [n["tag"] for n in nodes],
                "attributes": [list(n["attrs"].items()) for n in nodes],
                "own_texts": ["".join(n["own"]) for n in nodes],
                "part_from": [n["text_from"] for n in nodes], "part_to": [n["text_to"] for n in nodes],
                "seen_from": [n["shown_from"] for n in nodes],
                "seen_to": [n["shown_from" if n["unseen"] else "shown_to"] for n in nodes],
                "visibles": [not n["hidden"] for n in nodes], "read_by": read_by,
            })
            n_nodes += len(nodes)
            if n_nodes >= NODES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema=_PAGE_SCHEMA)
                rows, n_nodes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=_PAGE_SCHEMA)


def parse_pages(captures: DataFrame) -> DataFrame:
    """One row for every captured page that has markup, holding its text once and its elements as lists.

    Pages keep ``read_by``, the names of the rules that read them, if the captures have it.
    """
    make_importable(captures.sparkSession)
    read_by = F.col("read_by") if "read_by" in captures.columns else F.lit(None).cast("array<string>").alias("read_by")
    pages = captures.filter(F.col("html").isNotNull()).select("capture_id", "html", read_by)
    return pages.mapInArrow(_pages_to_elements, _PAGE_COLUMNS)


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per element of parsed pages.

    A column that a job doesn't use is neither read nor computed, and an element's
    text is put together only where it is used.
    """
    def of(lists: str) -> Column:
        return F.get(lists, F.col("node_id"))

    def stretch(parts: str, start: str, end: str) -> Column:
        return F.array_join(F.slice(parts, of(start) + 1, of(end) - of(start)), "")

    # Parts hold single blanks only; blanks and line ends of neighbouring parts still meet.
    seen = F.regexp_replace(stretch("seen_parts", "seen_from", "seen_to"), " {2,}", " ")
    return pages.select("*", F.posexplode("ends").alias("node_id", "end_id")).select(
        "capture_id", "node_id", "end_id", of("parents").alias("parent_id"), of("depths").alias("depth"),
        of("tags").alias("tag"), of("attributes").alias("attrs"), of("own_texts").alias("own_text"),
        stretch("parts", "part_from", "part_to").alias("text"),
        F.btrim(F.regexp_replace(seen, " ?\n[ \n]*", "\n"), F.lit(" \n")).alias("reader_text"),
        of("visibles").alias("visible"), "read_by")


def html_to_nodes(captures: DataFrame) -> DataFrame:
    """One row per element of every captured page that has markup."""
    return page_elements(parse_pages(captures))


def class_tokens(attrs_col: str = "attrs") -> F.Column:
    """The element's class attribute split at white space; without classes it is one empty token.

    There is no lambda here, because Spark can't compile one together with the listing of a page's
    elements, and would hold a copy of the page's lists for every element.
    """
    return F.split(F.trim(F.coalesce(F.col(attrs_col).getItem("class"), F.lit(""))), r"\s+")


def has_class(token: str) -> F.Column:
    """CSS '.token' selector: the class list contains the token."""
    return F.array_contains(class_tokens(), token)


def class_contains(fragment: str) -> F.Column:
    """CSS '[class*=fragment]' selector: the class attribute contains the fragment."""
    return F.coalesce(F.col("attrs").getItem("class"), F.lit("")).contains(fragment)
