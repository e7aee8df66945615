"""Main text of web pages, by differencing each page with its nearest neighbour on the same host.

Pages of a host that lie next to each other by URL path tend to share a layout.
Their text lines are aligned by longest common subsequence, and shared lines are
deleted as layout. Markup decides two cases that sharing cannot: lines inside
menus, headers, footers, sidebars, forms, comments and adverts go first, even when
their wording changes from page to page, and lines inside an ``article`` or
``main`` element stay even when the neighbour carries them too, as copies of an
article or a repeated legal line do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ticklake.llm.neighbours import row_key, with_neighbours
from ticklake.session import reliable_checkpoint

SILENT = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "canvas"}
LAYOUT = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Words in a class, id or role that mark layout.
LAYOUT_NAMES = re.compile(
    r"(^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|footer|menu|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe)($|[\s_-])", re.I)
#: Parts of a class or id that tell of a page's state, not of the element: has-sidebar, comments-open.
STATE_NAMES = re.compile(r"(?<!\S)(?:has|no|with|without|is)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)(?!\S)", re.I)
#: Elements that may stand in a head; any other ends it.
HEAD_ONLY = {"title", "style", "script", "meta", "link", "base", "noscript", "template"}
#: Elements whose end tag may be left out, with the elements that end them where they begin.
ENDED_BY = {
    "p": {"address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
          "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}}
#: What begins inside these ends nothing outside them.
ENCLOSING = {"ul", "ol", "menu", "dl", "table", "select", "div", "section", "article", "main", "body"}
KEEP, DROP, OPEN = "k", "d", "o"  # as first characters of a line: article, layout markup, neither


class _Lines(HTMLParser):
    """Collects the text lines outside layout markup, each led by KEEP or OPEN."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.words: list[str] = []
        self.stack: list[tuple[str, str]] = []

    def role(self) -> str:
        return self.stack[-1][1] if self.stack else OPEN

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text and self.role() in (KEEP, OPEN):
            self.lines.append(self.role() + text)
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self.end_implied(tag)
        if tag in VOID:
            return
        role = self.role()
        named = "" if self.holds_content(tag) else STATE_NAMES.sub("", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        if tag in SILENT or role == "silent":
            role = "silent"
        elif tag in LAYOUT or tag == "header" and role != KEEP or named and LAYOUT_NAMES.search(named):
            role = DROP
        elif tag == "main" or tag == "article" and role != DROP:
            role = KEEP
        if role != self.role() or tag not in INLINE:
            if tag in INLINE:
                self.end_line()
            self.stack.append((tag, role))

    def holds_content(self, tag: str) -> bool:
        """Whether an element's names describe the page, and so never mark layout. An article in an article is a comment or teaser."""
        return tag in ("html", "body", "main") or tag == "article" and all(open_ != "article" for open_, _ in self.stack)

    def end_implied(self, tag: str) -> None:
        """Close the elements that end where ``tag`` begins although their end tag is missing."""
        if self.stack and self.stack[-1][0] == "head" and tag not in HEAD_ONLY:
            self.stack.pop()
        for k in range(len(self.stack) - 1, -1, -1):
            if tag in ENDED_BY.get(self.stack[k][0], ()):
                del self.stack[k:]
            elif self.stack[k][0] in ENCLOSING:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                if tag in INLINE:
                    self.end_line()
                del self.stack[k:]
                return

    def handle_data(self, data: str) -> None:
        if self.role() in (KEEP, OPEN):
            self.words.append(data)


def page_lines(html: str | None) -> list[str]:
    """The page's text lines outside layout markup, in order, each led by KEEP or OPEN; broken markup is read as far as it goes."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(a: list, b: list) -> list[bool]:
    """Which lines of ``a`` a longest common subsequence with ``b`` holds.

    Rows of the alignment table are bit sets, and halves are solved one after
    the other, so memory grows with the lines and not with their product.
    """
    def lengths(a: list, b: list) -> list[int]:
        places: dict = {}
        for j, line in enumerate(b):
            places[line] = places.get(line, 0) | 1 << j
        full = (1 << len(b)) - 1
        row = full
        for line in a:
            hit = row & places.get(line, 0)
            row = (row + hit | row - hit) & full
        out, n = [0], 0
        for bit in reversed(bin(row | 1 << len(b))[3:]):
            n += bit == "0"
            out.append(n)
        return out

    shared = [False] * len(a)
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, m, j, n = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            shared[i] = True
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            shared[m - 1] = True
            m, n = m - 1, n - 1
        if i >= m or j >= n:
            continue
        if m - i == 1:
            shared[i] = a[i] in b[j:n]
            continue
        mid = (i + m) // 2
        left, right = lengths(a[i:mid], b[j:n]), lengths(a[mid:m][::-1], b[j:n][::-1])
        cut = max(range(n - j + 1), key=lambda k: left[k] + right[n - j - k])
        todo += [(i, mid, j, j + cut), (mid, m, j + cut, n)]
    return shared


def main_text(lines: list[str], own: list, neighbour: list) -> str:
    """The page's lines without those shared with its neighbour, except where markup vouches for them.

    ``own`` and ``neighbour`` name the lines of both pages, by hashes for example.
    """
    return " ".join(x[1:] for x, both in zip(lines, shared_lines(own, neighbour)) if x[0] == KEEP or not both)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, without scheme, query and fragment; empty for a null URL."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    return F.lower(F.substring_index(rest, "/", 1)), F.regexp_replace(rest, r"^[^/]*|/$", "")


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A page's neighbour is the page before or after it by host, path and id,
    whichever path has the longer common beginning; the earlier one on a tie.
    Pages of a host with the same lines outside layout markup are copies: they
    take the place of the first of them and so are never each other's neighbour.
    A page alone on its host has none, and so shares no line. Null and empty
    pages give an empty text. Repeated rows are all returned.
    """
    @F.pandas_udf("array<string>")
    def lines_of(html: pd.Series) -> pd.Series:
        return html.map(page_lines)

    @F.pandas_udf("string")
    def text_of(frames: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for lines, own, other in frames:
            yield pd.Series([main_text(list(x), list(a), [] if b is None else list(b)) for x, a, b in zip(lines, own, other)], dtype=object)

    def line_name(line: Column) -> Column:
        return F.xxhash64(F.substring(line, 2, 2**31 - 1))

    host, path = url_parts(F.col("url"))
    own = row_key("page_id", "url", "html").alias("key")
    order = ["host", "path", "page_id", "key"]
    names = F.transform(lines_of("html"), line_name)
    named = reliable_checkpoint(pages.select(host.alias("host"), path.alias("path"), "page_id", own, names.alias("names"))
                                .dropDuplicates(["key"]).withColumn("content", F.xxhash64("host", "names")))
    firsts = named.groupBy("content").agg(F.min(F.struct(*order)).alias("first")).select("content", "first.*")
    near = with_neighbours(firsts, order, ["host", "path", "key"])

    def closeness(side: str) -> Column:
        both = F.arrays_zip(F.split("path", "/").alias("a"), F.split(F.col(side)["path"], "/").alias("b"))
        same = F.aggregate(both, F.struct(F.lit(0).alias("n"), F.lit(True).alias("on")),
                           lambda s, x: F.struct((s["n"] + F.when(s["on"] & (x["a"] == x["b"]), 1).otherwise(0)).alias("n"),
                                                 (s["on"] & F.coalesce(x["a"] == x["b"], F.lit(False))).alias("on")), lambda s: s["n"])
        return F.when(F.col(side)["host"] == F.col("host"), same).otherwise(-1)

    near = near.withColumns({"_before": closeness("before"), "_after": closeness("after")})
    links = near.where(F.greatest("_before", "_after") >= 0).select(  # others are alone on their host
        "content", F.when(F.col("_after") > F.col("_before"), F.col("after")["key"]).otherwise(F.col("before")["key"]).alias("other_key"))
    # Neighbours send hashes of their lines, so each page's text travels once.
    hashes = named.select(F.col("key").alias("other_key"), F.col("names").alias("other"))
    others = named.select("key", "content").join(links.join(hashes, "other_key"), "content").select("key", "other")
    read = pages.select("page_id", "url", own, lines_of("html").alias("lines"))
    done = read.join(others, "key", "left").select(
        "page_id", "url", text_of("lines", F.transform("lines", line_name), "other").alias("text"))
    return done.withColumn("n_chars", F.length("text").cast("long"))
