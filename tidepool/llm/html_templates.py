"""Main text of web pages, from the template that pages of a host share.

A page is a sequence of tokens: its containers (elements that hold blocks) and its blocks of text, each in the
containers around it.  The numbers of times that a token occurs on each of a host's pages are its
occurrence vector.  Tokens of one container with equal vectors form a class.  A class is valid if its tokens follow
each other in the same order on every page, always at the same place among the tokens that come
with the container itself.  The valid classes on at least three quarters of a host's different pages, nested in
their containers, are its template, and what stands between their tokens fills its slots.

Vectors are never gathered: the exclusive or of one hash for each page and number stands for a whole vector.

Menus, headers, footers, adverts and the like are no page text, whatever fills them; they are told by element, class, id
or role.  An article element among the slots counts as the whole text if it holds most of it; a
teaser marked up as an article does not.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.url_trust import host_and_path
from tidepool.llm.work import stored
from tidepool.session import broadcast_if_small, new_work_dir

MOST_HOSTS = 20_000
ARTICLE = {"article", "main"}
CONTAINERS = {"body", "div", "section", "table", "ul", "ol", "dl", *ARTICLE}
# Elements that hold no page text, or not that of the article.
DROPPED = {"head", "nav", "footer", "aside", "form", "dialog", "button", "select", "textarea", "svg", "iframe", "noscript", "template", "object", "audio", "video", "canvas"}
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Words in a class, id or role that mark what is not the article, if no other words than plain ones are with them:
# "ad-box" and "related-posts" do, "no-sidebar" and "related-work" do not.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
    "promo", "related", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
PLAIN = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "col", "container", "content", "form", "global", "group", "header", "icons",
    "inner", "item", "items", "left", "link", "links", "list", "main", "overlay", "page", "panel", "post", "posts", "primary", "right", "row",
    "secondary", "section", "site", "slot", "text", "thread", "top", "unit", "widget", "wrap", "wrapper",
}
# Marks that hold for an element inside a line of text too.
INLINE_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "promo", "share", "social", "sponsor", "sponsored", "subscribe"}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def is_marked(names: list[str], marks: set[str]) -> bool:
    """Whether one of an element's names holds a mark and else only plain words and numbers."""
    words_of = [[word for word in re.split(r"[^a-z0-9]+", name) if word and not word.isdigit()] for name in names]
    return any(not marks.isdisjoint(own) and marks.union(PLAIN).issuperset(own) for own in words_of)


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """Container path and text of each block of a page, without what a name in it drops.

    A container itself comes before its blocks, with an empty text.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # element, container path, dropped
    parts: list[str] = []
    at = 0

    def block() -> tuple[str, str] | None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return (stack[-1][1], text) if text else None

    while found := _TAG.search(page, at):
        if not stack[-1][2]:
            parts.append(page[at : found.start()])
        at = found.end()
        close, name, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not name:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
        if name in INLINE and close:
            k = len(stack) - 1
            while stack[k][0] in INLINE and stack[k][0] != name:
                k -= 1
            if stack[k][0] == name:
                del stack[k:]
            continue
        if name not in INLINE and (done := block()) is not None:
            yield done
        if close:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if stack[k][0] in ARTICLE and name not in CONTAINERS:
                    break
            continue
        if name in VOID:
            continue
        if name in {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6"}:
            ended = {"p", "li"} if name == "li" else {"p"}
            k = len(stack) - 1
            while stack[k][0] in INLINE or stack[k][0] in ended:
                if stack[k][0] in ended:
                    del stack[k:]
                k -= 1
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        _, path, dropped = stack[-1]
        # Numbers, as in an id of its own for each page, tell nothing about a container.
        names = [own for m in _NAMED.finditer(rest) for own in (m[1] or m[2] or m[3] or "").lower().split()]
        labels = sorted({word for own in names for word in re.split(r"[^a-z0-9]+", own) if word})
        marks = INLINE_MARKS if name in INLINE else MARKS
        dropped = dropped or name in DROPPED or (name not in {"html", "body", *ARTICLE} and is_marked(names, marks))
        dropped = dropped or (name == "header" or "header" in labels) and not any(x[0] in ARTICLE for x in stack)
        if name in CONTAINERS:
            path = f"{path}/{'.'.join([name, *(x for x in labels if not x.isdigit())])}"
        stack.append((name, path, dropped))
        if name in CONTAINERS and not dropped:
            yield path, ""
    if not stack[-1][2]:
        parts.append(page[at:])
    if (done := block()) is not None:
        yield done


def token(path: str, text: str) -> int:
    """A hash of a block of text in its container, or of the container itself; never 0."""
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") // 2 + 1


def occurrences(page: str) -> dict[int, int]:
    """For each token of a page a hash of the page and the times the token occurs on it; token 0 is the page."""
    times = Counter(token(*block) for block in blocks(page))
    marks = {n: xxhash.xxh3_64_intdigest(page, n) // 2 for n in {1, *times.values()}}
    return {0: marks[1]} | {own: marks[n] for own, n in times.items()} if times else {}


def places(page: str, vectors: dict[int, int]) -> dict[int, int]:
    """For each token with a vector a hash of its class's order and place on the page; 0 if it has no fixed one.

    The place of a text also tells whether text without a vector comes before it in its container: a line that stands now
    before, now behind a page's own text is no part of the template.
    """
    classes: dict[tuple[str, int], list[int]] = {}
    gaps: dict[tuple[str, int], set[int]] = {}
    passed: dict[str, int] = {}  # tokens since a container began that come with the container
    filled: dict[str, bool] = {}  # whether a container has had text without a vector since it began
    sides: dict[int, set[bool]] = {}
    for path, text in blocks(page):
        own = token(path, text)
        home = path if text else path.rpartition("/")[0]
        if not text:
            passed[path], filled[path] = 0, False
        if own not in vectors:
            filled[path] = filled.get(path, False) or bool(text)
            continue
        sides.setdefault(own, set()).add(bool(text) and filled.get(path, False))
        key = home, vectors[own]
        classes.setdefault(key, []).append(own)
        if vectors.get(token(home, "")) == vectors[own]:
            passed[home] = passed.get(home, 0) + 1
        else:
            gaps.setdefault(key, set()).add(passed.get(home, 0))
    out = {}
    for key, row in classes.items():
        order, gap = row[: len(set(row))], gaps.get(key, set())
        fixed = len(gap) < 2 and row == order * (len(row) // len(order))
        for own in order:
            out[own] = xxhash.xxh3_64_intdigest(repr((order, gap, sides[own]))) // 2 + 1 if fixed else 0
    return out


def _pairs(rows: Iterator[dict[int, int]], names: tuple[str, str]) -> pa.Array:
    """The entries of each dictionary as an array of structs."""
    ends, keys, values = [0], [], []
    for row in rows:
        keys += row.keys()
        values += row.values()
        ends.append(len(keys))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.int64())], names))


def _occurrences(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in arrays:
        yield _pairs((occurrences(page.as_py() or "") for page in pages), ("token", "mark"))


def _places(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, vectors in arrays:
        known = ({x["token"]: x["vector"] for x in row.as_py() or ()} for row in vectors)
        yield _pairs((places(page.as_py() or "", own) if own else {} for page, own in zip(pages, known, strict=True)), ("token", "place"))


def is_article(path: str) -> bool:
    return any(step.split(".")[0] in ARTICLE for step in path.split("/"))


def extract(page: str, template: list[int] | None) -> str:
    """The page's own text: what fills the slots of the host's template.

    Template text between two slots of its container belongs to them, and so does all text that an article
    element holds beside a slot.  A page without slots is its own text, and so is an article of the
    template that is longer than what fills the slots, as where a host repeats one article.
    """
    found = [block for block in blocks(page) if block[1]]
    known = set(template or ())
    fixed = [token(*block) in known for block in found] if known else [False] * len(found)
    slots: dict[str, list[int]] = {}
    for k, (path, _) in enumerate(found):
        if not fixed[k]:
            slots.setdefault(path, []).append(k)
    inside = lambda k, path: path in slots and (is_article(path) or slots[path][0] < k < slots[path][-1])
    own = [not fixed[k] or inside(k, path) for k, (path, _) in enumerate(found)]
    filled = sum(len(text) for (_, text), kept in zip(found, own, strict=True) if kept)
    repeated = [not kept and is_article(path) for (path, _), kept in zip(found, own, strict=True)]
    if sum(len(text) for (_, text), again in zip(found, repeated, strict=True) if again) > filled:
        own = [kept or again for kept, again in zip(own, repeated, strict=True)]
    left = [block for block, kept in zip(found, own, strict=True) if kept] or found
    article = [text for path, text in left if is_article(path)]
    if 2 * sum(map(len, article)) >= sum(len(text) for _, text in left):
        return "\n".join(article)
    return "\n".join(text for _, text in left)


def shared_vectors(pages: DataFrame) -> DataFrame:
    """``(host, token, vector)`` for each token on at least three quarters of a host's different pages.

    Hosts need three different pages; copies of a page count once.  A host has no more such tokens than four
    thirds of those on its average page.
    """
    found = pages.select("host", F.explode(F.arrow_udf(_occurrences, "array<struct<token: bigint, mark: bigint>>")("html")).alias("t"))
    found = found.select("host", "t.*").distinct().groupBy("host", "token").agg(F.count("*").alias("pages"), F.bit_xor("mark").alias("vector"))
    found = found.where("pages > 2")
    hosts = found.where("token = 0").select(F.col("host").alias("of"), F.col("pages").alias("most"))
    shared = found.join(hosts, F.col("host").eqNullSafe(F.col("of")))
    return shared.where("token <> 0 and 4 * pages >= 3 * most").select("host", "token", "vector")


def template_tokens(pages: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(host, token)`` for the tokens of valid classes, from ``vectors(host, vectors)``."""
    found = pages.join(broadcast_if_small(vectors, MOST_HOSTS), "host")
    found = found.select("host", F.explode(F.arrow_udf(_places, "array<struct<token: bigint, place: bigint>>")("html", "vectors")).alias("t"))
    found = found.groupBy("host", "t.token").agg(F.min("t.place").alias("least"), F.max("t.place").alias("most"))
    return found.where("least = most and least <> 0").select("host", "token")


def main_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``(id, url, text)`` for each page; other columns are left out.

    Blocks are joined by line feeds, white space inside a block is one space, and character
    references are decoded.  A null or empty page has an empty text.  Pages without a host share one
    template.
    """
    folder = new_work_dir(pages.sparkSession, "html_templates")
    host, _ = host_and_path(F.col(url_col).cast("string"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).cast("string").alias("html"))
    pages = rows.select("host", "html")
    vectors = shared_vectors(pages).groupBy("host").agg(F.collect_list(F.struct("token", "vector")).alias("vectors"))
    tokens = template_tokens(pages, stored(vectors, folder, "vectors"))
    templates = stored(tokens.groupBy("host").agg(F.collect_list("token").alias("template")), folder, "templates")

    def texts(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, templates in arrays:
            out = []
            for k in range(0, len(htmls), 100):
                out += [extract(page or "", some) for page, some in zip(htmls.slice(k, 100).to_pylist(), templates.slice(k, 100).to_pylist(), strict=True)]
            yield pa.array(out, pa.string())

    joined = rows.join(broadcast_if_small(templates, MOST_HOSTS), "host", "left")
    return joined.select("id", "url", F.arrow_udf(texts, "string")("html", "template").alias("text"))
