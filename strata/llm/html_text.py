"""Main text of web pages: element roles, then differencing against the page with the nearest URL.

A scan of the markup cuts a page into text blocks and drops those in elements
that are never an article (menus, forms, adverts, comments, ...).  Then every
page is aligned, line by line, with the nearest pages by URL path on the same
host.  Lines that all of them share, in the same order, belong to the site's
template and are deleted: two pages must agree, or three to six where the
markup names the article, so a paragraph that a neighbour quotes stays.  Copies of the page,
such as its print version, are passed over as neighbours.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.ordering import running_totals
from strata.llm.storage import materialise
from strata.operators.joins import broadcast_if_bounded

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
# Elements without an end tag, elements whose content is no markup, and elements that start a new block.
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg select".split())
_BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
              "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section "
              "summary table tbody td tfoot th thead tr ul".split())
_CONTENT = {"article", "main"}
_FURNITURE = set("head nav footer aside form menu button dialog".split()) | _RAW
# Words of class, id and role names that mark furniture, and words that only say where or how it is laid out.  A name
# counts if it holds nothing else: "user-comments" is furniture, "search-results-explained" and "related-work" are topics.
_HINTS = set("ad ads adsbygoogle advert advertisement alert banner breadcrumb comment consent cookie dialog disqus footer "
             "gdpr login menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo related "
             "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_LAYOUT = set("area bar block body bottom box button container content form global group header icon inline inner item "
              "left link list main mobile outer page panel post primary reader respond right row secondary section site "
              "slot thread top unit user wrap wrapper".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Classes of an article's element on pages without <article>.
_POSTS = set("post hentry h-entry entry article post-content entry-content article-content article-body".split())
_NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true)", re.I)


def _classes(attributes: str) -> set[str]:
    """The whole names in class and role attributes."""
    return {name for kind, value in _NAMED.findall(attributes) if kind.lower() != "id"
            for name in value.strip("\"'").lower().split()}


def _names_furniture(name: str) -> bool:
    words = [w if w in _HINTS or w in _LAYOUT else w.removesuffix("s") for w in re.findall(r"[^\W\d_]+", name)]
    return not _HINTS.isdisjoint(words) and all(w in _HINTS or w in _LAYOUT for w in words)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in _FURNITURE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body"):
        return False
    if name in _CONTENT:  # a reader's comment may be an article of its own
        return not _classes(attributes).isdisjoint(("comment", "comments"))
    if _HIDDEN.search(attributes):
        return True
    return any(_names_furniture(word) for kind, value in _NAMED.findall(attributes)
               if kind.lower() != "id" or name not in _HEADINGS  # a heading's id names its topic
               for word in value.strip("\"'").lower().split())


def page_blocks(html: str) -> tuple[list[str], bool]:
    """(text blocks outside furniture, whether the page marks them as its article)."""
    blocks: list[tuple[bool, str]] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # name, in furniture, in article, in an element named as one
    furniture = article = post = False

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((article, text))
        pieces.clear()

    def close(name: str) -> None:
        nonlocal furniture, article, post
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] == name:
                del open_tags[i:]
                _, furniture, article, post = open_tags[-1] if open_tags else ("", False, False, False)
                return
            if name == "p" and open_tags[i][0] in _BLOCKS:
                return

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        if not furniture:
            pieces.append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            close_block()
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            close(name)
        elif name == "svg" and tag[3].endswith("/"):
            continue
        elif name in _RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in _BLOCKS:
                close("p")
            furniture = furniture or _is_furniture(name, tag[3], article or post)
            article = article or name in _CONTENT and not furniture
            post = post or name not in ("html", "body") and not _POSTS.isdisjoint(_classes(tag[3]))
            open_tags.append((name, furniture, article, post))
    close_block()
    marked = [text for inside, text in blocks if inside]
    return (marked, True) if marked else ([text for _, text in blocks], False)


def common_lines(first: list[str], second: list[str]) -> set[int]:
    """Positions in ``first`` of a longest common subsequence of both lists."""
    places = defaultdict(list)
    for j, line in enumerate(second):
        places[line].append(j)
    ends: list[int] = []
    tails: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(first):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, tails[k - 1] if k else None)
            ends[k:k + 1], tails[k:k + 1] = [j], [chain]
    found, chain = set(), tails[-1] if tails else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _size(lines: list) -> int:
    return sum(line["size"] for line in lines)


def _is_copy(first: list[dict], second: list[dict], least_own: float = 0.05) -> bool:
    """Whether one page has less than ``least_own`` of its text for itself, as print versions of an article do.

    Pages are lists of lines with their ``hash`` and ``size``.  Shared lines don't count, however many there are.
    """
    ours, theirs = ([line["hash"] for line in page] for page in (first, second))
    shared = sum(first[i]["size"] for i in common_lines(ours, theirs))
    return any(_size(page) - shared <= least_own * _size(page) for page in (first, second))


def template_lines(lines: list[int], neighbours: list[list[int]]) -> list[int]:
    """Positions of the lines that stand, in the same order, on every one of the neighbours."""
    if not neighbours:
        return []
    return sorted(set.intersection(*(common_lines(lines, other) for other in neighbours)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_blocks(html.as_py() or "") for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([b for b, _ in found], pa.list_(pa.string())),
             pa.array([s for _, s in found], pa.bool_())], names=["key", "url", "lines", "marked"])


def _same_start(first: str, second: str) -> int:
    return next((i for i, (a, b) in enumerate(zip(first, second)) if a != b), min(len(first), len(second)))


def _mark_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the lines of the page before, by 0 if the page is a copy of it and 1 if not."""
    for batch in batches:
        changes = [int(before is None or not _is_copy(own, before))
                   for own, before in zip(batch.column("lines").to_pylist(), batch.columns[-1].to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(changes, pa.int32())],
                                         names=[*batch.schema.names[:-1], "change"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, shared): the positions of a page's template lines, for pages that have any."""
    for batch in batches:
        rows, found = [], []
        for page in batch.to_pylist():
            near = sorted(page["near"] or [], key=lambda n: (-_same_start(page["path"], n["path"]), n["steps"], n["side"]))
            if page["marked"] and len(near) < 3:
                continue
            shared = template_lines([line["hash"] for line in page["lines"]],
                                    [n["hashes"] for n in near[:6 if page["marked"] else 2]])
            if shared:
                rows.append(page["row"])
                found.append(shared)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                                         names=["row", "shared"])


def _template_of(scanned: DataFrame, run_pages: int) -> DataFrame:
    """(row, shared) for every page that shares lines with its nearest pages by URL path on the same host."""
    host, path = (F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^?#]*)", part), F.lit(""))
                  for part in (1, 2))
    hashed = F.transform("lines", lambda line: F.struct(F.hash(line).alias("hash"), F.length(line).alias("size")))
    slim = scanned.where(F.size("lines") > 0).select(
        "row", "marked", F.concat_ws(" ", F.lower(host), "marked").alias("site"), path.alias("path"), hashed.alias("lines"),
        F.lit(1).alias("one"))
    # Pages that name their article meet only each other: the others' lines include menus that theirs lack.  Pages are
    # compared inside runs of a site's pages in path order; a run also receives the page before it.
    own, next_page = (F.floor((F.col("before") + step) / run_pages) for step in (0, 1))
    ordered = running_totals(slim, ["site"], ["path", "row"], "one").withColumn(
        "run", F.explode(F.array_distinct(F.array(own, next_page))))
    columns = ["row", "marked", "site", "path", "lines", "before"]
    compared = ordered.select(*columns, F.lag("lines").over(Window.partitionBy("site", "run").orderBy("before")).alias(
        "previous"), (F.col("run") == own).alias("own")).where("own").select(*columns, "previous")
    line = "array<struct<hash: int, size: int>>"
    changes = compared.mapInArrow(_mark_changes, "row bigint, marked boolean, site string, path string, "
                                  f"lines {line}, before bigint, change int")
    # Copies that follow each other form a group, which shows its last page to the three groups behind it and its first
    # page to the three before.
    grouped = materialise(running_totals(changes, ["site"], ["before"], "change", "changes").withColumn(
        "group", F.col("changes") + F.col("change")), "page-groups")
    shown = F.struct("path", F.col("lines.hash").alias("hashes"))
    ends = grouped.groupBy("site", "group").agg(F.min_by(shown, "before").alias("first"), F.max_by(shown, "before").alias("last"))
    sent = F.array(*[F.struct((F.col("group") + side * steps).alias("group"), F.lit(steps).alias("steps"),
                              F.lit(side).alias("side"), F.col(f"{page}.path"), F.col(f"{page}.hashes"))
                     for side, page in ((1, "last"), (-1, "first")) for steps in (1, 2, 3)])
    near = ends.select("site", F.inline(sent)).groupBy("site", "group").agg(
        F.collect_list(F.struct("steps", "side", "path", "hashes")).alias("near"))
    return grouped.join(near, ["site", "group"]).select("row", "marked", "path", "lines", "near").mapInArrow(
        _difference, "row bigint, shared array<int>")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
              run_pages: int = 1000) -> DataFrame:
    """(key, url, text) per page: the article's blocks in page order, joined by empty lines.

    White space inside a block becomes one space, and character references are
    decoded.  NULL or empty markup gives an empty text.  A page whose host has
    no other page (or fewer than three, if it names its article) keeps all its lines; pages without a URL form a host of their
    own.  Repeated rows are each extracted.  ``run_pages`` bounds how many pages
    of a host one task compares at a time, not the result.
    """
    kind = pages.schema[key].dataType.simpleString()
    scanned = materialise(pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.col(html))
                          .mapInArrow(_scan, f"key {kind}, url string, lines array<string>, marked boolean")
                          .withColumn("row", F.monotonically_increasing_id()), "pages")
    template = materialise(_template_of(scanned, run_pages), "page-templates")
    own = F.filter("lines", lambda line, i: ~F.array_contains(F.coalesce("shared", F.array().cast("array<int>")), i))
    return scanned.join(broadcast_if_bounded(template), "row", "left").select(
        F.col("key").alias(key), "url", F.array_join(own, "\n\n").alias("text"))
