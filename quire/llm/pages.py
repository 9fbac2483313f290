"""The main text of web pages, found where most pages of a host have theirs.

Each page is read into containers (body, article, div and so on) and the pieces of
text in them.  A container scores by the text it holds, less what is in links or
in parts that tag or class names mark as menus, adverts, notices or comments.  The
best container of every page votes for its path: the tags and classes that lead to
it, with numbers left out.  Spark counts the votes of each host, and every page is
read again at its host's winning path; a page without text there keeps its own best.

Edge cases: a null or empty page has no text; a page without an address is its own
host; repeated rows vote each; unclosed elements end with their parent; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.storage import written
from quire.sources.catalog import table

PAGES_AT_ONCE = 500
LONGEST_PATH = 1000  # characters; what is longer goes by its digest

# Elements whose content is no text of the page, comments and declarations, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|title|svg|iframe|select|textarea)\b(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
    r".*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?:[!?]|/?[a-z])[^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTAINERS = frozenset(
    "body main article section div nav header footer aside form table tr td th ul ol dl blockquote figure fieldset center".split()
)
# Elements inside a line of text; all others end the block before them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
ASIDE_TAGS = frozenset("nav footer aside form".split())
# Words in class, id or role that mark parts beside the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices"
    " popup modal newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer"
    " masthead toolbar pagination pager share sharing social related recommended comment comments respond reply replies"
    " disqus search skip copyright".split()
)
_MAIN = frozenset(("body", "main", "article"))


@dataclass
class Container:
    path: str
    parent: int
    aside: bool
    main: bool
    score: float = 0.0


@dataclass
class Page:
    """Containers in page order, the first standing for the page itself, and (container, text, in a link) pieces."""

    containers: list[Container] = field(default_factory=lambda: [Container("", -1, False, False)])
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)


def _attributes(more: str) -> tuple[str, set[str]]:
    """The classes without numbers, as in a path, and all words that describe an element."""
    classes, words = "", set()
    for name, *values in _ATTRIBUTE.findall(more):
        value = next(filter(None, values), "")
        words.update(word.lower() for word in _WORD.findall(value))
        if name.lower() == "class":
            classes = "".join(f".{name}" for name in sorted(set(re.sub(r"\d+", "#", value).split())))
    return classes, words


def read_page(text: str | None) -> Page:
    """Containers and text of a page; a block's end is a space."""
    page, text = Page(), text or ""
    names, stack, links, last = [""], [0], 0, 0

    def add(piece: str) -> None:
        if piece:
            page.pieces.append((stack[-1], html.unescape(piece), links > 0))

    for markup in _MARKUP.finditer(text):
        add(text[last : markup.start()])
        last = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "a":
                links = 0 if markup["end"] else 1
            continue
        page.pieces.append((stack[-1], " ", False))
        if tag not in CONTAINERS:
            continue
        links = 0
        if markup["end"]:
            if tag in names:
                at = len(names) - 1 - names[::-1].index(tag)
                del names[at:], stack[at:]
            continue
        above = page.containers[stack[-1]]
        classes, words = _attributes(markup["more"]) if markup["more"] else ("", set())
        # A header of the article itself holds its title.
        header = (tag == "header" or "header" in words) and not above.main and not words & {"article", "entry", "post"}
        aside = tag in ASIDE_TAGS or (tag not in _MAIN and (header or bool(words & ASIDE_WORDS))) or (
            tag == "article" and bool(words & {"comment", "comments", "reply"})
        )
        inside = above.main or tag in ("main", "article")
        path = f"{above.path}/{tag}{classes}"
        if len(path) > LONGEST_PATH:
            path = hashlib.md5(path.encode()).hexdigest()
        page.containers.append(Container(path, stack[-1], above.aside or aside, inside))
        names.append(tag)
        stack.append(len(page.containers) - 1)
    add(text[last:])
    return page


def best_path(page: Page) -> str | None:
    """The path of the container with the most text and the least beside it; None for a page without text."""
    for at, piece, in_link in page.pieces:
        box = page.containers[at]
        size = len(piece.strip())
        box.score += -2.0 * size if box.aside or in_link else size
    for box in reversed(page.containers):
        if box.parent >= 0:
            page.containers[box.parent].score += box.score
    # Containers of one path share the text, as the parts of an article do; an article or main element counts more.
    scores: dict[str, float] = {}
    for box in page.containers:
        if not box.aside:
            scores[box.path] = scores.get(box.path, 0.0) + box.score * (1.5 if box.main else 1.0)
    best = max(scores, key=lambda path: (scores[path], -len(path)), default="")
    return best if any(piece.strip() for _, piece, _ in page.pieces) else None


def text_at(page: Page, path: str) -> str:
    """The text of all containers with ``path``, without the parts beside it."""
    chosen: list[bool] = []
    for box in page.containers:
        chosen.append(box.path == path or (box.parent >= 0 and chosen[box.parent]))
    return " ".join(
        "".join(piece for at, piece, _ in page.pieces if chosen[at] and not page.containers[at].aside).split()
    )


def main_text(text: str | None, path: str | None) -> str:
    """A page's text at ``path`` or, if there is none, at its own best path."""
    page = read_page(text)
    found = text_at(page, path) if path is not None else ""
    own = None if found else best_path(page)
    return found if own is None else text_at(page, own)


def host_of(url: Column) -> Column:
    """The host in a web address in lower case; null without one."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """host and path: where most pages of a host have their main text."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(i, PAGES_AT_ONCE)
                paths = [best_path(read_page(text)) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    known = pages.select(host_of(pages["url"]).alias("host"), pages["html"]).where("host is not null")
    votes = known.mapInArrow(vote, "host string, path string").where("path is not null").groupBy("host", "path").count()
    return votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def page_texts(pages: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` of every page with ``text``, its main text."""
    winners = written(host_paths(pages), "host-paths").withColumnRenamed("host", "_host")
    chosen = pages.select(F.struct(*keep).alias("kept"), pages["html"], host_of(pages["url"]).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(i, PAGES_AT_ONCE)
                texts = [main_text(*row) for row in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["kept", "text"])

    kind = chosen.schema["kept"].dataType.simpleString()
    found = chosen.join(winners, F.col("host") == F.col("_host"), "left").select("kept", "html", "path")
    return found.mapInArrow(extract, f"kept {kind}, text string").select("kept.*", "text")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    pages = table(spark, data_dir, "pages")
    return page_texts(pages, pages["page_id"], pages["url"]).withColumn("n_chars", F.length("text").cast("bigint"))
