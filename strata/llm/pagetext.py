"""The main text of web pages, by comparing each with its nearest neighbour.

Pages of a host are built from one template.  Each page is paired with the page of its
host whose URL path is next to its own and whose text differs, the text lines of both
are aligned by their longest common subsequence, and lines that both have are deleted.

Two things that a comparison cannot know are read from the markup.  Copies of an
article share its lines, so lines inside an article element are kept.  Menus and
adverts may differ from page to page, so what is marked as such is deleted, too.

Only hashes of the lines outside articles are compared; the pages themselves stay
where they are.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.files import written
from strata.operators.ordering import with_ordinal
from strata.session import checkpoint_root

#: A comment, an element whose content is no text, or a tag.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"""
                    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "head header hr html legend li main menu nav ol option p pre section select summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be missing: what each start tag ends, and the elements
#: around it beyond which it ends nothing.
CELL, ENTRY = ("td", "th"), BLOCKS - {"address", "div", "p"} | {"td", "th"}
ENDS = {"li": (("li",), ENTRY - {"li"}), **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ENTRY - {"dt", "dd"})), "option": (("option",), ("select", "datalist")),
        **dict.fromkeys(CELL, (CELL, ("table",))), "tr": (("tr", *CELL), ("table",)),
        **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "tr", *CELL), ("table",)))}
ARTICLE = frozenset(("article", "main"))
#: Elements, and names or beginnings of names in a class, id or role, that mark what
#: is not main text.  Names of what holds the page's text tell about its layout.
ASIDE = frozenset("aside button dialog footer form menu nav select".split())
MARKED = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
                   "dialog footer menu modal nav navbar navigation newsletter notice popup promo related respond search share sidebar social sponsored "
                   "subscribe".split())
HOLDERS = ARTICLE | {"html", "body"}
IN_ARTICLE, OPEN, DELETED = range(3)


def _marked(attributes: str) -> bool:
    return any(re.split("[_-]", name, maxsplit=1)[0] in MARKED for x in ATTRIBUTE.findall(attributes) for name in "".join(x).lower().split())


def page_lines(page: str | None) -> list[tuple[str, int]]:
    """The text lines of a page, one for each block, and where each stands: in an
    article, elsewhere, or in something marked as no main text.

    A name marks nothing if the element holds a main element or an article.  Articles
    with such a name themselves, as comments are, count only if no other came before.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    # A state is where the text stands and the innermost element around it with a name
    # that marks it; 0 is none.  For each of those elements, the next one around it is
    # kept, or None once it is known to hold an article.
    stack: list[tuple[str, tuple[int, int]]] = []
    named: list[int | None] = [None]
    articles = False
    places: dict[str, list[int]] = defaultdict(list)  # of each tag's open elements in the stack
    state, at, page = (OPEN, 0), 0, page or ""

    def add(text: str) -> None:
        if text:
            parts.append(text)

    def close() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((text, *state))
        parts.clear()

    def last(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    def leave(place: int) -> None:
        """Ends the open elements from ``place`` on."""
        nonlocal state
        while len(stack) > place:
            tag, before = stack.pop()
            places[tag].pop()
            if before != state:
                close()
                state = before

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if m["end"]:
            if places[tag]:
                leave(places[tag][-1])
        elif tag not in VOID and not m["rest"].endswith("/"):
            if tag in BLOCKS and places["p"]:  # ends a paragraph that is still open
                leave(places["p"][-1])
            if tag in ENDS:
                same, around = ENDS[tag]
                bound = last(around)
                while (place := last(same)) > bound:
                    leave(place)
            places[tag].append(len(stack))
            stack.append((tag, state))
            where, name = state
            marked = _marked(m["rest"])
            if where != DELETED:
                if tag in ASIDE or tag == "header" and where != IN_ARTICLE:
                    where = DELETED
                elif tag in ARTICLE:
                    where = IN_ARTICLE
                    if tag == "main" or not marked or not articles:
                        around = name
                        while named[around] is not None:
                            named[around], around = None, named[around]
                    articles = articles or tag == "article"
                elif marked and tag not in HOLDERS:
                    named.append(name)
                    name = len(named) - 1
            if (where, name) != state:
                close()
                state = where, name
    add(page[at:])
    close()
    return [(text, where if named[name] is None else DELETED) for text, where, name in lines]


def common_lines(one: Sequence[int], two: Sequence[int]) -> list[int]:
    """The places in ``one`` of a longest common subsequence with ``two``."""
    start = 0
    while start < min(len(one), len(two)) and one[start] == two[start]:
        start += 1
    end = 0
    while end < min(len(one), len(two)) - start and one[-1 - end] == two[-1 - end]:
        end += 1
    places: dict[int, list[int]] = defaultdict(list)
    for j in range(len(two) - end - 1, start - 1, -1):
        places[two[j]].append(j)
    # The smallest end in ``two`` of a common subsequence of each length, and the way there.
    ends: list[int] = []
    ways: list[tuple] = []
    for i in range(start, len(one) - end):
        for j in places.get(one[i], ()):
            k = bisect_left(ends, j)
            way = (i, ways[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                ways.append(way)
            else:
                ends[k], ways[k] = j, way
    middle, way = [], ways[-1] if ways else None
    while way:
        middle.append(way[0])
        way = way[1]
    return [*range(start), *middle[::-1], *range(len(one) - end, len(one))]


def _hashes(texts: Iterable[str]) -> list[int]:
    return [xxhash.xxh64_intdigest(t.encode()) - 2**63 for t in texts]


def _compared(lines: list[tuple[str, int]]) -> tuple[int, list[int], list[int]]:
    """What copies of a page have in common, its lines that may be deleted if another
    page has them, too, and the lines that it can show to others."""
    content = "\n".join(f"{where} {t}" for t, where in lines if where != DELETED)
    return (*_hashes([content]), _hashes(t for t, where in lines if where == OPEN), _hashes(t for t, where in lines if where != IN_ARTICLE))


def _alike(one: Column, two: Column) -> Column:
    """How many leading parts two paths have in common."""
    same = F.zip_with(one, two, lambda a, b: a.eqNullSafe(b))
    return F.coalesce(F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size(same)), F.lit(-1))


def shared_lines(pages: DataFrame, page_id: str, url: str, page: str) -> DataFrame:
    """(page, shared) of the pages that share unmarked lines outside articles with the
    nearest other page of their host: the places of those lines among its own.

    Pages of a host that differ in marked lines at most are copies.  They would share
    everything, so the one with the first URL path is compared for all of them.  The
    nearest page is the one before or behind in the order of URL paths, whichever
    has more leading path parts in common, and of equal ones that before.
    """
    checkpoint_root(pages.sparkSession)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [_compared(page_lines(x.as_py())) for x in b.column(2)]
            copies, lines, shown = ([r[i] for r in rows] for i in range(3))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(copies, pa.int64()), pa.array(lines, pa.list_(pa.int64())),
                                              pa.array(shown, pa.list_(pa.int64()))], ["page", "url", "copy", "lines", "shown"])

    slim = pages.select(F.col(page_id).cast("long"), F.col(url).cast("string"), page).mapInArrow(
        compared, "page long, url string, copy long, lines array<long>, shown array<long>")
    where = F.regexp_replace("url", "^[^/]*//", "")
    slim = slim.select("page", F.lower(F.split_part(where, F.lit("/"), F.lit(1))).alias("host"), F.regexp_replace(where, "^[^/]*", "").alias("path"),
                       "copy", "lines", "shown").filter("host <> ''").checkpoint()
    first = slim.groupBy("host", "copy").agg(F.min(F.struct("path", "page", "lines", "shown")).alias("first")).select("host", "copy", "first.*")
    placed = with_ordinal(first, [F.col("host"), F.col("path"), F.col("page")], "n").checkpoint()
    near = lambda step, name: placed.select((F.col("n") + step).alias("n"), F.struct("host", "path", "shown").alias(name))
    both = placed.join(near(1, "before"), "n", "left").join(near(-1, "behind"), "n", "left")
    close = lambda side: F.when(F.col(f"{side}.host") == F.col("host"), _alike(F.split("path", "/"), F.split(f"{side}.path", "/"))).otherwise(-1)
    chosen = F.when(F.greatest(close("before"), close("behind")) >= 0,
                    F.when(close("before") >= close("behind"), F.col("before.shown")).otherwise(F.col("behind.shown")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shared = [common_lines(x.as_py(), y.as_py()) for x, y in zip(b.column(2), b.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(shared, pa.list_(pa.int32()))], ["host", "copy", "shared"])

    shared = (both.select("host", "copy", "lines", chosen.alias("other")).filter("other is not null and arrays_overlap(lines, other)")
                  .mapInArrow(align, "host string, copy long, shared array<int>"))
    return slim.filter(F.size("lines") > 0).select("page", "host", "copy").join(shared, ["host", "copy"]).select("page", "shared")


def main_text(pages: DataFrame, page_id: str, url: str, page: str) -> DataFrame:
    """(``page_id``, ``url``, ``text``, ``n_chars``) of every page.

    The text has the lines of articles and, in page order with them, all other lines
    that are neither shared with the page's neighbour nor marked as menus, notices and
    the like.
    Character references are decoded and white space inside a line is one space.
    Null and empty pages give an empty text; pages without a host have no neighbour.
    """
    shared = written(shared_lines(pages, page_id, url, page).withColumnRenamed("page", "__page"), 4 * F.size("shared") + 32)
    joined = pages.select(page_id, url, page).join(shared, F.col(page_id) == F.col("__page"), "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = []
            for source, gone in zip(b.column(2), b.column(3), strict=True):
                gone, place = set(gone.as_py() or ()), count()
                texts.append("\n".join(t for t, where in page_lines(source.as_py())
                                       if where == IN_ARTICLE or where == OPEN and next(place) not in gone))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    types = dict(pages.dtypes)
    found = joined.select(page_id, url, page, "shared").mapInArrow(
        extract, f"page_id {types[page_id]}, url {types[url]}, text string, n_chars long")
    return found.withColumnsRenamed({"page_id": page_id, "url": url})
