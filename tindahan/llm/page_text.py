"""Main text of web pages by wrappers that are inferred for each host.

A page is read as a stream of blocks, each named by the elements around it.
Runs that repeat are folded into groups, so pages of one template shrink to a
few expressions however many items they list. The expressions of a host are
aligned one after another into a union-free regular expression: what they share
stays, what only some have becomes optional, what some repeat becomes a
repeated group, and the text of every block is a slot. The slots of the article
are told from menus, notices and the like for each layout, that is, for the
pages whose text lies in the same containers, and each page is aligned with its
host's wrapper to read its text.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.llm.tables import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)>?", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no markup; it is passed over and does not end a block.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
#: Elements inside a block: they neither end it nor name it.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An open element of the key ends when one of its values starts.
CLOSED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
#: Elements that hold no main text.
ASIDE = set("head nav header footer aside form menu dialog button select script style".split()) | RAW
#: Elements that hold the whole page or the article, whatever they are called.
SHELL = {"html", "body", "main", "article"}
#: Elements by which layouts differ; lists, paragraphs and the like come and go with the text.
CONTAINERS = SHELL | {"div", "section", "center", "td"}
#: Words in a class, id or role of elements that are never part of the article, however much text they hold.
SURE_NAMES = set(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie cookies disqus form login menu nav navbar "
    "navigation newsletter popup replies respond signup sponsor sponsored subscribe".split()
)
#: Vaguer words: such an element is none of the article unless it holds most of the text.
VAGUE_NAMES = set("banner footer header modal notice notices promo promoted related share sharing sidebar social toolbar widget".split())
ASIDE_NAMES = SURE_NAMES | VAGUE_NAMES
#: A name that starts so tells what the page has or lacks, not what the element is.
ABOUT = re.compile(r"(?:has|no|with|without)[^a-z]", re.I)
#: Longest run of blocks that is looked at as one repeated group.
PERIOD = 4


@dataclass(frozen=True)
class Group:
    """Blocks in a row, by the paths of the elements around them."""

    blocks: tuple[str, ...]
    repeated: bool = False
    optional: bool = False


def blocks_of(html: str) -> Iterator[tuple[str, str]]:
    """``(path, text)`` of each block with text: character references decoded, white space made single, ends trimmed."""
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield "/".join(label for _, label in stack), text

    while at < len(html):
        m = TOKEN.search(html, at)
        if not m:
            parts.append(html[at:])
            break
        parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        if tag in RAW and not m[1]:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        yield from block()
        if m[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        while stack and tag in CLOSED_BY.get(stack[-1][0], ()):
            stack.pop()
        if tag not in VOID:
            names = {n for found in NAMES.findall(m[3]) for n in "".join(found).lower().split() if not ABOUT.match(n)}
            named = sorted({w for n in names for w in re.split(r"[^a-z]+", n)} & (ASIDE_NAMES | {"main", "article"}))
            stack.append((tag, ".".join([tag, *named])))
    yield from block()


def fold(paths: Iterable[str]) -> list[Group]:
    """The stream of blocks with runs that repeat at once made into repeated groups, shortest period first."""
    groups = [Group((p,)) for p in paths]
    for period in range(1, PERIOD + 1):
        out: list[Group] = []
        for group in groups:
            out.append(group)
            if len(out) >= 2 * period and [g.blocks for g in out[-period:]] == [g.blocks for g in out[-2 * period : -period]]:
                del out[-period:]
                if period == 1:
                    out[-1] = Group(out[-1].blocks, True)
                else:
                    out[-period:] = [Group(tuple(b for g in out[-period:] for b in g.blocks), True)]
            elif len(out) > period and out[-period - 1].repeated and out[-period - 1].blocks == tuple(b for g in out[-period:] for b in g.blocks):
                del out[-period:]
        groups = out
    return groups


def align(wrapper: list[Group], page: list[Group]) -> list[tuple[int | None, int | None]]:
    """Places of both streams in a row, those with equal blocks side by side (a longest common subsequence)."""
    a, b = [g.blocks for g in wrapper], [g.blocks for g in page]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    i = j = 0
    pairs: list[tuple[int | None, int | None]] = []
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and best[i + 1][j] >= best[i][j + 1]):
            pairs.append((i, None))
            i += 1
        else:
            pairs.append((None, j))
            j += 1
    return pairs


def generalise(wrapper: list[Group], page: list[Group]) -> list[Group]:
    """The wrapper that also matches ``page``: mismatches become optional, repeats become repeated groups."""
    merged = []
    for i, j in align(wrapper, page):
        sides = [side[k] for side, k in ((wrapper, i), (page, j)) if k is not None]
        merged.append(Group(sides[0].blocks, any(g.repeated for g in sides), len(sides) < 2 or any(g.optional for g in sides)))
    return merged


@cache
def named_parts(path: str) -> tuple[str, ...] | None:
    """Paths of the elements around a block that may be asides by their vague names; None if an element surely is one."""
    parts = path.split("/")
    if any(kind in ASIDE or kind not in SHELL and SURE_NAMES.intersection(names) for kind, *names in (e.split(".") for e in parts)):
        return None
    return tuple(
        "/".join(parts[: k + 1]) for k, e in enumerate(parts) if e.split(".")[0] not in SHELL and ASIDE_NAMES & set(e.split(".")[1:])
    )


@cache
def container(path: str) -> str:
    parts = path.split("/")
    while parts and parts[-1].split(".")[0] not in CONTAINERS:
        parts.pop()
    return "/".join(parts)


@cache
def layout(expression: str) -> str:
    """The containers that hold a page's text, as one key."""
    paths = {b for group in read(expression) for b in group.blocks}
    return " ".join(sorted({container(p) for p in paths if named_parts(p) is not None}))


def inside(path: str, element: str) -> bool:
    return not element or path == element or path.startswith(f"{element}/")


def bulky(mass: dict[str, int]) -> dict[str, float]:
    """Named elements with half of the text or more, and their share: of the article or main element around them, else of the page."""
    texts = {p: n for p, n in mass.items() if named_parts(p) is not None}
    shares = {}
    for element in {e for p in texts for e in named_parts(p)}:
        parts = element.split("/")
        around = max((k for k, e in enumerate(parts[:-1], 1) if e.split(".")[0] in {"main", "article"}), default=0)
        whole = sum(n for p, n in texts.items() if inside(p, "/".join(parts[:around])))
        share = sum(n for p, n in texts.items() if inside(p, element)) / whole
        if share >= 0.5:
            shares[element] = share
    return shares


def main_blocks(mass: dict[str, int], own: dict[str, int]) -> dict[str, int]:
    """The blocks outside menus, notices and the like, with their characters.

    An element with the vague name of an aside is one, unless it holds half of the
    text and not just what other pages repeat, or nearly all of the text.
    """
    kept = set()
    for element, share in bulky(mass).items():
        held = [p for p in mass if inside(p, element)]
        if share >= 0.9 or 10 * sum(own[p] for p in held) >= sum(mass[p] for p in held):
            kept.add(element)
    return {p: n for p, n in mass.items() if (named := named_parts(p)) is not None and kept.issuperset(named)}


def article_paths(layouts: dict[str, dict[str, int]]) -> dict[str, list[str]]:
    """Block paths that belong to the article in each layout, given the characters of its main blocks.

    These are the blocks in an ``article`` or ``main`` element, if the layout
    has one. The other layouts are taken largest first: the smallest container
    with nearly all of its text holds the article, there and in all layouts
    with most of their text in the same container.
    """
    chosen = {k: sorted(p for p in mass if re.search(r"(?:^|[/.])(?:article|main)\b", p)) for k, mass in layouts.items()}
    left = {k: mass for k, mass in layouts.items() if mass and not chosen[k]}
    while left:
        seed = max(left, key=lambda k: (sum(left[k].values()), k))
        under: Counter[str] = Counter()
        for path, n in left[seed].items():
            parts = container(path).split("/") if container(path) else []
            for depth in range(len(parts) + 1):
                under["/".join(parts[:depth])] += n
        most = sum(left[seed].values())
        root = max((p for p, n in under.items() if 10 * n >= 9 * most), key=lambda p: p.count("/") + bool(p))
        for k in list(left):
            held = [p for p in left[k] if inside(p, root)]
            if 2 * sum(left[k][p] for p in held) >= sum(left[k].values()):
                chosen[k] = sorted(held)
                del left[k]
    return chosen


def write(groups: list[Group]) -> str:
    return json.dumps([[g.blocks, g.repeated, g.optional] for g in groups])


@cache
def read(expression: str) -> list[Group]:
    return [Group(tuple(b), r, o) for b, r, o in json.loads(expression)]


def _host(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` and ``article`` (the article paths of its layouts) from all pages, given as ``host`` and ``html``.

    Pages with the same expression are counted together before anything is
    sent, so a host with most of the pages costs no more than its templates.
    Texts are told apart only in named elements that hold much of a page.
    """

    def expressions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masses: dict[tuple[str, str], Counter[tuple[str, int]]] = {}
            times: Counter[tuple[str, str, str, int]] = Counter()
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks = list(blocks_of(html.as_py() or ""))
                expression = write(fold(p for p, _ in blocks))
                mass = masses.setdefault((host, expression), Counter())
                large: dict[str, float] = {}
                if any(named_parts(p) for p, _ in blocks):
                    sizes: Counter[str] = Counter()
                    for path, text in blocks:
                        sizes[path] += len(text)
                    large = bulky(sizes)
                seen = set()
                for path, text in blocks:
                    told = zlib.crc32(text.encode("utf-8", "replace")) + 1 if large and any(e in large for e in named_parts(path) or ()) else 0
                    mass[path, told] += len(text)
                    seen.add((host, expression, path, told))
                times.update(seen)
            rows = [(h, e, layout(e), p, t, n, times[h, e, p, t]) for (h, e), mass in masses.items() for (p, t), n in mass.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.string()] * 4 + [pa.int64()] * 3
            names = ["host", "wrapper", "layout", "path", "told", "mass", "pages"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Group] = []
        for k, expression in enumerate(sorted(rows["wrapper"].unique())):
            wrapper = generalise(wrapper, read(expression)) if k else read(expression)
        return pd.DataFrame({"host": [key[0]], "wrapper": [write(wrapper)]})

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        layouts = {
            name: main_blocks(dict(zip(own["path"], own["mass"].tolist(), strict=True)), dict(zip(own["path"], own["own"].tolist(), strict=True)))
            for name, own in rows.groupby("layout")
        }
        return pd.DataFrame({"_of": [key[0]], "article": [json.dumps(article_paths(layouts))]})

    schema = "host string, wrapper string, layout string, path string, told bigint, mass bigint, pages bigint"
    totals = [F.sum("mass").alias("mass"), F.sum("pages").alias("pages")]
    sent = pages.select("host", "html").mapInArrow(expressions, schema)
    found = stored(sent.groupBy("host", "wrapper", "layout", "path", "told").agg(*totals), "blocks")
    parts = found.select("host", "wrapper").distinct().withColumn("part", F.pmod(F.hash("wrapper"), F.lit(16)))
    merged = parts.groupBy("host", "part").applyInPandas(merge, "host string, wrapper string")
    wrappers = merged.groupBy("host").applyInPandas(merge, "host string, wrapper string")
    own = F.when((F.col("told") == 0) | (F.col("pages") == 1), F.col("mass")).otherwise(0)
    texts = found.groupBy("host", "layout", "path", "told").agg(*totals).withColumn("own", own)
    masses = texts.groupBy("host", "layout", "path").agg(F.sum("mass").alias("mass"), F.sum("own").alias("own"))
    articles = masses.groupBy("host").applyInPandas(choose, "_of string, article string")
    return wrappers.join(articles, F.col("host") == F.col("_of")).select("host", "wrapper", "article")


@cache
def _articles(article: str) -> dict[str, frozenset[str]]:
    return {k: frozenset(paths) for k, paths in json.loads(article).items()}


@cache
def _slots(wrapper: str, article: str, expression: str) -> frozenset[str]:
    """Paths of a page's blocks that fall on article slots of its layout when the page is aligned with its wrapper."""
    groups, paths = read(wrapper), _articles(article).get(layout(expression), frozenset())
    return frozenset(b for i, j in align(groups, read(expression)) if i is not None and j is not None for b in groups[i].blocks if b in paths)


def main_text(html: str, wrapper: str, article: str) -> str:
    """Text of the article's blocks in page order, one to a line."""
    blocks = list(blocks_of(html))
    slots = _slots(wrapper, article, write(fold(p for p, _ in blocks)))
    return "\n".join(text for path, text in blocks if path in slots)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page has an empty text. Pages whose URL is null or names no
    host are taken as one host. Cut-off markup is read as far as it goes.
    Repeated rows are each extracted; other columns are ignored.
    """
    named = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), _host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")
    )
    wrappers = infer_wrappers(named).withColumnRenamed("host", "_host")
    joined = named.join(wrappers.hint("shuffle_hash"), F.col("host") == F.col("_host"), "left")

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                main_text(html.as_py() or "", wrapper, article) if wrapper else ""
                for html, wrapper, article in zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            ]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    kind = named.schema["page_id"].dataType.simpleString()
    rows = joined.select("page_id", "url", "html", "wrapper", "article").mapInArrow(texts, f"page_id {kind}, url string, text string")
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))
