"""Main text of web pages: what fills the slots of the template that a host's pages share.

Tokens are the containers of a page, each named by its path, and its blocks of text. Tokens that
occur equally often on every page of the host form an equivalence class: one for what is on all
pages, and others for what comes and goes together. Classes whose tokens keep their order, and lie
within each other, make up the template. Its text is dropped, and so are the slots of menus,
adverts and the like; the text in the remaining slots is the page's own.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from riverkit.llm.frames import settled, sized
from riverkit.llm.words import slices
from riverkit.session import ship_package

# Pages from which a host's template is deduced at least.
LEAST_PAGES = 5
# Of so many pages of a host, a part of the template is on one at least.
LEAST_SHARE = 50

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|template|noscript|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

CONTAINERS = set("html body main article section div aside nav header footer form table ul ol dl figure fieldset dialog menu".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre hr address option legend thead tbody tfoot".split())
CHROME_TAGS = set("nav aside footer form dialog menu head button select".split())
CHROME_NAMES = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar footer masthead cookie cookies consent notice notices newsletter subscribe share sharing social related "
    "recommended comment comments disqus popup modal toolbar pagination search login signup contentinfo complementary".split()
)


# Elements without an end, and those that end where another one of the kind begins.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Part:
    """An element whose place in the page matters: a container, or one named like page furniture."""

    def __init__(self, tag: str, around: Part | None, names: dict[str, str]) -> None:
        self.tag, self.around = tag, around
        words = set(re.split(r"[^a-z0-9]+", " ".join(names.values())))
        named = tag not in ("html", "body") and bool(words & CHROME_NAMES)
        core = tag in ("article", "main") or names.get("role") == "main"
        self.article = core or around is not None and around.article
        # Menus and the like stay what they are; a name or a form may also wrap a whole page.
        self.fixed = tag in CHROME_TAGS - {"form"} or tag == "header" and not self.article
        self.doubtful = named or tag == "form"
        self.afresh = core and not named
        self.path = around.path if around else ""
        if tag in CONTAINERS:
            self.path += f"/{tag}.{names.get('class', '')}"
        self.size = 0

    def judge(self, total: int) -> None:
        """Whether the part is page furniture, once its size is known and its surroundings are judged. What
        holds most of a page's text is not, and an article in doubtful surroundings starts afresh."""
        self.sure = self.fixed or self.around is not None and self.around.sure
        self.chrome = self.sure or self.doubtful and 2 * self.size <= total
        if self.around is not None and self.around.chrome and not self.afresh:
            self.chrome = True


class Block(NamedTuple):
    path: str      # of the enclosing containers
    text: str      # with single blanks inside
    chrome: bool   # in a menu, an advert or the like
    article: bool  # in an article or the main part


def read_page(source: str) -> list[str | Block]:
    """The paths of a page's containers and its blocks of text, in page order. Unclosed elements
    end with the one around them."""
    root = Part("", None, {})
    parts, stack = [root], [root]
    runs: dict[tuple[int, int], list[str]] = {}
    found: list[tuple[Part, list[str] | None]] = []
    block, at = 0, 0

    def add(text: str) -> None:
        place = (block, id(stack[-1]))
        if place not in runs:
            runs[place] = []
            found.append((stack[-1], runs[place]))
        runs[place].append(text)

    for m in MARKUP.finditer(source):
        add(references.unescape(source[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            add(" ")
        block += tag in BLOCKS
        if not tag or tag in VOID:
            continue
        if m[2]:
            if any(x.tag == tag for x in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        while tag in ENDED_BY.get(stack[-1].tag, ()):
            stack.pop()
        names = {x[1].lower(): (x[2] or x[3] or x[4] or "").lower() for x in ATTRIBUTE.finditer(m[4])} if "=" in m[4] else {}
        part = Part(tag, stack[-1], names)
        if tag in CONTAINERS or tag in CHROME_TAGS or part.doubtful or part.article != stack[-1].article:
            stack.append(part)
            parts.append(part)
            if tag in CONTAINERS:
                found.append((part, None))
    add(references.unescape(source[at:]))
    items = [(part, None if run is None else " ".join("".join(run).split())) for part, run in found]
    for part, text in items:
        part.size += len(text or "")
    for part in parts[:0:-1]:
        part.around.size += part.size
    for part in parts:
        part.judge(root.size)
    return [x.path if text is None else Block(x.path, text, x.chrome, x.article) for x, text in items if text != ""]


def token(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


class Template(NamedTuple):
    every: set[int]  # tokens of the class of the page itself
    some: set[int]   # tokens of the other classes


def main_text(source: str, template: Template) -> str:
    """The page's own text: blocks with single blanks inside, parted by an empty line.

    Where a page has an article or main part, only that counts, and only text that is on every
    page is template there: an article that several pages share is no boilerplate. If all of it is
    template, as on pages that are copies of each other, it is the page's own after all.
    """
    blocks = [x for x in read_page(source) if isinstance(x, Block) and not x.chrome]
    if any(x.article for x in blocks):
        blocks = [x for x in blocks if x.article]
    left = [x for x in blocks if token(x.path, x.text) not in template.every]
    own = [x for x in left if x.article or token(x.path, x.text) not in template.some]
    return "\n\n".join(x.text for x in own or left or blocks)


def page_tokens(source: str) -> list[tuple[int, int]]:
    """The tokens of a page in its order, each with the one around it: the page itself, its containers
    and its blocks."""
    tokens = [(token(""), token(""))]
    for x in read_page(source):
        if isinstance(x, str):
            tokens.append((token(x), token(x.rpartition("/")[0])))
        elif not x.chrome:
            tokens.append((token(x.path, x.text), token(x.path)))
    return tokens


def in_order(tokens: list[int]) -> int | None:
    """A number for the order in which a class's tokens follow each other on a page, or null if a later
    round of them has another order."""
    first = list(dict.fromkeys(tokens))
    if len(tokens) % len(first) or tokens != first * (len(tokens) // len(first)):
        return None
    return xxhash.xxh64_intdigest(repr(first)) - (1 << 63)


def host_of(url: Column) -> Column:
    """The host in lower case without ``www.``; the empty text if there is none."""
    host = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)
    return host


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of each host, as arrays ``every`` and ``some`` of tokens, from ``host``, ``page`` (any
    number that tells pages apart) and ``html``.

    An occurrence vector is known by the sum over pages of the page's number times the token's
    count there, which Spark adds up like any sum: no host's pages are gathered. Tokens with one
    vector form a class. It is valid if its tokens follow each other in one order on all pages,
    and nested if they lie in containers of the template. Only classes on at least one in
    ``LEAST_SHARE`` of a host's pages count, which bounds a template by the length of its pages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            seen: dict[tuple, list[int]] = {}
            for host, page, source in zip(*(part[x].to_pylist() for x in ("host", "page", "html")), strict=True):
                for own, around in page_tokens(source or ""):
                    sums = seen.setdefault((host, own, around), [0, 0])
                    sums[0] += page
                    sums[1] += 1
            yield table([(*k, *v) for k, v in seen.items()], {"host": pa.string(), "token": long, "around": long, "vector": long, "n": long})

    long = pa.int64()
    counted = (
        pages.mapInArrow(count, "host string, token long, around long, vector long, n long")
        .groupBy("host", "token", "around").agg(F.sum(F.col("vector").cast("decimal(20,0)")).alias("vector"), F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_PAGES)
    )
    counted = settled(counted)
    whole = counted.where(F.col("token") == token("")).select("host", F.col("vector").alias("page"), F.col("n").alias("pages"))
    classes = counted.join(whole, "host").where(F.col("n") * LEAST_SHARE >= F.col("pages")).select(
        "host", "token", "around", F.xxhash64("vector", "n").alias("class"),
        ((F.col("vector") == F.col("page")) & (F.col("n") == F.col("pages"))).alias("every"),
    )
    listed = settled(classes.groupBy("host").agg(F.collect_list(F.struct("token", "around", "class", "every")).alias("tokens")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            orders: dict[tuple, set] = {}
            known: dict[str, dict[int, int]] = {}
            for host, source, tokens in zip(part["host"].to_pylist(), part["html"].to_pylist(), part["tokens"], strict=True):
                if host not in known:
                    known[host] = {x["token"]: x["class"] for x in tokens.as_py()}
                found: dict[int, list[int]] = {}
                for own, _ in page_tokens(source or ""):
                    if own in known[host]:
                        found.setdefault(known[host][own], []).append(own)
                for name, own in found.items():
                    orders.setdefault((host, name), set()).add(in_order(own))
            rows = [(*k, v.pop() if len(v) == 1 else None) for k, v in orders.items()]
            yield table(rows, {"host": pa.string(), "class": long, "order": long})

    valid = (
        pages.join(sized(listed, 20_000), "host").select("host", "html", "tokens")
        .mapInArrow(check, "host string, class long, order long").groupBy("host", "class")
        .agg(((F.min("order") == F.max("order")) & (F.count("order") == F.count("*"))).alias("valid"))
        .where("valid").groupBy("host").agg(F.collect_list("class").alias("valid"))
    )

    def nest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, tokens, valid in zip(*(batch[x].to_pylist() for x in ("host", "tokens", "valid")), strict=True):
                # The page's own class needs no order: its tokens are once on every page.
                left = [x for x in tokens if x["every"] or x["class"] in set(valid or ())]
                inside, size = {token("")}, 0
                while size < len(inside):
                    size = len(inside)
                    inside |= {x["token"] for x in left if x["around"] in inside}
                nested = [x for x in left if x["token"] in inside]
                rows.append((host, [x["token"] for x in nested if x["every"]], [x["token"] for x in nested if not x["every"]]))
            yield table(rows, {"host": pa.string(), "every": pa.list_(long), "some": pa.list_(long)})

    return listed.join(valid, "host", "left").mapInArrow(nest, "host string, every array<long>, some array<long>")


def table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page.

    A null or empty page, and one without text of its own, gives the empty text. Pages without a
    host in their address share one template; hosts with few pages have none. Repeated rows are
    separate pages.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host_of(F.col(url)).alias("host"))
    number = F.shiftrightunsigned(F.xxhash64("key", "url"), 24)
    templates = settled(host_templates(rows.select("host", number.alias("page"), "html")))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            templates: dict[str, Template] = {}
            texts = []
            for host, source, every, some in zip(*(part[x] for x in ("host", "html", "every", "some")), strict=True):
                name = host.as_py()
                if name not in templates:
                    templates[name] = Template(set(every.as_py() or ()), set(some.as_py() or ()))
                texts.append(main_text(source.as_py() or "", templates[name]))
            yield pa.RecordBatch.from_arrays([part["key"], part["url"], pa.array(texts, pa.string())], names=["key", "url", "text"])

    return (
        rows.join(sized(templates, 20_000), "host", "left").select("key", "url", "host", "html", "every", "some")
        .mapInArrow(run, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})
    )
