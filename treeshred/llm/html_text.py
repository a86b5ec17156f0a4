"""Extract the main text of web pages by deducing the template of each host.

Pages of one host are made from one template. Its tokens (tags and text blocks with
their place in the markup) come and go together: they share an occurrence vector, the
number of times each page has them. Tokens with equal vectors form a class; large
classes on most pages are the template. What is left between them are the slots, and
those that hold article text are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from treeshred.llm.common import unused
from treeshred.sinks.locations import written
from treeshred.sources.tables import read_table

#: Elements whose text is never part of an article.
ASIDE_TAGS = frozenset(
    "head nav footer aside form button select textarea dialog menu script style noscript template iframe object svg canvas".split()
)
#: Words in a class, id or role that mark such elements.
ASIDE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " header masthead menu nav navbar navigation newsletter notice pagination popup promo related replies reply respond share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in such a name. Any other word, as in "post-header" or "share-price", names content.
NEUTRAL_NAMES = frozenset(
    "area bar block bottom box buttons container content group inner items left links list main mobile outer page pages panel"
    " posts primary reader right secondary section site stories the thread top user widgets wrap wrapper".split()
)
#: Elements that start a new block; all others are part of the text around them.
BLOCK_TAGS = ASIDE_TAGS | frozenset(
    "html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption"
    " blockquote pre figure figcaption address details summary fieldset hr title".split()
)
_RAW = "script|style|noscript|template|iframe|textarea|svg"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_IN_ARTICLE = re.compile(r"/article(?=[./]|$)")
#: An element that opens another of its kind without having been closed ends there.
_NO_NESTING = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6".split())

#: Templates up to this size in all are sent to every task; larger ones are joined by host.
BROADCAST_BYTES = 32 << 20


def names_aside(names: str) -> bool:
    """Whether one of the names in a class, id or role marks an element beside the article."""
    for name in names.split():
        words = {word for word in re.split(r"[\W_\d]+", name) if word}
        if not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | NEUTRAL_NAMES:
            return True
    return False


@dataclass(slots=True)
class Block:
    path: str
    text: str
    linked: int
    aside: bool
    article: bool


def page_blocks(source: str) -> tuple[list[Block], Counter[str]]:
    """The text blocks of a page in order, and how often each path of elements opens."""
    blocks: list[Block] = []
    opened: Counter[str] = Counter()
    stack = [("", "", False, False)]  # tag, path, aside, article
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, path, aside, article = stack[-1]
            blocks.append(Block(path, text, linked, aside, article))
        pieces.clear()
        linked = 0

    for mark in _MARKUP.finditer(source):
        if mark.start() > at:
            pieces.append(source[at : mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "a":
            in_link = not mark[2]
        elif tag in ("br", "img", "wbr"):
            pieces.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        flush()
        depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
        if mark[2]:
            if depth:
                del stack[depth:]
            continue
        if depth and tag in _NO_NESTING and not any(s[0] in ("table", "ul", "ol", "dl", "div") for s in stack[depth + 1 :]):
            del stack[depth:]
        _, path, aside, article = stack[-1]
        names = " ".join("".join(found) for found in _NAMES.findall(mark[4])).lower()
        path = f"{path}/{tag}.{names}" if names else f"{path}/{tag}"
        opened[path] += 1
        if tag != "hr":
            named = tag not in ("html", "body", "main", "article") and names_aside(names)
            aside = aside or tag in ASIDE_TAGS or named or (tag == "header" and not article)
            stack.append((tag, path, aside, article or tag in ("article", "main")))
    pieces.append(source[at:])
    flush()
    return blocks, opened


def _token(path: str, text: str = "") -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\0{text}".encode("utf-8", "surrogatepass")) - (1 << 63)


def _slot(path: str) -> int:
    """The token that stands for all text blocks at one place of the markup."""
    return _token(path, "\0")


def host_templates(pages: DataFrame, min_pages: int, min_share: float, min_class: int) -> DataFrame:
    """(host, template): the tokens of each host's template, from pages with host and html.

    Copies of a page count once. A class is valid if it has at least `min_class` tokens
    and occurs on at least `min_pages` pages and `min_share` of the host's. An element is
    on every page that its content is on, so valid classes nest by their tokens' paths.
    A slot outside article elements belongs to the template too, if it is filled at least
    `min_pages` times and `min_share` of that with text that other pages have there as well.
    """
    schema = T.StructType.fromDDL("host string, page long, token long, slot long, times long")
    arrow = to_arrow_schema(schema)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, source in zip(*(batch.column(c).to_pylist() for c in ("host", "html")), strict=True):
                blocks, opened = page_blocks(source or "")
                found = Counter({(_token(path), None): n for path, n in opened.items()})
                found.update((_token(b.path, b.text), None if b.aside or _IN_ARTICLE.search(b.path) else _slot(b.path)) for b in blocks)
                page = xxhash.xxh3_64_intdigest((source or "").encode("utf-8", "surrogatepass")) - (1 << 63)
                rows = [(host, page, token, slot, times) for (token, slot), times in found.items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)], schema=arrow)

    seen = pages.select("host", "html").mapInArrow(tokens, schema)
    # Equal occurrence vectors have equal fingerprints: one hash for each page and count, combined.
    vectors = written(
        seen.dropDuplicates(["host", "page", "token"])
        .groupBy("host", "token", "slot")
        .agg(F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"))
        # A text found once matters only as part of its slot.
        .where((F.col("pages") >= min_pages) | F.col("slot").isNotNull()),
        "page-tokens",
    )
    # The elements around all content are on every page, so the largest count is the host's.
    hosts = vectors.groupBy("host").agg(F.max("pages").alias("all"))
    classes = (
        vectors.where(F.col("pages") >= min_pages)
        .groupBy("host", "vector")
        .agg(F.max("pages").alias("pages"), F.collect_list("token").alias("tokens"))
        .where(F.size("tokens") >= min_class)
        .join(hosts, "host")
        .where(F.col("pages") >= min_share * F.col("all"))
    )
    returning = F.sum(F.when(F.col("pages") > 1, F.col("pages")).otherwise(0))
    slots = (
        vectors.where(F.col("slot").isNotNull())
        .groupBy("host", "slot")
        .agg(F.sum("pages").alias("filled"), returning.alias("returning"))
        .where((F.col("filled") >= min_pages) & (F.col("returning") >= min_share * F.col("filled")))
    )
    parts = classes.select("host", "tokens").unionByName(slots.select("host", F.array("slot").alias("tokens")))
    return parts.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_text(source: str, template: frozenset[int]) -> str:
    """The blocks of a page that fill its article slots, joined by empty lines.

    If the page marks an article, only blocks inside it count. What an article element
    holds stays even if other pages have it too, as copied articles do. Elsewhere the
    template decides, and blocks that are mostly links are menus.
    """

    def in_slot(block: Block) -> bool:
        if block.aside or _IN_ARTICLE.search(block.path):
            return not block.aside
        return 2 * block.linked <= len(block.text) and template.isdisjoint((_slot(block.path), _token(block.path, block.text)))

    slots = [b for b in page_blocks(source)[0] if in_slot(b)]
    marked = [b for b in slots if b.article]
    return "\n\n".join(b.text for b in marked or slots)


def extract_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.5, min_class: int = 3) -> DataFrame:
    """`pages` (url, html and others) plus main_text; see host_templates() for the limits.

    A null or empty page has an empty text. Pages without a host share one template. A
    new column whose name `pages` already uses gets an underscore at its end.
    """
    host, template = unused(pages, "host"), unused(pages, "template")
    hosted = pages.withColumn(host, F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit(""))))
    found = host_templates(hosted.select(F.col(host).alias("host"), "html"), min_pages, min_share, min_class)
    templates = written(found.toDF(host, template), "page-templates")
    size = templates.agg(F.sum(F.size(template) * 8 + 64)).first()[0] or 0
    joined = hosted.join(F.broadcast(templates) if size <= BROADCAST_BYTES else templates, host, "left")
    text = unused(pages, "main_text")

    @F.pandas_udf("string")
    def extracted(sources: pd.Series, tokens: pd.Series) -> pd.Series:
        known: dict[bytes, frozenset[int]] = {}
        texts = []
        for source, own in zip(sources, tokens, strict=True):
            key = b"" if own is None else own.tobytes()
            if key not in known:
                known[key] = frozenset() if own is None else frozenset(own.tolist())
            texts.append(main_text(source or "", known[key]))
        return pd.Series(texts, dtype=object)

    return joined.select(*[F.col(f"`{c}`") for c in pages.columns], extracted("html", template).alias(text))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its main text and the length of it."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
