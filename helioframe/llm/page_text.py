"""Main text of web pages by a site style tree.

The pages of one host are merged into a tree of presentation styles: a node is the chain of
elements, with their classes, that leads to a block of text. A node whose text differs from page to
page carries content; one that shows the same few texts everywhere is part of the site's frame.
This importance is the entropy of a node's texts, raised by its share of the articles' text, as an
article may be shown in many versions. Menus and adverts can differ from page to page too; they are known
by their names. But a wrapper around the whole page may carry such a name as well, so a named branch is
removed only if the site's pages have most of their text outside it.

Headings, cells and list items say little of themselves: "Ingredients" may stand on every page of a site.
They stay or go with the branch around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from .tasks import record, stage, text_function

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)>|<[!?][^>]*>""",
    re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""",
                       re.IGNORECASE)
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
WORD = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("iframe noembed noframes noscript script style svg template textarea title".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s
    samp small span strike strong sub sup time tt u var wbr img""".split())
#: An open element is closed by the start of these.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Text in these belongs to the branch around them.
CELLS = HEADINGS | set("caption dd dl dt figcaption legend summary table tbody td tfoot th thead tr".split())
LISTS = {"li", "ol", "ul"}
MAIN = {"article", "main", "articlebody"}
NOISE = set("""ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs button comment
    comments cookie cookies dialog footer form menu nav navbar navigation newsletter notice promo
    related search select share sidebar social sponsor sponsored subscribe widget""".split())
#: Words that may follow one of these in a name: "share-buttons" is noise, "share-price" is not.
PARTS_OF_PAGES = set("""area articles bar block bottom box button buttons container content form group icons
    inner items left links list media outer panel posts right row section slot stories top unit widget
    wrap wrapper""".split())
#: An id names a place to link to, and on sections only these say what is there.
COMMENTS = {"comment", "comments", "respond"}
#: Noise unless it belongs to an article, where it holds the title.
PAGE_HEAD = {"header", "masthead"}
#: Elements that hold the content, whatever their classes say.
HOLDERS = {"html", "body", "main", "article"}

#: How a block is judged: by its style, with its box, or with its box only in the main part.
ALONE, WITH_BOX, IN_LIST = range(3)

HOST_SHARES = 64
#: Styles to remove are sent to all tasks up to this size.
BROADCAST_BYTES = 64_000_000

NODES = ArrayType(record(style="long", content="long", inside="long", total="long"))
PARTS = ArrayType(StructType().add("key", "long").add("nodes", NODES))
BLOCKS = (StructType().add("blocks", ArrayType(
    record(style="long", main="boolean", kind="integer", box="integer", text="string")
    .add("noise", ArrayType(LongType())))).add("outer", ArrayType(IntegerType())))


class Branch(NamedTuple):
    """A branch of the style tree that is named like noise, and the one around it."""
    style: int
    outer: Branch | None


class Block(NamedTuple):
    style: int
    main: bool
    noise: Branch | None
    box: int
    kind: int
    text: str


def _names(tag: str, attributes: str) -> list[str]:
    names = [tag]
    for _, *value in ATTRIBUTE.findall(attributes):
        names += WORD.findall("".join(value).lower())
    return names


def _noise_words(tag: str, attributes: str) -> set[str]:
    """Words by which an element calls itself noise: its tag, and names such as ``site-footer``."""
    words = {tag}
    for attribute, *value in ATTRIBUTE.findall(attributes):
        for name in "".join(value).lower().split():
            parts = WORD.findall(name)
            if attribute.lower() == "id" and (tag in HEADINGS or tag == "section"):
                parts = parts if tag == "section" and COMMENTS.issuperset(parts) else []
            if not parts or tag in INLINE and parts != [name]:
                continue
            if len(parts) == 1 or parts[-1] in NOISE | PAGE_HEAD | PARTS_OF_PAGES:
                words.update(parts)
    return words


def _branches(noise: Branch | None) -> Iterator[int]:
    """Styles of the branches named like noise around a block, from the inside."""
    while noise:
        yield noise.style
        noise = noise.outer


def page_blocks(page: str) -> tuple[list[Block], list[int]]:
    """All blocks of text of a page, and for each box the one around it.

    Boxes are the elements between a block and the holder of the content, which is box 0.
    """
    blocks: list[Block] = []
    outer = [0]
    stack: list[tuple] = [("", 0, False, None, 0, ALONE)]
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(*stack[-1][1:], text))
            parts.clear()

    at = 0
    while found := TOKEN.search(page, at):
        if found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            end_block()
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                if stack[depth - 1][3] is not stack[-1][3]:
                    end_block()
                del stack[depth:]
            continue
        if tag in RAW and not (tag == "svg" and SELF_CLOSED.search(found[3])):
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        if tag in VOID or tag in RAW:
            continue
        if tag not in INLINE:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == "p" or tag in CLOSED_BY.get(stack[k][0], ()):
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE and stack[k][0] not in CLOSED_BY:
                    break
        _, style, main, noise, box, kind = stack[-1]
        if tag not in INLINE or found[3]:
            words = _noise_words(tag, found[3])
            named = bool(NOISE.intersection(words) or not main and PAGE_HEAD.intersection(words))
            if named and tag in INLINE:
                end_block()
            names = _names(tag, found[3])
            if named or tag not in INLINE:
                style = xxhash.xxh64_intdigest(f"{style}/{'.'.join(names)}") >> 1
                # A comment can be an article too, but one named so in a branch of comments.
                marks = names if not named else [] if noise else [tag]
                if tag in HOLDERS or not main and not MAIN.isdisjoint(marks):
                    box = 0
                elif tag in CELLS:
                    kind = WITH_BOX
                elif tag in LISTS:
                    kind = kind or IN_LIST
                elif tag != "p" and tag not in INLINE:
                    outer.append(box)
                    box = len(outer) - 1
                main = main or not MAIN.isdisjoint(marks)
            if named and tag not in HOLDERS:
                noise = Branch(~style, noise)  # apart from the style of the text directly in it
        stack.append((tag, style, main, noise, box, kind))
    parts.append(page[at:])
    end_block()
    return blocks, outer


def kept_text(blocks: list[dict], outer: list[int], low: set[int]) -> str:
    """The text of a page without the branches and styles in ``low``.

    A block that goes with its box is kept if the box keeps any of the blocks judged alone. Without such
    blocks, the next box around it decides in the main part, and what no box decides stays there;
    elsewhere its own style does.
    """
    blocks = [b for b in blocks if low.isdisjoint(b["noise"])]
    blocks = [b for b in blocks if b["main"]] or blocks
    judged, kept = [0] * len(outer), [0] * len(outer)
    for b in blocks:
        if b["kind"] == ALONE:
            judged[b["box"]] += 1
            kept[b["box"]] += b["style"] not in low
    for box in range(len(outer) - 1, 0, -1):
        judged[outer[box]] += judged[box]
        kept[outer[box]] += kept[box]
    decides = list(range(len(outer)))
    for box in range(1, len(outer)):
        decides[box] = box if judged[box] else decides[outer[box]]

    def stays(b: dict) -> bool:
        box = decides[b["box"]] if b["main"] else b["box"]
        if b["kind"] == ALONE or not b["main"] and (b["kind"] == IN_LIST or not box or not judged[box]):
            return b["style"] not in low
        return not box or kept[box] > 0

    return " ".join(b["text"] for b in blocks if stays(b))


def text_blocks(page: str) -> list[tuple[int, bool, str]]:
    """``(style, main, text)`` of the blocks of a page outside all branches named like noise."""
    return [(b.style, b.main, b.text) for b in page_blocks(page)[0] if not b.noise]


def page_parts(page: str) -> list[tuple[int, list[tuple]]]:
    """What a page adds to its site's style tree: ``(key, nodes)`` of its main part and of the rest.

    Copies have equal keys, also copies of an article in another frame. A node is the style and hash
    of a block, or a branch named like noise or a style of the main part with the length of text inside
    it and on the page; on pages with a marked main part, only the text of that part is measured.
    """
    blocks, _ = page_blocks(page)
    marked = any(b.main for b in blocks)
    inside: Counter[int] = Counter()
    styles: Counter[int] = Counter()
    total = 0
    for block in blocks:
        size = len(block.text) if block.main or not marked else 0
        total += size
        if block.main:
            styles[block.style] += size
        for branch in _branches(block.noise):
            inside[branch] += size
    nodes = [(b.style, xxhash.xxh64_intdigest(b.text) >> 1, 0, 0) for b in blocks]
    main = [node for node, b in zip(nodes, blocks) if b.main]
    main += [(style, None, size, total) for style, size in styles.items()]
    rest = [node for node, b in zip(nodes, blocks) if not b.main]
    rest += [(branch, None, size, total) for branch, size in inside.items()]
    return [(xxhash.xxh64_intdigest(str(whole)) >> 1, part)
            for whole, part in ((main, main), ([nodes, rest], rest)) if part]


def style_importance(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """``(host, style, importance)``, from 0 to 1, of every node of the hosts' style trees.

    The importance is the entropy of the node's texts over its occurrences, relative to the largest
    possible; a node that occurs once has 1. What is missing to 1 is made up for by the square of the
    node's share of the text in the pages' main parts. The importance of a branch named like noise is
    only the square of its share of the pages' text. Copies of a page count once.
    """
    def start():
        return lambda texts: [[{"key": key, "nodes": nodes} for key, nodes in page_parts(page)]
                              for page in texts]

    parts = (pages.select(host.alias("host"),
                          F.explode(text_function(start, PARTS)(F.col(html_col))).alias("part"))
             .groupBy("host", "part.key").agg(F.any_value("part.nodes").alias("nodes")))
    texts = (parts.select("host", F.explode("nodes").alias("node"))
             .groupBy("host", "node.style", "node.content")
             .agg(F.count("node.content").alias("n"), F.sum("node.inside").alias("inside"),
                  F.sum("node.total").alias("total")))
    nodes = texts.groupBy("host", "style").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("n") > 0, F.col("n") * F.log("n"))).alias("repeated"),
        F.sum("inside").alias("inside"), F.sum("total").alias("total"))
    entropy = F.when(F.col("n") == 1, 1.0).otherwise(
        1 - F.col("repeated") / (F.col("n") * F.log("n")))
    share = F.coalesce(F.try_divide("inside", "total"), F.lit(0.0))
    entropy = F.when(F.col("n") > 0, entropy).otherwise(0.0)
    return nodes.select("host", "style", (entropy + (1 - entropy) * share * share).alias("importance"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
              least_importance: float = 0.3) -> DataFrame:
    """``pages`` with a column ``text``: the main text of the page.

    Blocks and branches below ``least_importance`` are removed, and so is what lies outside the marked
    main part of a page that has one. Character references are decoded, white space within a block becomes
    one space, and blocks are joined by one. The text is empty for null and empty pages and pages
    without main text. Pages with a null URL form one site. An earlier column ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)),
                      F.lit(""))
    low = stage(style_importance(pages, host, html_col).filter(F.col("importance") < least_importance)
                .groupBy("host").agg(F.collect_list("style").alias("styles to remove"))
                .withColumnRenamed("host", "host of styles"), "styles")

    def start():
        def parse(page: str) -> tuple:
            blocks, outer = page_blocks(page)
            return [{**b._asdict(), "noise": list(_branches(b.noise))} for b in blocks], outer
        return lambda htmls: list(map(parse, htmls))

    @F.arrow_udf(StringType())
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for parsed, removed in batches:
            yield pa.array([kept_text(page["blocks"].as_py(), page["outer"].as_py(), set(styles.as_py() or ()))
                            for page, styles in zip(parsed, removed)], pa.string())

    others = [F.col(f"`{c}`") for c in pages.columns if c != "text"]
    blocks = pages.select(*others, text_function(start, BLOCKS)(F.col(html_col)).alias("blocks of page"),
                          host.alias("host of page"), F.xxhash64(url_col, html_col).alias("hash of page"))
    same = F.col("host of page") == F.col("host of styles")
    size = low.agg(F.sum(F.size("styles to remove") * 8 + F.octet_length("host of styles") + 64)).first()[0]
    if (size or 0) <= BROADCAST_BYTES:
        low = F.broadcast(low)
    else:
        # The pages of a large host are split over shares, each of which gets the host's styles. Only
        # their blocks are moved, and the html if it is asked for.
        shares = F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1)))
        low = low.withColumn("share of styles", shares)
        same &= F.pmod("hash of page", F.lit(HOST_SHARES)).cast("int") == F.col("share of styles")
    return (blocks.join(low, same, "left")
            .select(*others, extract("blocks of page", "styles to remove").alias("text")))
