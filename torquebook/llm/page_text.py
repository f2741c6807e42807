"""Extract the main text of web pages by learning the template of each host.

A page's blocks form a tree. One typical page of a host is its first wrapper;
all other pages of the host are aligned with it by simple tree matching. Blocks
that stay the same on almost all pages are template, such as a notice inside
every article. Blocks that vary are content. What the page itself marks as no main
text, such as menus, adverts and comments, is left out before that.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.session import stage

# A text is template if at least this many pages of a host, and this share of those that have its slot, agree.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.8
BROADCAST_BYTES = 64 << 20
SPREAD = 64
DEPTH = 60

_ATTRIBUTES = r"""((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|xmp)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*){_ATTRIBUTES}>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element on the left ends when one of its own kind starts, unless an element on the right was opened in between.
_ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tr": ("td th tr", "table"),
    "option": ("option", "select"),
}
_ENDS = {tag: (frozenset(ends.split()), frozenset(within.split())) for tag, (ends, within) in _ENDS.items()}
_SKIPPED = frozenset("head nav footer aside menu search dialog noscript template svg math canvas object audio video select button datalist".split())
_SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
# Parts of class names and ids that mark what is no main text.
_SKIPPED_NAMES = re.compile(
    r"(?<![a-z0-9])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe|subscription|sidebar|"
    r"side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|site-header|page-header|header|comments?|commentlist|disqus|respond|replies|"
    r"share|sharing|social|related|recommended|pagination|pager|login|signup|search)(?![a-z0-9])"
)
_NEGATED = re.compile(r"^(?:has|with|without|no|is|js|hide|show|open)[-_]")


class Block(NamedTuple):
    """A stretch of text between two block boundaries."""

    text: str
    label: str
    linked: bool  # all of it is link text


def _skipped(tag: str, attributes: dict[str, str], within: int) -> bool:
    """Whether the page marks an element as no main text; ``within`` is 2 inside an article."""
    if tag in _SKIPPED or (tag == "header" and within < 2) or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if attributes.get("role", "") in _SKIPPED_ROLES:
        return True
    if tag in ("html", "body", "main", "h1"):
        return False
    names = [*attributes.get("class", "").split(), attributes.get("id", "")]
    return any(_SKIPPED_NAMES.search(name) and not _NEGATED.match(name) for name in names)


def read_page(html: str) -> list:
    """The page's tree of main text: nodes are ``[label, children]``, leaves are ``Block``.

    Only articles count if there are any, or else the main element, or else the
    whole page. Elements may be left open or closed twice, as browsers allow.
    """
    root: list = ["", []]
    # Open elements: tag, node that takes their blocks, 1 if skipped as part of a form or 2 if for other reasons,
    # and 1 inside the main element or 2 inside an article.
    stack: list[tuple[str, list, int, int]] = [("", root, 0, 0)]
    text: list[str] = []
    best, links, linked, plain, at = 0, 0, False, False, 0

    def end_block() -> None:
        nonlocal linked, plain
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                tag, node, _, within = stack[-1]
                node[1].append((within, Block(words, node[0], linked and not plain)))
            text.clear()
        linked = plain = False

    def close(depth: int) -> None:
        if any(entry[0] in _BLOCKS for entry in stack[depth:]):
            end_block()
        del stack[depth:]

    for found in _MARKUP.finditer(html):
        if found.start() > at and not stack[-1][2]:
            piece = html[at : found.start()]
            text.append(piece)
            if not piece.isspace():
                linked, plain = linked or links > 0, plain or links == 0
        at = found.end()
        tag = found[4]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if found[3] else 1
        if found[3]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if tag not in _BLOCKS and stack[depth][0] in _BLOCKS:
                    break
            continue
        block = tag in _BLOCKS
        if tag in _VOID:
            if block:
                end_block()
            elif tag == "br" and text:
                text.append(" ")
            continue
        if block:
            ends, within = _ENDS.get(tag, ((), ()))
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p" or stack[depth][0] in ends:
                    close(depth)
                elif stack[depth][0] in within or (not ends and stack[depth][0] in _BLOCKS):
                    break
            end_block()
        _, node, skipped, scope = stack[-1]
        attributes = {k.lower(): (a or b or c).lower() for k, a, b, c in _ATTRIBUTE.findall(found[5])} if found[5] else {}
        main = 2 if tag == "article" else 1 if tag == "main" or attributes.get("role") == "main" else 0
        if main and skipped == 1:  # some sites wrap the whole page in a form
            skipped = 0
        skipped = max(skipped, 1 if tag == "form" else 2 * _skipped(tag, attributes, scope))
        if main and not skipped:
            scope = max(scope, main)
            best = max(best, scope)
        if block and not skipped and len(stack) < DEPTH:
            label = re.sub(r"[\d\s]+", " ", f"{tag} {attributes.get('class', '')}").strip()
            node[1].append((scope, child := [label, []]))
            node = child
        stack.append((tag, node, skipped, scope))
    if not stack[-1][2]:
        text.append(html[at:])
        plain = plain or links == 0
    end_block()
    return _only(root, best)


def _only(node: list, best: int) -> list:
    """Drop blocks outside the main part, and elements without any."""
    kids = []
    for within, kid in node[1]:
        if isinstance(kid, Block):
            if within >= best and not (best == 0 and kid.linked):
                kids.append(kid)
        elif (kept := _only(kid, best))[1]:
            kids.append(kept)
    return [node[0], kids]


def blocks(node: list) -> Iterator[Block]:
    for kid in node[1]:
        if isinstance(kid, Block):
            yield kid
        else:
            yield from blocks(kid)


def block_key(block: Block) -> int:
    return int.from_bytes(blake2b(f"{block.label}\n{block.text}".encode("utf-8", "replace"), digest_size=7).digest())


def outline(node: list) -> list:
    """The children of a node, with a key instead of each block's text."""
    return [[kid.label, block_key(kid)] if isinstance(kid, Block) else [kid[0], outline(kid)] for kid in node[1]]


def align(wrapper: list, page: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of siblings: the score, and pairs of block keys in aligned places.

    Nodes match if their labels are equal and their parents match, in order.
    Blocks with equal text count more, so that template text finds its like.
    """
    scores, inner = [[0] * (len(page) + 1)], {}
    for i, (label, kids) in enumerate(wrapper):
        above, row, last = scores[-1], [0], 0
        for j, (other, others) in enumerate(page):
            score = above[j]
            if label == other:
                if isinstance(kids, int):
                    score += (3 if kids == others else 1) if isinstance(others, int) else 0
                elif not isinstance(others, int):
                    found = inner[i, j] = align(kids, others)
                    score += 1 + found[0]
            last = max(last, above[j + 1], score)
            row.append(last)
        scores.append(row)
    pairs: list[tuple[int, int]] = []
    i, j = len(wrapper), len(page)
    while i and j:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += inner[i, j][1] if (i, j) in inner else [(wrapper[i][1], page[j][1])]
    return scores[-1][-1], pairs


def _with_host(pages: DataFrame, known: DataFrame, how: str) -> DataFrame:
    """Join pages with what is known of their host: sent to all tasks if small, else spread so that no host is hot."""
    size = known.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return pages.join(F.broadcast(known), "host", how)
    spread = known.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return pages.withColumn("spread", F.floor(F.rand(7) * SPREAD).cast("int")).join(spread, ["host", "spread"], how).drop("spread")


def learn_templates(pages: DataFrame) -> DataFrame:
    """Keys of the template blocks of each ``host`` that has any; ``pages`` has ``host`` and ``html``."""

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, sizes, trees = [], [], []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                tree = read_page(html)
                size = sum(1 for _ in blocks(tree))
                if size:
                    hosts.append(host)
                    sizes.append(size)
                    trees.append(json.dumps(outline(tree), separators=(",", ":")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(sizes, pa.int32()), pa.array(trees, pa.string())], ["host", "size", "tree"]
            )

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, places, keys = [], [], []
            for host, tree, wrapper in zip(*(batch.column(c).to_pylist() for c in ("host", "tree", "wrapper")), strict=True):
                for place, key in align(json.loads(wrapper), json.loads(tree))[1]:
                    hosts.append(host)
                    places.append(place)
                    keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(places, pa.int64()), pa.array(keys, pa.int64())], ["host", "place", "key"]
            )

    read = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(outlines, "host string, size int, tree string")
    distinct = stage(read.distinct(), "outlines")  # copies of an article count once, so its text is no template
    middle = distinct.groupBy("host").agg(F.percentile_approx("size", 0.5).alias("middle"), F.count(F.lit(1)).alias("pages"))
    typical = _with_host(distinct, middle.where(F.col("pages") >= TEMPLATE_PAGES), "inner")
    wrappers = typical.groupBy("host").agg(F.min(F.struct(F.abs(F.col("size") - F.col("middle")), "tree"))["tree"].alias("wrapper"))
    aligned = _with_host(distinct, stage(wrappers, "wrappers"), "inner").select("host", "tree", "wrapper")
    counts = aligned.mapInArrow(slots, "host string, place long, key long").groupBy("host", "place", "key").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("host", "place").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "key")).alias("most"))
    constant = best.where((F.col("most.n") >= TEMPLATE_PAGES) & (F.col("most.n") >= TEMPLATE_SHARE * F.col("pages")))
    return constant.groupBy("host").agg(F.collect_set("most.key").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, to ``page_id`` and ``url``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. Pages without main text,
    null ``html`` included, get an empty text. Pages whose ``url`` names no host
    are read without a template. Rows may repeat; other columns are ignored.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    hosted = pages.select("page_id", "url", host.alias("host"), "html")
    templates = stage(learn_templates(hosted), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                found = blocks(read_page(html or ""))
                known = set(template or ())
                texts.append("\n\n".join(b.text for b in found if not known or block_key(b) not in known))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    types = dict(hosted.dtypes)
    joined = _with_host(hosted, templates, "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, f"page_id {types['page_id']}, url string, text string")
