"""The main text of web pages, by a wrapper learned from each host's own pages.

A few pages of each host are parsed and their trees aligned by simple tree matching. Text that stays
the same in all of them belongs to the host's template; the region that holds most of the varying
text is where the host puts its content. Every page is then read through its host's wrapper: all its
text but the template's and that of parts that by their tag or class are no article text, such as
menus, adverts, forms and comments. Parts around the article or the content region always stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Generator, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.llm.groups import Scratch
from custodia.llm.url_filter import url_parts

SAMPLES = 6          # pages of one layout of a host, and of all its layouts, that its wrapper is learned from
LONGEST = 8          # blocks of a page of which one must be new for the page to be a sample
SAME_PAGE = 0.5      # share of equal text from which two pages are copies, not examples of a template

RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title"}
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
CONTAINERS = set("html body main article section div td center".split())
#: For elements whose start ends others: which ones, and the elements that keep these open.
ENDS = {
    "li": [({"li"}, {"ul", "ol", "menu", "table"})],
    **dict.fromkeys(("dt", "dd"), [({"dt", "dd"}, {"dl", "table"})]),
    **dict.fromkeys(("td", "th"), [({"td", "th"}, {"table"})]),
    "tr": [({"tr"}, {"table"})],
    **dict.fromkeys(("thead", "tbody", "tfoot"), [({"thead", "tbody", "tfoot"}, {"table"})]),
    **dict.fromkeys(("option", "optgroup"), [({"option"}, {"select", "datalist"})]),
}
LINK_TAGS = set("a button select".split())
#: Elements, and whole names of class, id or role, that mark parts other than article text.
OTHER_TAGS = set("head nav footer aside form button select menu dialog".split())
COMMENT_NAMES = set("comment comments comment-list comments-area comments-section disqus disqus_thread".split())
HEADER_NAMES = set("header site-header page-header".split())
OTHER_NAMES = COMMENT_NAMES | set(
    "ad ads advert adverts advertisement ad-banner ad-container banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies cookie-banner cookie-consent cookie-notice footer site-footer page-footer masthead menu main-menu modal nav main-nav "
    "site-nav navbar navigation main-navigation newsletter newsletter-signup notice pagination popup promo promotion related "
    "related-posts search search-form share share-buttons sharing sidebar signup social social-links social-share sponsor sponsored "
    "subscribe toolbar widget".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    """An element, or a text (``tag`` is empty). ``path`` is a hash of the labels from the root on, ``block``
    the nearest element that stands on its own, not within a line of text."""
    __slots__ = ("tag", "label", "children", "text", "other", "talk", "parent", "path", "block", "size", "nodes", "shape")

    def __init__(self, tag: str, parent: Node | None, names: str = "", text: str = "", other: bool = False, talk: bool = False):
        self.tag, self.text, self.other, self.talk, self.parent, self.children, self.size = tag, text, other, talk, parent, [], 0
        self.nodes = self.shape = 0
        self.label = f"{tag}.{names}" if names else tag
        self.path = digest(parent.path if parent else 0, self.label) if tag else 0
        self.block = parent.block if parent and (not tag or tag in INLINE) else self


def digest(path: int, text: str) -> int:
    return int.from_bytes(blake2b(f"{path} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def parse(page: str) -> Node:
    """The page's tree. Unclosed elements end where their parent does, or where the next element begins
    that can't be inside them; a page that breaks off inside a tag loses that tag only."""
    root = Node("html", None)
    stack, opened, at = [root], Counter(), 0

    def add_text(raw: str) -> None:
        if raw:
            if stack[-1].tag == "head" and raw.strip():
                cut(len(stack) - 1)
            stack[-1].children.append(Node("", stack[-1], text=html.unescape(raw)))

    def cut(k: int) -> None:
        opened.subtract(n.tag for n in stack[k:])
        del stack[k:]

    def close(tags: set[str], within: set[str]) -> None:
        if any(opened[t] > 0 for t in tags):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in tags:
                    return cut(k)
                if stack[k].tag in within:
                    return None
        return None

    while m := TOKEN.search(page, at):
        add_text(page[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag or tag == "html":
            continue
        if m[1]:
            close({tag}, set())
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if stack[-1].tag == "head" and tag not in EMPTY - {"br", "hr", "img", "input", "embed"}:
            cut(len(stack) - 1)
        if tag not in INLINE and tag != "br" and tag not in ENDS:
            close({"p"}, CONTAINERS)
        for ended, within in ENDS.get(tag, ()):
            close(ended, within)
        names = sorted({w for n in NAMES.findall(m[3]) for w in "".join(n).lower().split()})
        words = {n.rstrip("0123456789-_") for n in names}
        other = tag in OTHER_TAGS or bool(words & OTHER_NAMES) or not (opened["article"] or opened["main"]) and (
            tag == "header" or bool(words & HEADER_NAMES))
        node = Node(tag, stack[-1], " ".join(names), other=other and tag not in ("html", "body", "main"), talk=bool(words & COMMENT_NAMES))
        stack[-1].children.append(node)
        if tag not in EMPTY and not m[3].endswith("/"):
            stack.append(node)
            opened[tag] += 1
    add_text(page[at:])
    return root


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest number of nodes that two trees can pair with equal labels,
    parents and order kept, and these pairs. Subtrees of one shape pair all their nodes, so only the
    others are compared, between the equal children at the start and the end."""
    def level(a: Node, b: Node) -> Generator[tuple[Node, Node], tuple, tuple]:
        x, y, paired = a.children, b.children, []
        low, least = 0, min(len(x), len(y))
        while low < least and x[low].shape == y[low].shape:
            low += 1
        high = 0
        while high < least - low and x[-1 - high].shape == y[-1 - high].shape:
            high += 1
        paired += [(p.nodes, (p, q), None) for p, q in [*zip(x[:low], y), *zip(x[len(x) - high:], y[len(y) - high:], strict=True)]]
        x, y = x[low:len(x) - high], y[low:len(y) - high]
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        inner = {}
        for i, p in enumerate(x, 1):
            for j, q in enumerate(y, 1):
                most = max(best[i - 1][j], best[i][j - 1])
                if p.label == q.label:
                    inner[i, j] = (p.nodes, (p, q), None) if p.shape == q.shape else (yield p, q)
                    most = max(most, best[i - 1][j - 1] + inner[i, j][0])
                best[i][j] = most
        i, j = len(x), len(y)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                paired.append(inner[i, j])
                i, j = i - 1, j - 1
        return 1 + sum(n for n, *_ in paired), (a, b), paired

    if a.label != b.label:
        return 0, []
    for tree in (a, b):
        for node in reversed(list(walk(tree)) if not tree.nodes else []):
            node.nodes = 1 + sum(c.nodes for c in node.children)
            node.shape = hash((node.label, *(c.shape for c in node.children)))
    stack, done = [level(a, b)], None
    while stack:
        try:
            inside = stack[-1].send(done)
            stack.append(level(*inside))
            done = None
        except StopIteration as end:
            done = end.value
            stack.pop()
    pairs, todo = [], [done]
    while todo:
        _, (p, q), paired = todo.pop()
        pairs.append((p, q))
        todo += [(0, both, None) for both in zip(p.children, q.children, strict=True)] if paired is None else paired
    return done[0], pairs


def walk(root: Node) -> Iterator[Node]:
    """All nodes in the order of the page."""
    todo = [root]
    while todo:
        yield (node := todo.pop())
        todo += reversed(node.children)


def block_texts(nodes: list[Node]) -> dict[Node, str]:
    """The text of each block that has any, without that of blocks inside it; white space turned into single spaces."""
    parts = defaultdict(list)
    for node in nodes:
        if not node.tag:
            parts[node.block].append(node.text)
        elif node.block is node and node.parent:
            parts[node.parent.block].append(" ")
    made = ((block, " ".join("".join(p).split())) for block, p in parts.items())
    return {block: text for block, text in made if text}


def weigh(nodes: list[Node], template: set[Node]) -> int:
    """Sets the ``size`` of all nodes: how much text that is no template's they hold, and returns the page's.
    Links don't count, nor do readers' comments unless there is nothing else."""
    for talk in (False, True):
        skipped = set()
        for node in nodes:
            if node.parent in skipped or node.tag in LINK_TAGS or node.talk and not talk:
                skipped.add(node)
            node.size = 0 if node.tag or node in skipped or node.block in template else len(node.text.strip())
        for node in reversed(nodes[1:]):
            node.parent.size += node.size
        if nodes[0].size:
            break
    return nodes[0].size


def learn_wrapper(pages: list[str]) -> tuple[int, list[int]]:
    """The path of the element that holds most of the pages' own text (0 if there is none) and the
    template's blocks, as hashes of path and text. Needs three pages that are no copies of each other to
    find a text constant."""
    trees = [list(walk(parse(p))) for p in pages]
    found = [block_texts(t) for t in trees]
    constant = set()
    for k, blocks in enumerate(found):
        size, shared = sum(map(len, blocks.values())), []
        for j, others in enumerate(found):
            if j != k:
                same = [a for a, b in match(trees[k][0], trees[j][0])[1] if a in blocks and blocks[a] == others.get(b)]
                if sum(len(blocks[a]) for a in same) <= SAME_PAGE * size:
                    shared.append({digest(a.path, blocks[a]) for a in same})
        if len(shared) > 1:
            constant = set.intersection(*shared)
            break
    held = Counter()
    for nodes, blocks in zip(trees, found, strict=True):
        total = weigh(nodes, {b for b, text in blocks.items() if digest(b.path, text) in constant})
        held.update({n.path: 1 for n in nodes if n.tag and 2 * n.size > total})
    most = max(held.values(), default=0)
    return next((path for path in reversed(held) if held[path] == most), 0), sorted(constant)


def main_text(page: str, region: int, constant: set[int]) -> str:
    """The page's article text: white space inside it turned into one space, blocks joined by one.

    All text stays but the template's and that of parts marked as other. A mark doesn't count on an
    element around the page's article, around the host's content region or, where a page has no
    article, around most of its text.
    """
    nodes = list(walk(parse(page)))
    template = {b for b, text in block_texts(nodes).items() if digest(b.path, text) in constant} if constant else set()
    dropped = set()
    if any(n.other for n in nodes):
        total = weigh(nodes, template)
        article = max((n for n in nodes if n.tag in ("article", "main")), key=lambda n: n.size, default=None)
        holds = {n for n in nodes if n.tag and n.size and (n is article or n.path == region)}
        if not article or not article.size:
            holds |= {n for n in nodes if n.tag and 2 * n.size > total}
        for node in reversed(nodes):
            if node in holds and node.parent:
                holds.add(node.parent)
        for node in nodes:
            if node.parent in dropped or node.other and node not in holds:
                dropped.add(node)
    out, last = [], None
    for node in nodes:
        if node.tag:
            out.append(" " if node.block is node else "")
        elif node not in dropped and node.block not in template:
            out += ["" if node.block is last else " ", node.text]
            last = node.block
    return " ".join("".join(out).split())


def profile(page: str) -> tuple[int, int, list[int], list[int]]:
    """A hash of the page's text; its layout, which is the path of the container around the longest
    block; and the hashes of path and text of its longest blocks and of all."""
    blocks = block_texts(list(walk(parse(page))))
    longest = sorted(blocks, key=lambda b: -len(blocks[b]))[:LONGEST]
    at = longest[0] if longest else None
    while at and at.tag not in CONTAINERS and at.parent:
        at = at.parent
    keys = {b: digest(b.path, text) for b, text in blocks.items()}
    return digest(0, "\n".join(blocks.values())), at.path if at else 0, [keys[b] for b in longest], sorted(set(keys.values()))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` is never NULL; a NULL or empty page gives an empty one. Pages without a host share one
    wrapper. A host with too few different pages has no template texts, only a content region.

    Wrappers are learned for each layout of a host and for the host as a whole, from pages that differ
    in their longest blocks, so copies of one page don't crowd out the others. A text found constant
    counts as the template's if at least half of the different pages there have it.
    """
    scratch = Scratch(pages.sparkSession, "page-text")
    pages = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    filled = pages.where("trim(html) != ''").select("host", F.xxhash64("page_id", "html").alias("page"), "html")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [profile(page) for page in batch.column(2).to_pylist()]
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array([m[k] for m in made], t) for k, t in enumerate(kinds))],
                                  names=["host", "page", "print", "layout", "longest", "blocks"])

    profiles = filled.mapInArrow(describe, "host string, page long, print long, layout long, longest array<long>, blocks array<long>")
    different = scratch.write(profiles.groupBy("host", "print").agg(F.min(F.struct("page", "layout", "longest", "blocks")).alias("x"))
                              .select("host", "x.page", F.explode(F.array("x.layout", F.lit(0))).alias("layout"), "x.longest", "x.blocks"), "profiles")
    order = Window.partitionBy("host", "layout").orderBy("page")
    chosen = (different.select("host", "layout", "page", F.explode("longest").alias("block"))
              .groupBy("host", "layout", "block").agg(F.min("page").alias("page")).select("host", "layout", "page").distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLES))
    samples = (filled.drop("host").join(chosen, "page").groupBy("host", "layout", "place").agg(F.min("html").alias("html")))

    def learn(table: pa.Table) -> pa.Table:
        region, constant = learn_wrapper([h for _, h in sorted(zip(table["place"].to_pylist(), table["html"].to_pylist(), strict=True))])
        return pa.table({"host": table["host"][:1], "layout": table["layout"][:1], "region": pa.array([region], pa.int64()), "constant": pa.array([constant], pa.list_(pa.int64()))})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [main_text(page or "", region or 0, set(constant or ())) for page, region, constant in
                    zip(*[batch.column(k).to_pylist() for k in (2, 3, 4)], strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(made, pa.string()),
                                   pa.array([len(t) for t in made], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    learned = scratch.write(samples.groupBy("host", "layout").applyInArrow(
        learn, "host string, layout long, region long, constant array<long>"), "learned")
    held = different.select("host", "layout", F.explode("blocks").alias("block")).groupBy("host", "layout", "block").agg(F.count("*").alias("n"))
    there = different.groupBy("host", "layout").agg(F.count("*").alias("pages"))
    constant = (learned.select("host", "layout", F.explode("constant").alias("block")).join(held, ["host", "layout", "block"])
                .join(there, ["host", "layout"]).where("2 * n >= pages").groupBy("host").agg(F.collect_set("block").alias("constant")))
    wrappers = learned.where("layout = 0").select("host", "region").join(constant, "host", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "region", "constant").mapInArrow(
        read, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
