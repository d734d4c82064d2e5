"""Main text of web pages by comparing pages of the same host.

Pages of a host come from few templates.  The element trees of neighbouring
pages of a host are aligned by simple tree matching, and the comparisons of all
its pages are added up; what stays the same on page after page belongs to the
template, what varies is content.  As a further check, elements that say what
they are (menus, footers, adverts, forms, comments) are left out by their tag,
role or class, and so is what stands outside the article of a page that has one.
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

from renta.llm.host_reputation import url_host
from renta.operators.joins import lookup

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var".split())
#: Elements that end when another of the same kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())
FURNITURE = frozenset("head nav footer aside form button select dialog menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
FURNITURE_NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay|nav\w*|menu|breadcrumbs?|"
    r"sidebar|footer|header|masthead|comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"signup|login|pagination|pager|toolbar|widget)")
FURNITURE_WORDS = re.compile(rf"(?:^|[\s_-]){FURNITURE_NAMES}(?:$|[\s_-])", re.I)
#: In an article only whole class names count: "related" is furniture there, "related-work" a section.
WHOLE_FURNITURE_WORDS = re.compile(rf"(?:^|\s){FURNITURE_NAMES}(?:$|\s)", re.I)
#: Hosts whose templates, some hundred bytes each, are sent to all executors at once.
BROADCAST_HOSTS = 100_000


class Node:
    """A block element: its children, its own text blocks, and whether it is furniture or lies in an article."""

    __slots__ = ("tag", "name", "path", "children", "words", "out", "article")

    def __init__(self, tag: str, name: str, above: Node | None, out: bool, article: bool):
        self.tag, self.name, self.out, self.article = tag, name, out, article
        self.path = xxhash.xxh3_64_hexdigest(f"{above.path}/{name}") if above else name  # of one size at any depth
        self.children: list[Node] = []
        self.words: list[str] = []


def _furniture(tag: str, attributes: str, article: bool) -> tuple[str, bool]:
    """The element's name with its class, and whether it is furniture."""
    name, out = tag, tag in FURNITURE or tag == "header" and not article
    words = WHOLE_FURNITURE_WORDS if article else FURNITURE_WORDS
    for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        key = key.lower()
        if key == "class":
            name = f"{tag}.{value}"
        out = out or key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value.lower() in FURNITURE_ROLES
        out = out or key in ("class", "id") and tag not in ("html", "body", "article", "main") and bool(words.search(value))
    return name, out


def read_page(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page and its text blocks in order, each with the element it stands in."""
    root = Node("", "", None, False, False)
    blocks: list[tuple[Node, str]] = []
    stack: list[tuple[str, Node, bool]] = [("", root, False)]  # open tags, with the block they stand in and whether they are left out
    waiting: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(waiting)).split())
        waiting.clear()
        if text:
            node = stack[-1][1]
            blocks.append((node, text))
            node.words.append(text)

    def add(text: str) -> None:
        if text and not stack[-1][2]:
            waiting.append(text)

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        closing, tag, attributes = token[2], token[3], token[4]
        if not tag:
            continue
        tag = tag.lower()
        if tag in VOID:
            if tag == "hr":
                close_block()
            elif tag == "br":
                add(" ")
            continue
        if tag not in INLINE:
            close_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    if tag in INLINE and any(open_tag not in INLINE for open_tag, _, _ in stack[depth + 1 :]):
                        break
                    del stack[depth:]
                    break
            continue
        if tag not in INLINE:  # a block ends an open paragraph, and a list item the one before
            ends = SIBLINGS.get(tag, set()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ends:
                    del stack[depth:]
                    break
                if stack[depth][0] in LISTS or stack[depth][0] not in INLINE and tag not in SIBLINGS:
                    break
        above, out = stack[-1][1], stack[-1][2]
        article = above.article or tag in ("article", "main")
        name, furniture = _furniture(tag, attributes, above.article)
        if tag in INLINE:
            stack.append((tag, above, out or furniture))
        else:
            node = Node(tag, name, above, out or furniture, article)
            above.children.append(node)
            stack.append((tag, node, out or furniture))
    add(page[at:])
    close_block()
    return root, blocks


def _folded(children: list[Node]) -> list[list[Node]]:
    """Runs of childless siblings of one kind, such as paragraphs, count as one."""
    runs: list[list[Node]] = []
    for child in children:
        if runs and not child.children and runs[-1][-1].name == child.name and not runs[-1][-1].children:
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs


def match_trees(a: list[Node], b: list[Node], depth: int = 0) -> tuple[int, list[tuple[list[Node], list[Node]]]]:
    """Simple tree matching: the most pairs of equally named elements in order, and those of them that hold text."""
    if a[0].name != b[0].name:
        return 0, []
    pairs = [(a, b)] if any(n.words for n in a) else []
    if depth > 100:  # deeper elements only take no part in finding the template
        return 1, pairs
    left, right = _folded([c for n in a for c in n.children]), _folded([c for n in b for c in n.children])
    best: list[tuple[int, tuple]] = [(0, ())] * (len(right) + 1)
    for x in left:
        row = [(0, ())]
        for j, y in enumerate(right):
            choice = max(best[j + 1], row[j], key=lambda c: c[0])
            if x[0].name == y[0].name:
                size, found = match_trees(x, y, depth + 1)
                if best[j][0] + size > choice[0]:
                    choice = best[j][0] + size, (best[j][1], found)
            row.append(choice)
        best = row
    size, chain = best[-1]
    while chain:
        chain, found = chain
        pairs = pairs + found
    return 1 + size, pairs


def _key(path: str, text: str = "") -> int:
    """Names a path, or one text at a path, in a template."""
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") >> 1


def compare_pages(a: Node, b: Node, evidence: Counter) -> None:
    """Count, as (path, part, what), the paths seen on both pages, those with the same text, and the single texts on both."""
    same: dict[str, bool] = {}
    shared: set[tuple[str, str]] = set()
    for left, right in match_trees([a], [b])[1]:
        path, one, two = left[0].path, [w for n in left for w in n.words], [w for n in right for w in n.words]
        same[path] = same.get(path, True) and one == two
        shared.update((path, text) for text in set(one).intersection(two))
    if all(same.values()):  # copies of one page show nothing
        return
    for path, equal in same.items():
        key = _key(path)
        evidence[key, key, "seen"] += 1
        evidence[key, key, "same"] += equal
    for path, text in shared:
        evidence[_key(path), _key(path, text), "same"] += 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evidence from neighbouring pages of each host."""
    host, before, evidence = None, None, Counter()

    def made() -> pa.RecordBatch:
        keys = list(evidence)
        return pa.record_batch({
            "host": pa.array([host] * len(keys), pa.string()), "path": pa.array([k[0] for k in keys], pa.int64()),
            "part": pa.array([k[1] for k in keys], pa.int64()),
            "seen": pa.array([evidence[k] * (k[2] == "seen") for k in keys], pa.int64()),
            "same": pa.array([evidence[k] * (k[2] == "same") for k in keys], pa.int64())})

    for batch in batches:
        for name, page in zip(batch.column("host"), batch.column("html")):
            name = name.as_py()
            if name != host or len(evidence) > 100_000:
                if evidence:
                    yield made()
                    evidence.clear()
                before = before if name == host else None
                host = name
            tree, _ = read_page(page.as_py())
            if before:
                compare_pages(before, tree, evidence)
            before = tree
    if evidence:
        yield made()


def host_templates(pages: DataFrame, least: int = 3, share: float = 0.8) -> DataFrame:
    """``host`` and its ``template``: the paths, and single texts at a path, that stay the same.

    ``pages`` has host and html.  A path or text belongs to the template if it
    is the same in most of at least ``least`` comparisons that saw its path.
    Pages are sorted by host and a hash, so that a large host spreads over many tasks.
    """
    order = ("host", F.xxhash64("html"))
    compared = pages.where("html != ''").select("host", "html").repartitionByRange(*order).sortWithinPartitions(*order)
    evidence = compared.mapInArrow(_compare, "host string, path long, part long, seen long, same long").groupBy("host", "path", "part").agg(
        F.sum("seen").alias("seen"), F.sum("same").alias("same")).where(F.greatest("seen", "same") >= least).checkpoint()
    paths = evidence.where("path = part").select("host", "path", F.col("seen").alias("times"))
    constant = lookup(evidence, paths, ["host", "path"], "inner").where((F.col("times") >= least) & (F.col("same") >= share * F.col("times")))
    return constant.groupBy("host").agg(F.collect_list("part").alias("template"))


def extract_text(page: str, template: set[int]) -> str:
    """Main text of a page: the blocks outside the template, joined by an empty line."""
    _, blocks = read_page(page)
    article = any(node.article for node, _ in blocks)
    return "\n\n".join(text for node, text in blocks if (node.article or not article) and not (
        template and (_key(node.path) in template or _key(node.path, text) in template)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract_text(page.as_py() or "", set(template.as_py() or ())) for page, template in zip(batch.column("html"), batch.column("template"))]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    Null and empty pages have an empty text; pages without a host are compared
    with each other.  Repeated rows are kept.  Other columns are ignored.
    """
    placed = pages.select(url_host(F.col("url")).alias("host"), F.col("page_id").cast("long").alias("page_id"), "url", "html")
    known = lookup(placed, host_templates(placed).checkpoint(), ["host"], max_broadcast_rows=BROADCAST_HOSTS)
    return known.select("page_id", "url", "html", "template").mapInArrow(_extract, "page_id long, url string, text string")
