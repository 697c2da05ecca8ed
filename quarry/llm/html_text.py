"""Main text of web pages by wrapper induction.

Pages of one host share a layout. An element is known by its tag and by those of its class and
id names that most pages of the host have, so names made for one page don't matter. The element
trees are aligned by simple tree matching into one tree per host, which records how many pages
have each node and whether its text ever changes. From it follow the region that holds the
article and the nodes that repeat word for word on most pages; a page's text is what its region
holds besides those.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.url_rules import url_host
from quarry.operators.lineage import saved
from quarry.session import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var".split()
)
# Elements that hold no readable text of the article; the first may stand inside a line.
SILENT_INLINE = set("script style template noscript svg math canvas button select textarea iframe object audio video map".split())
SILENT = SILENT_INLINE | {"head", "title", "form", "option", "dialog"}
INLINE |= SILENT_INLINE
# What may stand in a head; anything else begins the body.
HEAD_TAGS = set("base basefont bgsound link meta noframes noscript script style template title".split())
FURNITURE_TAGS = {"nav", "aside", "footer", "menu"}
FURNITURE_ROLES = set("navigation banner contentinfo complementary search dialog alert form".split())
# Names in class or id made of these words mark menus, notices, adverts, sidebars and comments.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in such a name; any other word, as in "share-prices", gives it another meaning.
LAYOUT_WORDS = set(
    "area article articles bar block bottom box column container content entry form global group header inner item items left "
    "link links list main outer page post posts primary right secondary section site top wrap wrapper".split()
)
ARTICLE_TAGS = {"article", "main"}
# Elements of running text; the article's region never shrinks to one of these.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tbody thead tr td th figure figcaption address".split())
CLOSES_P = TEXT_TAGS - {"li", "dt", "dd", "tbody", "thead", "tr", "td", "th"} | {"div", "section", "hr", "header"} | ARTICLE_TAGS | FURNITURE_TAGS | {"form"}
# An open element of the key's kind ends where one of the set begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# An id on one of these is a place to link to and says nothing of its role.
ANCHORS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
DOMINANT = 0.9
CHANGES = -1


def _marks_furniture(name: str) -> bool:
    words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
    return not FURNITURE_WORDS.isdisjoint(words) and words <= FURNITURE_WORDS | LAYOUT_WORDS


class _Blocks(HTMLParser):
    """Collects text blocks as ``(path, furniture, text)``; a block ends where a block element begins or ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool, int]] = []  # tag, key, furniture, silent, blocks before it
        self.blocks: list[tuple[str, bool, str]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            keys = [key for tag, key, *_ in self.open if tag not in INLINE]
            self.blocks.append(("/".join(keys), any(o[2] for o in self.open), text))
        self.text.clear()

    def close_to(self, index: int) -> None:
        self.flush()
        del self.open[index:]

    def end_head(self) -> None:
        """Closes a head whose end tag is left out."""
        while self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in VOID:
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            ends = {"p"} if tag in CLOSES_P else set()
            ends |= {k for k, v in SIBLINGS.items() if tag in v}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self.close_to(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        marks = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        classes, ids = marks.get("class", "").split(), [] if tag in ANCHORS else marks.get("id", "").split()
        named = any(map(_marks_furniture, classes + ids))
        marked = named or marks.get("role") in FURNITURE_ROLES or "hidden" in marks
        if tag in ("html", "body"):
            furniture = False
        elif tag in ARTICLE_TAGS:
            # An article within the text of another is a reader's comment or a teaser.
            inner = tag == "article" and any(o[0] == tag and o[4] < len(self.blocks) for o in self.open)
            furniture = inner or not {"comment", "comments"}.isdisjoint(re.findall("[a-z]+", " ".join(classes + ids).lower()))
        elif tag == "header":
            furniture = marked or not any(o[0] in ARTICLE_TAGS for o in self.open)
        else:
            furniture = marked or tag in FURNITURE_TAGS
        names = sorted({re.sub("[./]", "_", n) for n in [*classes, *("#" + i for i in ids)]})
        self.open.append((tag, ".".join([tag, *names]), furniture, tag in SILENT, len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in SILENT_INLINE:
                    del self.open[i:]
                elif tag in INLINE:
                    del self.open[i]
                else:
                    self.close_to(i)
                return
            if tag in INLINE - SILENT_INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not any(o[3] for o in self.open):
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """Text blocks of a page in order, white space collapsed and references decoded."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def path_names(paths: list[str]) -> list[str]:
    """The class and id names in ``paths``, each once."""
    return sorted({name for path in set(paths) for key in path.split("/") for name in key.split(".")[1:]})


def shared_path(path: str, common: set[str]) -> str:
    """``path`` with only the ``common`` names."""
    keys = (key.split(".") for key in path.split("/"))
    return "/".join(".".join([tag, *(n for n in names if n in common)]) for tag, *names in keys)


# A template node is a list: key, share of its pages' text summed over them, pages that hold it, digest of all text in it
# or CHANGES, children, digest of the text outside its children or CHANGES.
WHOLE = 1_000_000_000  # the share of a page's root


def page_tree(blocks: list[tuple[str, str]]) -> list:
    """The tree of ``(path, text)`` blocks; siblings with equal keys are one node."""
    root = ["", 0, 1, 0, [], 0]
    total = max(sum(len(text) for _, text in blocks), 1)
    for path, text in blocks:
        data = text.encode("utf-8", "surrogatepass") + b"\n"
        node = root
        for depth, key in enumerate(["", *path.split("/")] if path else [""]):
            if depth:
                child = next((c for c in node[4] if c[0] == key), None)
                if child is None:
                    child = [key, 0, 1, 0, [], 0]
                    node[4].append(child)
                node = child
            node[1] += len(text) * WHOLE // total
            node[3] = zlib.crc32(data, node[3])
        node[5] = zlib.crc32(data, node[5])
    return root


def _align(a: list, b: list) -> tuple[int, list[tuple[int | None, int | None]]]:
    """Simple tree matching of two nodes with equal keys.

    Returns the number of matched nodes and the order-preserving pairing of their children.
    """
    left, right = a[4], b[4]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    gain = {}
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            gain[i, j] = _align(x, y)[0] if x[0] == y[0] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i, j])
    pairs, i, j = [], len(left), len(right)
    while i or j:
        if i and j and gain[i - 1, j - 1] and best[i][j] == best[i - 1][j - 1] + gain[i - 1, j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((i, None))
        else:
            j -= 1
            pairs.append((None, j))
    return 1 + best[-1][-1], pairs[::-1]


def merge_trees(a: list, b: list) -> list:
    """One tree of both: matched nodes add up, and so do siblings that only stand in another order."""
    children: dict[str, list] = {}
    for i, j in _align(a, b)[1]:
        for child in ([] if i is None else [a[4][i]]) + ([] if j is None else [b[4][j]]):
            key = child[0]
            children[key] = merge_trees(children[key], child) if key in children else child
    whole, own = (a[k] if a[k] == b[k] else CHANGES for k in (3, 5))
    return [a[0], a[1] + b[1], a[2] + b[2], whole, [*children.values()], own]


def _repeats(node: list, pages: int, digest: int = 3) -> bool:
    """Whether the node reads the same wherever it occurs, on two pages at least and on most of ``pages``."""
    return node[digest] != CHANGES and node[2] >= 2 and 2 * node[2] > pages


def _article(tree: list) -> list[str] | None:
    """The path of the first ``article`` or ``main`` on the way down the elements with nine tenths of the text."""
    path, node = [], tree
    while node[4]:
        named = [c for c in node[4] if c[0].split(".")[0] in ARTICLE_TAGS]
        largest = max(named or node[4], key=lambda c: (c[1], c[0]))
        path.append(largest[0])
        if named:
            return path
        if largest[0].split(".")[0] in TEXT_TAGS or largest[1] < DOMINANT * node[1]:
            break
        node = largest
    return None


def _varying(tree: list) -> list[str]:
    """The path of the smallest element that holds all text but what repeats on most pages."""
    path, node = [], tree
    while not node[5] or _repeats(node, tree[2], 5):
        varying = [c for c in node[4] if not _repeats(c, tree[2])]
        if len(varying) != 1 or varying[0][0].split(".")[0] in TEXT_TAGS:
            break
        node = varying[0]
        path.append(node[0])
    return path


def wrapper(tree: list) -> tuple[str, list[str]]:
    """The path of the article's region and the paths of template nodes inside it.

    The region is the first ``article`` or ``main``, or else the smallest element that holds all
    text that varies. Within it, a part that reads the same on most pages is template, except
    for plain paragraphs and headings. The pages of ``tree`` all differ.
    """
    path, node = _article(tree) or _varying(tree), tree
    for key in path:
        node = next(c for c in node[4] if c[0] == key)
    fixed = []

    def visit(node: list, path: list[str]) -> None:
        for child in node[4]:
            at = [*path, child[0]]
            if child[0] not in TEXT_TAGS and _repeats(child, tree[2]):
                fixed.append("/".join(at))
            else:
                visit(child, at)

    visit(node, path)
    return "/".join(path), fixed


def _host_trees(blocks: DataFrame) -> DataFrame:
    """``host, tree``: trees of a host's pages, merged in each partition, then in two steps.

    Pages with the same text outside furniture count once, so that copies of a page prove nothing.
    """

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = []
            for found, names in zip(batch.column("blocks"), batch.column("common")):
                common = set(names.as_py() or ())
                page = [(shared_path(b["path"], common), b["text"]) for b in found.as_py() if not b["furniture"]]
                trees.append(json.dumps(page_tree(page)) if page else None)
            yield pa.record_batch([batch.column("host"), pa.array(trees, pa.string())], ["host", "tree"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, list] = {}
        for batch in batches:
            for host, text in zip(batch.column("host").to_pylist(), batch.column("tree")):
                tree = json.loads(text.as_py())
                trees[host] = merge_trees(trees[host], tree) if host in trees else tree
        yield pa.record_batch([pa.array(trees, pa.string()), pa.array(map(json.dumps, trees.values()), pa.string())], ["host", "tree"])

    def combine(table: pa.Table) -> pa.Table:
        merged = None
        for text in table.column("tree"):
            tree = json.loads(text.as_py())
            merged = tree if merged is None else merge_trees(merged, tree)
        return pa.table({"host": table.column("host")[:1], "tree": [json.dumps(merged)]})

    single = blocks.select("host", "blocks", "common").mapInArrow(grow, "host string, tree string").dropna(subset=["tree"]).distinct()
    part = single.mapInArrow(gather, "host string, tree string")
    salted = part.withColumn("salt", F.spark_partition_id() % 64)
    return salted.groupBy("host", "salt").applyInArrow(combine, "host string, tree string").groupBy("host").applyInArrow(
        combine, "host string, tree string"
    )


def _common_names(parsed: DataFrame) -> DataFrame:
    """``host, common``: the class and id names on more than half of a host's pages that have text.

    There are at most twice as many as on an average page, however many pages the host has.
    """
    uses = parsed.filter(F.size("blocks") > 0).select("host", F.explode(F.concat(F.array(F.lit("")), "names")).alias("name"))
    counts = uses.groupBy("host", "name").agg(F.count(F.lit(1)).alias("n"))
    pages = counts.filter("name = ''").select("host", F.col("n").alias("pages"))
    return counts.join(pages, "host").filter("2 * n > pages").groupBy("host").agg(F.collect_list("name").alias("common"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row: the article's blocks in page order, one per line.

    Null, empty and unreadable pages have an empty text. Pages without a host form a group of
    their own, and a host with a single page is its own pattern. Repeated rows each give their text.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")
    )
    block = pa.struct([("path", pa.string()), ("furniture", pa.bool_()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [page_blocks(h.as_py()) for h in part.column("html")]
                names = pa.array([path_names([b[0] for b in blocks if not b[1]]) for blocks in found], pa.list_(pa.string()))
                blocks = pa.array([[dict(zip(("path", "furniture", "text"), b)) for b in blocks] for blocks in found], pa.list_(block))
                columns = [part.column(c) for c in ("page_id", "url", "host")]
                yield pa.record_batch([*columns, names, blocks], ["page_id", "url", "host", "names", "blocks"])

    kind = rows.schema["page_id"].dataType.simpleString()
    fields = "names array<string>, blocks array<struct<path: string, furniture: boolean, text: string>>"
    parsed = saved(rows.mapInArrow(parse, f"page_id {kind}, url string, host string, {fields}"), "page-blocks")
    common = saved(_common_names(parsed), "page-names")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [wrapper(json.loads(t.as_py())) for t in batch.column("tree")]
            region, fixed = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(pa.string()))
            yield pa.record_batch([batch.column("host"), region, fixed], ["host", "region", "fixed"])

    trees = _host_trees(parsed.join(common, "host", "left"))
    learned = trees.mapInArrow(learn, "host string, region string, fixed array<string>")
    wrappers = saved(learned.join(common, "host", "left"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("blocks", "common", "region", "fixed")]
            texts = [article_text(*(value.as_py() for value in row)) for row in zip(*columns)]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return parsed.drop("names").join(wrappers, "host", "left").mapInArrow(extract, f"page_id {kind}, url string, text string")


def article_text(blocks: list[dict], common: list[str] | None, region: str | None, fixed: list[str] | None) -> str:
    """The text of a page's ``blocks`` in the host's ``region``, without furniture and ``fixed`` parts.

    A page without its host's region keeps all that is not furniture or template.
    """
    names = set(common or ())

    def under(path: str, top: str) -> bool:
        return not top or f"{path}/".startswith(f"{top}/")

    content = [(shared_path(b["path"], names), b["text"]) for b in blocks if not b["furniture"]]
    content = [(path, text) for path, text in content if not any(under(path, f) for f in fixed or ())]
    return "\n".join(text for _, text in [c for c in content if under(c[0], region or "")] or content)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
