"""Main text of web pages by wrapper induction.

Pages of one host are filled-in copies of a few layouts. Every page is folded into a small
tree (like siblings become one node) and aligned by simple tree matching with the fullest
page of its host and layout. Text that stays the same at matched nodes belongs to the
template; where it varies there is content, and the container with most of it holds the
article. Menus within it are told by their links. All pages are then cut by their wrapper.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.joins import join_small
from riskstream.session import checkpoint_root

CONTAINERS = set("html body main article section div td center".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr th caption blockquote pre figure "
                          "figcaption address header details summary hr".split())
# Elements that never hold article text.
ASIDE = set("head script style noscript template nav footer aside form button select textarea iframe svg canvas "
            "object dialog".split())
# Words in a class, id or role that mark the same kinds of elements, and words that may stand
# beside them in one name: "post-comments" names comments, "has-sidebar" no sidebar.
COMMENT_NAMES = set("comment comments discussion disqus replies reply respond responses".split())
ASIDE_NAMES = COMMENT_NAMES | set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs cookie cookies footer menu modal nav navbar navigation "
    "newsletter notice popup promo related share sharing sidebar social sponsored subscribe".split())
BESIDE = set("area article articles bar block body bottom box buttons container content form global group inner item items "
             "left links list main module outer page panel post posts reader readers right section site stories text "
             "thread top user users widget wrap wrapper".split())
# Deeper nesting is read as if it ended here.
DEPTH = 60
# Stands for a node itself where its texts are counted by their digests, which are never negative.
NODE = -1
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# What an opening element closes when it is still open.
CLOSES = {"li": {"li"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}


Path = tuple[str, ...]
Block = tuple[Path, str, int]  # path of elements, text, characters in links


@lru_cache(maxsize=10_000)
def names_aside(names: str, words: frozenset[str]) -> bool:
    """Whether one of the names consists of ``words`` and words that may stand beside them."""
    for name in names.split():
        parts = {p for p in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if p}
        if parts & words and parts <= words | BESIDE:
            return True
    return False


class Page(HTMLParser):
    """The text blocks of a page in order, without those of asides.

    Asides are told by their element or name. Names alone never empty a page: where nothing
    else is left, the elements they mark are read. Inline elements don't count, so unclosed
    ones do no harm.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        # Element, its name in paths, and whether it is an aside: 1 by its name, 2 by its element.
        self.open: list[tuple[str, str, int]] = []
        self.found: tuple[list[Block], list[Block]] = ([], [])
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.feed(html)
        self.close()
        self.flush()
        self.blocks = self.found[0] or self.found[1]

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        aside = self.open[-1][2] if self.open else 0
        if text and aside < 2:
            self.found[aside].append((tuple(name for _, name, _ in self.open[:DEPTH]), text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append(" ")
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        aside = 2 if tag in ASIDE else 0
        if names and not aside and tag not in ("html", "body", "main"):
            aside = int(names_aside(names, frozenset(COMMENT_NAMES if tag == "article" else ASIDE_NAMES)))
        if tag in VOID and tag != "hr" or tag not in BLOCKS and not aside:
            return
        self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in CLOSES.get(tag, ()) or self.open[at][0] == "p":
                del self.open[at:]
                break
            if self.open[at][0] in CONTAINERS | {"table", "ul", "ol", "dl"}:
                break
        inside = [t for t, _, _ in self.open]
        if tag == "header" and "article" not in inside and "main" not in inside:
            aside = 2
        if tag != "hr":
            kind = next((v for k, v in attrs if k == "class" and v), "") if tag in CONTAINERS else ""
            # Numbers in a class tell pages apart, not layouts.
            kind = " ".join(re.sub(r"[0-9]+", "", kind).split())
            self.open.append((tag, f"{tag}.{kind}" if kind else tag, max(aside, self.open[-1][2] if self.open else 0)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.flush()
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.linked += self.in_link * len(data)


def folded(blocks: list[Block]) -> dict:
    """The page as a tree of {name: node}, like siblings merged; a node's ``own`` lists its
    blocks as (digest of place and text, characters, characters in links)."""
    root: dict = {"own": [], "in": {}}
    for path, text, linked in blocks:
        node = root
        for name in path:
            node = node["in"].setdefault(name, {"own": [], "in": {}})
        node["own"].append((digest(path, text), len(text), linked))
    return root


def digest(path: Path, text: str) -> int:
    return xxhash.xxh64_intdigest("\n".join((*path, text))) >> 1


def matched(a: dict, b: dict, path: Path = ()) -> list[tuple[Path, dict, dict]]:
    """Simple tree matching: the largest set of node pairs with equal names that keeps the
    order of siblings and the descent of nodes."""
    left, right = list(a["in"].items()), list(b["in"].items())
    best: list[list[list]] = [[[] for _ in range(len(right) + 1)] for _ in range(len(left) + 1)]
    for i, (name, x) in enumerate(left):
        for j, (other, y) in enumerate(right):
            pairs = max(best[i][j + 1], best[i + 1][j], key=len)
            if name == other:
                pairs = max(pairs, best[i][j] + matched(x, y, (*path, name)), key=len)
            best[i + 1][j + 1] = pairs
    return [(path, a, b), *best[-1][-1]]


def main_element(text: dict[Path, float]) -> Path:
    """The innermost container with most of the text, given the characters at each path. It is
    never a part of an ``article`` or ``main`` element."""
    total: defaultdict[Path, float] = defaultdict(float)
    for path, n in text.items():
        for depth in range(len(path) + 1):
            total[path[:depth]] += n
    inner = defaultdict(list)
    for path in total:
        if path and path[-1].split(".")[0] in CONTAINERS:
            inner[path[:-1]].append(path)
    root: Path = ()
    while inner[root] and not (root and root[-1].split(".")[0] in ("article", "main")):
        largest = max(inner[root], key=lambda p: total[p])
        if total[largest] <= 0.6 * total[root]:
            break
        root = largest
    return root


def own_main_element(blocks: list[Block]) -> Path:
    """The main element of a page taken alone: links don't count."""
    text: Counter = Counter()
    for path, block, linked in blocks:
        text[path] += len(block) - linked
    return main_element(text)


def induce(slots: pd.DataFrame) -> tuple[list[str], list[int], list[str]]:
    """The wrapper of a layout: the path of the element that holds the article, the digests of
    the template's text and the menus within the article's element.

    ``slots`` has a row per matched node: its path, the pages with it, their characters, those
    in links, and its constant texts as (digest, characters, share of a page). Where constant
    text makes up half of the pages, they are copies of one another and have no template.
    """
    pages = slots["pages"].max()
    copies = sum(c["share"] for own in slots["constant"] for c in own) > 0.5 * pages
    text, linked = {}, {}
    for slot, n, in_links, own in zip(slots["slot"], slots["chars"], slots["linked"], slots["constant"], strict=True):
        path = tuple(slot.split("\n")) if slot else ()
        text[path] = n - in_links - (0 if copies else sum(c["chars"] for c in own))
        linked[path] = (n, in_links)
    root = main_element(text)
    menus = []
    for path in {p[:d] for p in linked for d in range(len(root) + 1, len(p) + 1)
                 if p[:len(root)] == root and p[d - 1].startswith(("div.", "section."))}:
        below = [n for p, n in linked.items() if p[:len(path)] == path]
        if pages >= 3 and sum(i for _, i in below) >= 0.8 * sum(n for n, _ in below):
            menus.append("\n".join(path))
    return list(root), [] if copies else sorted(c["digest"] for own in slots["constant"] for c in own), sorted(menus)


def article(blocks: list[Block], root: Path = (), template: Collection[int] = (), menus: Collection[str] = ()) -> str:
    """The article's blocks, parted by empty lines. A page without the wrapper's element is
    cut at the element that holds most of its own text."""
    if not root or not any(p[:len(root)] == root for p, _, _ in blocks):
        root = own_main_element(blocks)
    constant, aside = set(template), [tuple(m.split("\n")) for m in menus]
    return "\n\n".join(t for p, t, _ in blocks if p[:len(root)] == root and not any(p[:len(m)] == m for m in aside)
                       and (not constant or digest(p, t) not in constant))


def layout_of(blocks: list[Block]) -> str:
    """Names a page's layout by the outermost elements around its main text."""
    return "\n".join(own_main_element(blocks)[:4])


def wrappers(pages: DataFrame) -> DataFrame:
    """Return (host, layout, root, template, menus) for (host, html).

    Every distinct page is aligned with the page of its host and layout that has most nodes.
    Text that stands at the same node on at least three pages, and on 60 % of those with the
    node, is constant. Counts are grouped sums over all pages, so no host is gathered.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [Page(h).blocks for h in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "layout": [layout_of(b) for b in blocks],
                                "nodes": [len({p for p, _, _ in b}) for b in blocks],
                                "tree": [json.dumps(folded(b)) for b in blocks]})

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, layout, tree, model in zip(*(batch[c] for c in ("host", "layout", "tree", "model")), strict=True):
                pairs = matched(json.loads(tree), json.loads(model))
                size = max(1, sum(n for _, node, _ in pairs for _, n, _ in node["own"]))
                for path, node, _ in pairs:
                    place = (host, layout, "\n".join(path))
                    rows.append((*place, NODE, sum(n for _, n, _ in node["own"]), sum(i for *_, i in node["own"]), 0.0))
                    texts = {d: (n, i) for d, n, i in node["own"]}
                    rows += [(*place, d, n, i, n / size) for d, (n, i) in texts.items()]
            yield pd.DataFrame(rows, columns=["host", "layout", "slot", "digest", "chars", "linked", "share"])

    keys = ["host", "layout"]
    trees = pages.where("html is not null").select("host", "html").mapInPandas(
        fold, "host string, layout string, nodes long, tree string").distinct().checkpoint()
    models = trees.groupBy(*keys).agg(F.max_by("tree", F.struct("nodes", F.xxhash64("tree"))).alias("model")).checkpoint()
    counted = (join_small(trees, models, keys).select(*keys, "tree", "model")
               .mapInPandas(align, "host string, layout string, slot string, digest long, chars long, linked long, share double")
               .groupBy(*keys, "slot", "digest").agg(F.count(F.lit(1)).alias("pages"), *[
                   F.sum(c).alias(c) for c in ("chars", "linked", "share")])
               .where((F.col("digest") == NODE) | (F.col("pages") >= 3)).checkpoint())
    slots = counted.where(F.col("digest") == NODE).drop("digest", "share")
    constant = (counted.where(F.col("digest") != NODE).join(slots.select(*keys, "slot", F.col("pages").alias("of")), [*keys, "slot"])
                .where("pages >= 0.6 * of").groupBy(*keys, "slot")
                .agg(F.collect_list(F.struct("digest", (F.col("chars") - F.col("linked")).alias("chars"), "share"))
                     .alias("constant")))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        root, template, menus = induce(rows)
        return pd.DataFrame({"host": [rows["host"].iat[0]], "layout": [rows["layout"].iat[0]], "root": [root],
                             "template": [template], "menus": [menus]})

    none = F.array().cast("array<struct<digest:long,chars:long,share:double>>")
    return (slots.join(constant, [*keys, "slot"], "left").withColumn("constant", F.coalesce("constant", none))
            .groupBy(*keys).applyInPandas(learn, "host string, layout string, root array<string>, template array<long>, "
                                                 "menus array<string>"))


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html", to: str = "article") -> DataFrame:
    """``pages`` with the article in the column ``to``, which replaces one of that name. Null,
    empty and text-free pages give an empty string; pages without a host are treated as one
    host. All rows and other columns are kept."""
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit(""))
    learned = wrappers(pages.select(host.alias("host"), F.col(html).alias("html"))).select(
        F.col("host").alias("_host"), F.col("layout").alias("_layout"),
        F.struct("root", "template", "menus").alias("_wrapper")).checkpoint()

    @F.pandas_udf("layout string, blocks string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in batches:
            found = [Page(h or "").blocks for h in htmls]
            yield pd.DataFrame({"layout": [layout_of(b) for b in found], "blocks": [json.dumps(b) for b in found]})

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.Series]:
        for pages, wrapper in batches:
            yield pd.Series([article([(tuple(p), t, n) for p, t, n in json.loads(page)], tuple(root if root is not None else ()),
                                     template if template is not None else (), menus if menus is not None else ())
                             for page, root, template, menus in zip(pages, *(wrapper[c] for c in wrapper), strict=True)],
                            index=pages.index, dtype=object)

    parsed = pages.withColumn("_host", host).withColumn("_page", read(F.col(html))).withColumn("_layout", F.col("_page.layout"))
    joined = join_small(parsed, learned, ["_host", "_layout"])
    return joined.withColumn("_article", cut(F.col("_page.blocks"), F.col("_wrapper"))).select(
        *[F.col(f"`{c}`") for c in pages.columns if c.lower() != to.lower()], F.col("_article").alias(to))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_articles(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
