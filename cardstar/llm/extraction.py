"""Main text of web pages by wrapper induction.

The DOM tree of every page is aligned with that of one page of its host by
simple tree matching.  Nodes whose text stays the same belong to the template;
where it varies, there is a content slot.  The element that holds the varying
text is the host's wrapper, and the main text is what it holds on each page,
without the parts that are menus, adverts, forms or comments by their markup.

Trees are reduced to labels, text hashes and lengths before pages of a host
meet, and only sums for each element leave a task, so a host of any size works.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.llm.url_rules import host_and_path
from cardstar.session import reliable_checkpoint, scratch_tables

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>|<[!?][^>]*>|[^<]+|<""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("html body main article section div table tbody tr td center".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
RAW = set("script style noscript template iframe textarea title svg".split())
ALWAYS_READ = set("html body main article".split())
SKIPPED = RAW | set("head nav footer aside form button select dialog menu".split())
NOISE = set(
    "ad ads advert adverts advertisement banner promo promotion sponsor sponsored sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer cookie cookies consent notice newsletter subscribe comment comments disqus replies share sharing social related popup modal search".split()
)
CLOSED_BY = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
DEEPEST = 200


def _is_noise(name: str) -> bool:
    """Whether a whole class name says so: cookie-banner and ad-2 do, no-sidebar and has-comments do not."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    return bool(words) and all(w in NOISE for w in words)


class Node:
    """An element: its tag, a label with its first class, and its texts and elements in order."""

    __slots__ = ("items", "label", "skipped", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        names = [n.strip("\"'") for n in NAMES.findall(attributes)] if attributes else []
        words = [w for n in names for w in re.split(r"[^a-z]+", n.lower()) if w]
        self.tag, self.items = tag, []
        self.label = f"{tag}.{words[0]}" if words else tag
        self.skipped = tag in SKIPPED or tag not in ALWAYS_READ and any(_is_noise(n) for value in names for n in value.lower().split())


def parse(page: str) -> Node:
    """Tree of a page; elements that are not closed end with their parent."""
    root = Node("")
    stack, at = [root], 0
    while at < len(page):
        m = TOKEN.match(page, at)
        at, tag = m.end(), m[2]
        if tag is None:
            if not m[0].startswith(("<!", "<?")):
                stack[-1].items.append(m[0])
            continue
        tag = tag.lower()
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        closed = CLOSED_BY.get(tag, "" if tag in INLINE or tag in VOID else "p").split()
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closed:
                del stack[depth:]
                break
            if stack[depth].tag in CONTAINERS or stack[depth].tag in ("ul", "ol"):
                break
        if len(stack) == DEEPEST and tag not in VOID and tag not in RAW:
            stack[-1].items.append(" ")  # its text goes to the parent
            continue
        node = Node(tag, m[3])
        stack[-1].items.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag not in VOID and not m[3].endswith("/") and len(stack) < DEEPEST:
            stack.append(node)
    return root


def skeleton(node: Node) -> list:
    """[label, hash of own text, its length, elements] without skipped parts; equal neighbours without elements are one."""
    text, below = [], []
    for item in node.items:
        if isinstance(item, str):
            text.append(item)
        elif not item.skipped:
            if item.tag in CONTAINERS:
                below.append(skeleton(item))
            else:
                part = skeleton(item)
                part = [item.tag, *_own(part), []]
                if below and below[-1][0] == part[0]:
                    below[-1] = [part[0], zlib.crc32(f"{below[-1][1]},{part[1]}".encode()), below[-1][2] + part[2], []]
                else:
                    below.append(part)
    joined = " ".join("".join(text).split())
    return [node.label, zlib.crc32(joined.encode("utf-8", "surrogatepass")), len(joined), below]


def _own(part: list) -> tuple[int, int]:
    """Hash and length of all text in a part."""
    mixed, size = part[1], part[2]
    for child in part[3]:
        value, length = _own(child)
        mixed, size = zlib.crc32(f"{mixed},{value}".encode()), size + length
    return mixed, size


def matched(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: the most nodes that two trees share in order, and the pairs of children to go on with."""
    if a[0] != b[0]:
        return 0, []
    rows = [[0] * (len(b[3]) + 1) for _ in range(len(a[3]) + 1)]
    gain = [[matched(x, y)[0] for y in b[3]] for x in a[3]]
    for i in range(len(a[3])):
        for j in range(len(b[3])):
            rows[i + 1][j + 1] = max(rows[i][j + 1], rows[i + 1][j], rows[i][j] + gain[i][j])
    pairs, i, j = [], len(a[3]), len(b[3])
    while i and j:
        if rows[i][j] == rows[i - 1][j]:
            i -= 1
        elif rows[i][j] == rows[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((a[3][i], b[3][j]))
    return rows[-1][-1] + 1, pairs


def varying(page: list, other: list | None, path: str, sums: Counter) -> int:
    """Add to ``sums`` how many characters each container of ``page`` holds that ``other`` has not in the same place."""
    pairs = matched(page, other)[1] if other else []
    beside = {id(x): y for x, y in pairs}
    total = 0 if other and page[1] == other[1] else page[2]
    for child in page[3]:
        below = f"{path}/{child[0]}" if child[0].split(".")[0] in CONTAINERS else path
        total += varying(child, beside.get(id(child)), below, sums if below != path else Counter())
    sums[path] += total
    return total


def main_text(page: str | None, wrapper: str | None) -> str:
    """Text of all elements at ``wrapper`` in page order, else of the page's article, main part or body."""
    root = parse(page or "")
    found = _at(root, wrapper.split("/")[1:]) if wrapper else []
    for tag in ("article", "main"):
        found = found or _all(root, tag)
    out: list[str] = []
    for node in found or [root]:
        _collect(node, out)
        out.append(" ")
    return " ".join("".join(out).split())


def _at(node: Node, path: list[str]) -> list[Node]:
    """All elements at a path of labels; a text may be split over several with the same labels."""
    found = [node]
    for label in path:
        found = [x for n in found for x in n.items if isinstance(x, Node) and x.label == label and not x.skipped]
    return found


def _all(node: Node, tag: str) -> list[Node]:
    if node.tag == tag:
        return [node]
    return [y for x in node.items if isinstance(x, Node) and not x.skipped for y in _all(x, tag)]


def _collect(node: Node, out: list[str]) -> None:
    for item in node.items:
        if isinstance(item, str):
            out.append(entities.unescape(item) if "&" in item else item)
        elif item.tag in INLINE and not item.skipped:
            _collect(item, out)
        else:
            out.append(" ")
            if not item.skipped:
                _collect(item, out)
                out.append(" ")


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): the path of the element that holds each host's varying text.

    All pages count.  If nothing varies (a single page, or copies of one), all
    text does.  The deepest element with nearly all of it is found first; those
    around it follow while what they add, such as a title, varies as much as a
    text does.  An article or main element on the path is taken whole.
    """

    def reduce_(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["tree"] = [json.dumps(skeleton(parse(p)), separators=(",", ":")) for p in batch.pop("html")]
            yield batch

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new, all_ = {}, {}
            for host, tree, other in zip(batch["host"], batch["tree"], batch["other"]):
                tree = json.loads(tree)
                varying(tree, json.loads(other), "", new.setdefault(host, Counter()))
                varying(tree, None, "", all_.setdefault(host, Counter()))
            rows = [(h, p, new[h][p], n) for h, sums in all_.items() for p, n in sums.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "varying", "chars"])

    with scratch_tables(pages.sparkSession) as keep:
        texts = pages.where("html is not null").select("page_id", host_and_path("url")[0].alias("host"), "html")
        trees = keep(texts.mapInPandas(reduce_, "page_id long, host string, tree string"))
        chosen = keep(trees.groupBy("host").agg(F.min_by("tree", F.struct("page_id", "tree")).alias("other")))
        sums = trees.join(chosen, "host").select("host", "tree", "other").mapInPandas(compare, "host string, path string, varying long, chars long")
        sums = keep(sums.groupBy("host", "path").agg(F.sum("varying").alias("varying"), F.sum("chars").alias("chars")))
        whole = sums.where("path = ''").select("host", F.col("varying").alias("all_varying"), F.col("chars").alias("all_chars"))
        share = F.expr("if(all_varying > 0, varying / all_varying, chars / nullif(all_chars, 0))")
        holding = sums.join(whole, "host").where(share >= 0.9)
        deepest = F.row_number().over(Window.partitionBy("host").orderBy(F.size(F.split("path", "/")).desc(), share.desc(), "path"))
        whole_part = F.regexp_extract("path", r"^.*?/(?:article|main)(?:\.[^/]*)?(?=/|$)", 0)
        core = keep(holding.withColumn("place", deepest).where("place = 1").select("host", "path", "varying", "chars"))
        inner = core.select("host", F.col("path").alias("core"), F.col("varying").alias("v"), F.col("chars").alias("c"))
        around = sums.join(inner, "host").where("path = core OR (startswith(core, concat(path, '/')) AND varying > v AND (varying - v) * c >= 0.5 * v * (chars - c))")
        best = around.groupBy("host").agg(F.min_by("path", F.length("path")).alias("path"))
        return reliable_checkpoint(best.select("host", F.when(whole_part != "", whole_part).otherwise(F.col("path")).alias("wrapper")))


def extract_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``: the main text, empty if there is none.

    Character references are decoded, white space inside a block is one blank,
    and blocks are joined by one.  Null and empty pages give an empty text;
    repeated rows repeat their result.  Elements nested over 200 deep are read as part of their parent.
    """

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, wrappers in batches:
            yield pd.Series([main_text(h, w) for h, w in zip(htmls, wrappers)], dtype=object)

    hosted = pages.select("page_id", "url", "html", host_and_path("url")[0].alias("host"))
    return hosted.join(host_wrappers(pages), "host", "left").select("page_id", "url", text_of("html", "wrapper").alias("text"))
