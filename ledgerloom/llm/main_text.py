"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node that belongs to the main text or not. What a
node looks like (tag, class words, links, length) speaks for or against it, and
parent and child tend to agree. Sum-product messages, first from the leaves up
and then from the root down, give each node's exact marginal probability. The
weights are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.labelled_pages import PAGES
from ledgerloom.llm.tables import table, without
from ledgerloom.session import ship_package

#: A quote opens a value only behind an equals sign. A tag that never ends takes the rest of the page, as in browsers.
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|</?[a-zA-Z!?][^>]*(?:>|$)|[^<]+|<""", re.S)
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "noscript", "template", "svg", "title")}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Never text, whatever the model says.
SILENT = set("script style noscript template svg head title iframe object button select option textarea input nav".split())
LABEL = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MAIN = re.compile(r"\bdata-(main|other)\b")


class Node:
    __slots__ = ("tag", "parent", "words", "features", "chars", "linked", "main", "silent", "belief", "up", "block")

    def __init__(self, tag, parent, attributes=""):
        self.tag, self.parent = tag, parent
        self.block = self if tag in BLOCKS or parent is None else parent.block
        self.silent = tag in SILENT or (parent is not None and parent.silent)
        words = " ".join(a or b or c for a, b, c in LABEL.findall(attributes)).lower() if attributes else ""
        self.words = re.findall(r"[a-z]{2,}", words)
        self.features = [f"tag {tag}", *(f"word {w}" for w in self.words)]
        if parent is not None:
            self.features += [f"under {parent.tag}", *(f"under word {w}" for w in parent.words)]
        self.chars = self.linked = 0
        mark = MAIN.search(attributes) if attributes else None
        self.main = mark[1] == "main" if mark else parent is not None and parent.main


def parse(page: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """Nodes, parents first, and the page's texts with their nodes; an empty text marks the edge of a block.

    Unclosed elements end where an enclosing one does; a new paragraph or list
    item ends an open one, and the first text or element of the body ends an
    open head. The time taken is in proportion to the page, however deeply its
    elements are nested.
    """
    root = Node("html", None)
    nodes, texts, open_node, at = [root], [], root, 0
    unclosed = Counter()

    def close(node: Node) -> Node:
        """Ends ``node`` and all that is open inside it."""
        inner = open_node
        while inner is not node.parent:
            unclosed[inner.tag] -= 1
            inner = inner.parent
        return inner

    while at < len(page):
        m = TOKEN.match(page, at)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if page[m.start()] != "<" or m.end() == m.start() + 1:
                if open_node.tag == "head" and not m[0].isspace():
                    open_node = close(open_node)
                texts.append((open_node, m[0]))
                open_node.chars += len(m[0])
            continue
        if tag in BLOCKS or tag == "br":
            texts.append((open_node, " " if tag == "br" else ""))
        if m[1]:
            if unclosed[tag]:
                node = open_node
                while node.tag != tag:
                    node = node.parent
                open_node = close(node)
            continue
        if tag == "html" or tag in VOID:
            continue
        if tag == "svg" and m[3].endswith("/"):
            continue
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if open_node.tag == "head":
            open_node = close(open_node)
        block = open_node.block
        if tag in BLOCKS and (block.tag == "p" or block.tag == tag == "li"):
            open_node = close(block)
        open_node = Node(tag, open_node, m[3])
        unclosed[tag] += 1
        nodes.append(open_node)
    for node in reversed(nodes[1:]):  # text counts for all elements around it
        if node.tag == "a":
            node.linked = node.chars
        node.parent.chars += node.chars
        node.parent.linked += node.linked
    for node in nodes:
        if node.tag in ("html", "body"):  # they hold the whole page, so that their size says nothing about other elements
            continue
        share = node.linked / node.chars if node.chars else 0
        node.features += [f"links {round(share * 4)}", f"length {min(4, int(math.log10(node.chars + 1)))}"]
    return nodes, texts


class Model:
    """Weights counted on labelled pages, with one added to every count."""

    def __init__(self, pages: list[str]):
        seen, pair, total = {}, [[1.0, 1.0], [1.0, 1.0]], [1.0, 1.0]
        for page in pages:
            for node in parse(page)[0]:
                if node.parent is not None:
                    pair[node.parent.main][node.main] += 1
                total[node.main] += 1
                for f in node.features:
                    seen.setdefault(f, [1.0, 1.0])[node.main] += 1
        self.evidence = {f: math.log(n[1] / (total[1] + 1)) - math.log(n[0] / (total[0] + 1)) for f, n in seen.items()}
        self.prior = total[1] / sum(total)
        # How much likelier a child's label is under each parent label: child given parent.
        self.given = [[row[0] / sum(row), row[1] / sum(row)] for row in pair]

    def marginals(self, nodes: list[Node]) -> None:
        """Sets each node's ``belief``, the probability that it belongs to the main text."""
        for node in nodes:
            odds = math.exp(max(-20.0, min(20.0, sum(self.evidence.get(f, 0.0) for f in node.features))))
            node.belief = [1 / (1 + odds), odds / (1 + odds)]
        given = self.given
        for node in reversed(nodes[1:]):  # upward: children come after their parents
            own = node.belief
            node.up = [given[s][0] * own[0] + given[s][1] * own[1] for s in (0, 1)]
            above = node.parent.belief
            a, b = above[0] * node.up[0], above[1] * node.up[1]
            above[:] = a / (a + b), b / (a + b)
        root = nodes[0].belief
        a, b = root[0] * (1 - self.prior), root[1] * self.prior
        root[:] = a / (a + b), b / (a + b)
        for node in nodes[1:]:  # downward: what the parent believes without this child
            above = node.parent.belief
            a, b = above[0] / node.up[0], above[1] / node.up[1]
            down = [a * given[0][s] + b * given[1][s] for s in (0, 1)]
            a, b = node.belief[0] * down[0], node.belief[1] * down[1]
            node.belief[:] = a / (a + b), b / (a + b)

    def text(self, page: str) -> str:
        nodes, texts = parse(page)
        self.marginals(nodes)
        blocks, block = [], []
        for node, text in [*texts, (nodes[0], "")]:
            if text:
                if not node.silent and node.belief[1] > 0.5:
                    block.append(text)
            elif block:
                blocks.append(" ".join(html.unescape("".join(block)).split()))
                block = []
        return "\n".join(b for b in blocks if b)


@lru_cache(1)
def trained() -> Model:
    """The model for the labelled pages beside this module; ``data-main`` marks their main text, ``data-other`` what is not part of it inside."""
    return Model(PAGES)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its code points. Null html has an empty text. Clashing columns are replaced."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(column):
        return column.map(lambda x: trained().text(x or ""))

    pages = without(pages, "text", "n_chars").withColumn("text", text(F.col("html")))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
