"""Main-text extraction with site style trees.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining", 2003. The
DOMs of a host's pages are merged by path. A node whose content and presentation are the same on
many pages has low entropy and is part of the template; low-importance subtrees are pruned from each
page. The merged tree is a table with one row per node, built by aggregation, so even a very large
host is distributed across all tasks.

Entropy is uninformative for single-page sites, and for reader comments and rotating ads, which vary
as much as articles do. Nodes that the markup flags as boilerplate therefore get zero importance.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimloom.llm.batches import map_batches, slice_batches, to_utf8_bytes
from claimloom.llm.extraction.dom import PROSE_TAGS, Node, digest, parse
from claimloom.operators.joins import join_to_stored
from claimloom.operators.staging import stage

# Weight of presentation in a subtree's importance; content gets the remainder.
PRESENTATION_WEIGHT = 0.2
# Score multiplier for text inside <article> or <main> when selecting the main container.
DECLARED_WEIGHT = 3

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_TREE_SCHEMA = """fingerprint long, keys array<long>, styles array<long>, parents array<int>,
    tags array<string>, named array<boolean>, furniture array<boolean>, owners array<int>,
    digests array<long>, chars array<int>, link_chars array<int>, blocks string"""
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")


def extract_main_text(
    pages: DataFrame, threshold: float = 0.35, trust_markup: bool = True
) -> DataFrame:
    """Return page_id, url and the extracted text for every row of `pages` (page_id, url, html).

    Subtrees whose importance (0 to 1) is below `threshold` are pruned. If `trust_markup` is False,
    only entropy and link density are used. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are joined with newlines.

    Null html, or a page without main text, yields an empty string. Pages without a host are treated
    as one site. Duplicate rows are preserved in the output, but copies of a page count once in the
    style tree, so its article is not mistaken for template text. Other columns are ignored.
    """
    trees = stage(parse_pages(pages, trust_markup), "zstd")
    # Pages with the same nodes share one list of importance scores, bounded by the page's size.
    layouts = (
        trees.select("keys")
        .distinct()
        .selectExpr("xxhash64(keys) AS layout", "posexplode(keys) AS (number, key)")
    )
    layout_scores = stage(
        join_to_stored(layouts, stage(build_site_style_tree(trees)), ["key"])
        .groupBy("layout")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(number, content, presentation))) AS nodes"
            )
        )
        .select("layout", "nodes.content", "nodes.presentation")
    )

    @F.arrow_udf("string")
    def extract_text(batch: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.RecordBatch.from_struct_array(batch)], "blocks")
        scored_pages = (_Page(**row) for chunk in chunks for row in chunk.to_pylist())
        return pa.array(
            [page.main_text(threshold, trust_markup) for page in scored_pages],
            pa.string(),
        )

    joined = join_to_stored(
        trees.withColumn("layout", F.xxhash64("keys")), layout_scores, ["layout"]
    )
    text = extract_text(F.struct(*(column.name for column in fields(_Page))))
    return joined.select("page_id", "url", text.alias("text"))


def parse_pages(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Parse each page into a DOM, stored as per-node and per-text-block arrays."""
    tree_type = StructType.fromDDL(_TREE_SCHEMA)
    arrow_type = to_arrow_type(tree_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            html_docs = (
                html.decode("utf-8-sig", "replace")
                for html in to_utf8_bytes(batch["html"])
            )
            parsed = map(parse, batch["host"].to_pylist(), html_docs)
            trees = pa.array(
                [_build_tree_row(*page, trust_markup) for page in parsed], arrow_type
            )
            columns = [batch["page_id"], batch["url"], *trees.flatten()]
            yield pa.record_batch(columns, ["page_id", "url", *tree_type.names])

    host = F.regexp_extract(
        F.lower(F.trim(F.coalesce("url", F.lit("")))), _HOST_PATTERN, 1
    )
    input_df = pages.select("page_id", "url", "html", host.alias("host"))
    return map_batches(
        input_df, parse_batches, StructType([*input_df.schema[:2], *tree_type])
    )


def build_site_style_tree(trees: DataFrame) -> DataFrame:
    """Merge page trees into one row per node: key, pages, and content and presentation importance.

    A variant is a text block or a sequence of children. A variant distributed evenly over c of a
    node's m pages has entropy log(c) / log(m + 1) across them. Importance is one minus the mean
    entropy: 1 if every page has a distinct variant, and close to 0 if all share the same one.
    """
    styles_sql = "transform(keys, (key, i) -> (key, true AS styled, styles[i] AS variant, 1 AS chars))"
    texts_sql = """transform(owners, (owner, i) ->
        (keys[owner] AS key, false AS styled, digests[i] AS variant, chars[i] AS chars))"""
    # Smooth m by adding one, since text shared by only two pages is weak evidence of a template.
    normalizer = "ln(sum(pages) FILTER (WHERE styled) + 1)"

    def build_importance_sql(where_clause: str) -> str:
        entropy = f"sum(pages * chars * ln(pages)) FILTER ({where_clause})"
        return f"coalesce(1 - {entropy} / sum(pages * chars) FILTER ({where_clause}) / {normalizer}, 0)"

    return (
        trees.selectExpr(
            "fingerprint", f"inline_outer(concat({styles_sql}, {texts_sql}))"
        )
        .distinct()
        .groupBy("key", "styled", "variant", "chars")
        .agg(F.count("*").alias("pages"))
        .groupBy("key")
        .agg(
            F.expr("sum(pages) FILTER (WHERE styled)").alias("pages"),
            F.expr(build_importance_sql("WHERE NOT styled")).alias("content"),
            F.expr(build_importance_sql("WHERE styled")).alias("presentation"),
        )
    )


def _build_tree_row(
    nodes: list[Node], blocks: list[tuple[int, str, int]], trust_markup: bool
) -> tuple:
    """Build a _TREE_SCHEMA row. Pages that differ only in boilerplate get the same fingerprint."""
    is_boilerplate = (
        _flag_boilerplate(nodes, blocks) if trust_markup else [False] * len(nodes)
    )
    node_indices, texts, link_chars = zip(*blocks) if blocks else ((), (), ())
    digests = [digest(text) for text in texts]
    return (
        digest(
            str(
                [
                    value
                    for value, idx in zip(digests, node_indices)
                    if not is_boilerplate[idx]
                ]
            )
        ),
        *zip(
            *(
                (node.key, node.style, node.parent, node.tag, node.named)
                for node in nodes
            )
        ),
        is_boilerplate,
        node_indices,
        digests,
        [len(text) for text in texts],
        link_chars,
        "\n".join(texts),
    )


def _flag_boilerplate(
    nodes: list[Node], blocks: list[tuple[int, str, int]]
) -> list[bool]:
    """Return whether each node is in a boilerplate subtree.

    An element that contains a title or an article and most of the page's text is treated as a
    wrapper regardless of its name, unless it is a comment section.
    """
    char_counts = [0] * len(nodes)
    for node_idx, text, link_chars in blocks:
        char_counts[node_idx] += len(text) - link_chars
    parents = [node.parent for node in nodes]
    char_counts = _sum_subtrees(char_counts, parents)
    content_tag_counts = _sum_subtrees(
        [node.tag in ("h1", "article", "main") for node in nodes], parents
    )
    in_boilerplate = [False]
    for node, n_chars, n_content_tags in zip(
        nodes[1:], char_counts[1:], content_tag_counts[1:]
    ):
        is_wrapper = (
            n_content_tags and 2 * n_chars > char_counts[0] and not node.comments
        )
        in_boilerplate.append(
            in_boilerplate[node.parent] or node.furniture and not is_wrapper
        )
    return in_boilerplate


@dataclass
class _Page:
    """A page's nodes and text blocks, with the site-level importance scores of each node."""

    parents: list[int]
    tags: list[str]
    named: list[bool]
    furniture: list[bool]
    content: list[float]
    presentation: list[float]
    owners: list[int]
    chars: list[int]
    link_chars: list[int]
    blocks: str

    def __post_init__(self):
        """Compute each node's direct text length (`size`) and content score (`worth`).

        The score is the number of non-link characters, weighted by content importance.
        """
        self.nodes = range(len(self.parents))
        self.size, self.worth = [0] * len(self.nodes), [0.0] * len(self.nodes)
        for node, n_chars, n_link_chars in zip(
            self.owners, self.chars, self.link_chars
        ):
            if not self.furniture[node]:
                self.size[node] += n_chars
                self.worth[node] += (n_chars - n_link_chars) * self.content[node]
        self.container = [
            self.parents[n] if self.tags[n] in PROSE_TAGS else n for n in self.nodes
        ]

    def main_text(self, threshold: float, trust_markup: bool) -> str:
        """Return the text that remains after pruning low-importance subtrees."""
        nodes, sizes, scores = self.nodes, self.size, self.worth
        in_article = self._within(
            [trust_markup and tag in ("article", "main") for tag in self.tags]
        )
        in_widget = self._within(self._standing_boxes(threshold, in_article))
        scores = [0 if in_widget[node] else scores[node] for node in nodes]

        # The main container is the one whose direct paragraphs have the highest total score.
        container_scores = self._held(
            [scores[n] * (DECLARED_WEIGHT if in_article[n] else 1) for n in nodes]
        )
        main = max(nodes, key=container_scores.__getitem__)
        protected = [False] * len(nodes)
        if (
            in_article[main]
            or container_scores[main] >= threshold * self._held(sizes)[main]
        ):
            protected = [
                n == main or self.container[n] == main and not self.named[n]
                for n in nodes
            ]
        if in_article[main]:
            scores = [
                scores[node] * (in_article[node] or self.tags[node] == "h1")
                for node in nodes
            ]

        subtree_sizes, subtree_scores, n_protected = (
            _sum_subtrees(x, self.parents) for x in (sizes, scores, protected)
        )

        def is_noisy(node: int) -> bool:
            importance = (
                (1 - PRESENTATION_WEIGHT)
                * subtree_scores[node]
                / max(subtree_sizes[node], 1)
            )
            importance += PRESENTATION_WEIGHT * self.presentation[node]
            return (
                subtree_sizes[node] > sizes[node]
                and importance < threshold
                and not n_protected[node]
            )

        pruned = self._within(
            [self.furniture[node] or is_noisy(node) for node in nodes]
        )
        is_content = [
            not pruned[n] and (protected[n] or scores[n] >= threshold * sizes[n])
            for n in nodes
        ]
        blocks = zip(self.owners, self.blocks.split("\n"))
        return "\n".join(text for node, text in blocks if is_content[node])

    def _standing_boxes(self, threshold: float, in_article: list[bool]) -> list[bool]:
        """Flag widgets: containers outside a titled article whose heading repeats across pages.

        The text under "Comments" or "Most read" varies by page but is not part of the article.
        """
        container_scores = self._held(self.worth)
        articles = {
            self.parents[node]
            for node, tag in enumerate(self.tags)
            if tag == "h1" and self.content[node] >= threshold
            if container_scores[self.parents[node]] > 3 * self.worth[node] > 0
        }
        is_widget = [False] * len(self.nodes)
        if articles:
            is_article_root = [node in articles for node in self.nodes]
            is_descendant = self._within(is_article_root)
            is_ancestor = _sum_subtrees(is_article_root, self.parents)
            for node, parent in enumerate(self.parents):
                if self.tags[node] in _SUBHEADING_TAGS and self.size[node]:
                    outside_article = not (
                        in_article[parent]
                        or is_descendant[parent]
                        or is_ancestor[parent]
                    )
                    is_widget[parent] |= (
                        outside_article and self.content[node] < threshold
                    )
        return is_widget

    def _held(self, values: list) -> list:
        """Sum each container's own value and the values of its direct paragraphs."""
        totals = [0] * len(values)
        for container, value in zip(self.container, values):
            totals[container] += value
        return totals

    def _within(self, flags: list[bool]) -> list[bool]:
        """Return whether each node is flagged or has a flagged ancestor."""
        propagated = list(flags)
        for node in self.nodes[1:]:
            propagated[node] = propagated[node] or propagated[self.parents[node]]
        return propagated


def _sum_subtrees(values: list, parents: list[int]) -> list:
    """Sum `values` over each node's subtree. Parents must precede their children."""
    totals = list(values)
    for node in range(len(totals) - 1, 0, -1):
        totals[parents[node]] += totals[node]
    return totals
