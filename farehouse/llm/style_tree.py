"""Extract the main text of web pages by removing boilerplate with a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
pages of a host are merged into one tree, where each node is a path of tags and classes. Layout and
text that repeat across many pages are treated as template, and those that vary as content:

- a node's presentation importance is the entropy of its child layouts across pages;
- its content importance is one minus the mean entropy of its text blocks across pages;
- its composite importance combines both with that of its descendants, weighted by text length.

Entropy is uninformative for single-page hosts and misclassifies ads that change on every page as
content. Content importance is therefore also weighted by a prior: the fraction of non-link text, or
zero for elements marked up as boilerplate or located outside the declared article.

The tree is a DataFrame built by aggregation, so a host may have any number of pages.
"""

import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.arrays import decode_strings
from farehouse.llm.page_layout import TEXT_TAGS, Block, Layout
from farehouse.llm.workers import arrow_column, prepare_workers
from farehouse.operators.joins import is_broadcastable, skew_join_condition
from farehouse.storage.scratch import materialize

# Fraction of a node's importance that comes from its text and children rather than its layout.
ATTENUATION = 0.9

_PARAGRAPH_CHARS = 120
_HOST = re.compile(r"\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)")
_NODE_TYPE = pa.struct(
    {
        "lineage": pa.list_(pa.int64()),
        "label": pa.string(),
        "layout": pa.int64(),
        "prior_chars": pa.int64(),
        "branch_chars": pa.int64(),
        "texts": pa.list_(pa.struct({"text_hash": pa.int32(), "chars": pa.int32()})),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "host": pa.string(),
        "content": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
    }
)


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.3,
    markup_hints: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract the main text from each row's full HTML, returning `page_id`, `url` and `text`.

    Subtrees scoring below `min_importance` are pruned, except for the body text of a declared
    article. If no article is declared, only the subtree around the title is kept. The remaining
    blocks are joined with newlines, with character references decoded and whitespace collapsed. If
    `markup_hints` is false, tags and class names are not used to flag boilerplate or articles.

    Null HTML, or HTML without main text, returns an empty string. Pages without a host are treated
    as one site. Each host's pages are deduplicated by content when building the tree, so copies and
    duplicate rows do not make an article look like a template. Empty input returns no rows.
    """
    rows = _select_page_rows(
        pages, url_column, html_column, F.col(id_column).alias("page_id")
    )
    outlines = materialize(_extract_outlines(rows, markup_hints))
    tree = _merge_outlines(outlines)
    noise = materialize(tree.where(F.col("importance") < min_importance).select("node"))

    def prune(
        urls: pa.Array, htmls: pa.Array, page_noise: list[Container[int]]
    ) -> pa.Array:
        texts = [
            _Page(url, html, markup_hints).main_text(noise_nodes)
            for url, html, noise_nodes in zip(
                decode_strings(urls), decode_strings(htmls), page_noise
            )
        ]
        return pa.array(texts, pa.string())

    if is_broadcastable(noise):
        nodes = frozenset(noise.toArrow()["node"].to_pylist())
        broadcast_noise = pages.sparkSession.sparkContext.broadcast(nodes)

        def extract_text(urls: pa.Array, htmls: pa.Array) -> pa.Array:
            return prune(urls, htmls, [broadcast_noise.value] * len(urls))

        text = arrow_column(extract_text, "string", "url", "html")
    else:

        def extract_text(
            urls: pa.Array, htmls: pa.Array, page_noise: pa.Array
        ) -> pa.Array:
            return prune(
                urls, htmls, [set(nodes or ()) for nodes in page_noise.to_pylist()]
            )

        rows = _with_page_noise_nodes(rows, outlines, noise)
        text = arrow_column(extract_text, "string", "url", "html", "noise")
    return rows.select("page_id", "url", text.alias("text"))


def site_style_tree(
    pages: DataFrame,
    markup_hints: bool = True,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build the tree used by `extract_main_text`, with one row per node whose subtree has text.

    The columns are `host`, `node`, `parent`, `label`, the number of distinct `pages`, and the
    `presentation`, `content` and composite `importance` scores, each from 0 to 1.
    """
    return _merge_outlines(
        materialize(
            _extract_outlines(
                _select_page_rows(pages, url_column, html_column), markup_hints
            )
        )
    )


class _Page:
    """A parsed page, with each element mapped to a node of the site style tree."""

    def __init__(self, url: str, html: str, markup_hints: bool):
        self.host = _HOST.match(url)[1].lower().rstrip(".")
        self.layout = Layout(html)
        if markup_hints:
            self.layout.apply_markup_hints()
        elements = self.layout.elements
        self.nodes = [_hash(f"{self.host} {elements[0].furniture}")]
        self.articles = set()
        for element in elements[1:]:
            style = element.style
            parent_node = self.nodes[element.parent]
            is_plain = style.label == style.tag or style.tag == "h1"
            if (
                elements[element.parent].in_article
                and style.tag in TEXT_TAGS
                and is_plain
            ):
                # Score body text as one node, so headings that repeat across articles are kept.
                self.nodes.append(parent_node)
            else:
                self.nodes.append(
                    _hash(f"{parent_node} {style.label} {element.furniture}")
                )
                if element.in_article and not elements[element.parent].in_article:
                    self.articles.add(self.nodes[-1])

    def outline(self) -> tuple[int, list[dict]]:
        """Return the page's content hash and its per-node statistics."""
        elements = self.layout.elements
        children: dict[int, dict[str, None]] = {}
        for element in elements[1:]:
            children.setdefault(self.nodes[element.parent], {})[
                element.style.label
            ] = None

        node_stats, text_hashes = {}, []
        for block in self.layout.blocks:
            element = elements[block.element]
            text_hash = zlib.crc32(block.text.encode()) >> 1
            node = self._describe(block.element, node_stats, children)
            if not element.furniture and text_hash not in node["texts"]:
                node["texts"][text_hash] = len(block.text)
                node["prior_chars"] += len(block.text) - block.linked
                for ancestor in node["lineage"]:
                    node_stats[ancestor]["branch_chars"] += len(block.text)
                text_hashes.append(text_hash)
        nodes = [
            node | {"texts": list(node["texts"].items())}
            for node in node_stats.values()
        ]
        return _hash(f"{self.host} {text_hashes}"), nodes

    def main_text(self, noise_nodes: Container[int]) -> str:
        blocks = [
            block
            for block in self.layout.blocks
            if (node := self.nodes[block.element]) not in noise_nodes
            or node in self.articles
        ]
        main_blocks = blocks if self.articles else self._titled(blocks)
        return "\n".join(block.text for block in main_blocks)

    def _describe(self, idx: int, node_stats: dict, children: dict) -> dict:
        node = self.nodes[idx]
        element = self.layout.elements[idx]
        if node not in node_stats:
            ancestors = (
                self._describe(element.parent, node_stats, children)["lineage"]
                if idx
                else []
            )
            layout = _hash(" ".join(children[node])) if node in children else None
            defaults = {"prior_chars": 0, "branch_chars": 0, "texts": {}}
            node_stats.setdefault(
                node,
                {
                    "lineage": [node, *ancestors],
                    "label": element.style.label,
                    "layout": layout,
                }
                | defaults,
            )
        return node_stats[node]

    def _titled(self, blocks: list[Block]) -> list[Block]:
        """Return the blocks of the smallest subtree containing both the title and a text body.

        A body is either most of the page's text or multiple paragraph-length blocks, since the
        comment section may be longer than the article.
        """
        layout = self.layout
        tags = [layout.elements[block.element].style.tag for block in blocks]
        if "h1" not in tags and tags[:1] != ["h2"]:
            return blocks
        title_idx = tags.index("h1") if "h1" in tags else 0
        lineages = [layout.lineage(block.element) for block in blocks]
        chars, paragraphs = Counter(), Counter()
        for idx, (block, lineage) in enumerate(zip(blocks, lineages)):
            if idx != title_idx:
                chars.update(dict.fromkeys(lineage, len(block.text)))
                paragraphs.update(
                    lineage if len(block.text) >= _PARAGRAPH_CHARS else ()
                )
        candidates = (
            e
            for e in lineages[title_idx]
            if 2 * chars[e] > chars[0] or paragraphs[e] > 1
        )
        root = next(candidates, 0)
        return [
            block
            for block, lineage in zip(blocks, lineages)
            if any(self.nodes[element] == self.nodes[root] for element in lineage)
        ]


def _select_page_rows(
    pages: DataFrame, url_column: str, html_column: str, *extra_columns: Column
) -> DataFrame:
    url = F.col(url_column).cast("string")
    html = F.col(html_column).cast("string")
    page_key = F.xxhash64(F.coalesce(url, F.lit("")), html)
    return pages.select(
        *extra_columns, url.alias("url"), html.alias("html"), page_key.alias("page")
    )


def _extract_outlines(rows: DataFrame, markup_hints: bool) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = zip(decode_strings(batch["url"]), decode_strings(batch["html"]))
            parsed = (_Page(url, html, markup_hints) for url, html in sources)
            columns = zip(*((page.host, *page.outline()) for page in parsed))
            yield pa.record_batch(
                [batch["page"], *map(list, columns)], schema=_OUTLINE_SCHEMA
            )

    prepare_workers(rows.sparkSession)
    return rows.select("page", "url", "html").mapInArrow(
        parse_batches, from_arrow_schema(_OUTLINE_SCHEMA)
    )


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    """Aggregate page outlines into nodes and compute each node's importance over its subtree."""
    deduped = outlines.groupBy("host", "content").agg(
        F.min_by("nodes", "page").alias("nodes")
    )
    page_nodes = deduped.select("host", F.inline("nodes")).withColumn(
        "node", F.col("lineage")[0]
    )
    page_count, count = F.col("pages"), F.col("count")

    layout_stats = (
        page_nodes.groupBy("host", "lineage", "label", "layout")
        .agg(F.count("*").alias("count"), *_sums("prior_chars", "branch_chars"))
        .groupBy("host", "lineage", "label")
        .agg(
            F.sum(count).alias("pages"),
            F.sum(count * F.log(count)).alias("sameness"),
            F.count("layout").alias("layouts"),
            *_sums("prior_chars", "branch_chars"),
        )
    )
    # A block that appears on n of a node's m pages has an entropy of log_m(n).
    text_stats = (
        page_nodes.select("node", F.inline("texts"))
        .groupBy("node", "text_hash")
        .agg(F.count("*").alias("count"), *_sums("chars"))
        .groupBy("node")
        .agg(F.sum(F.col("chars") * F.log(count)).alias("spread"), *_sums("chars"))
    )
    nodes = layout_stats.withColumn("node", F.col("lineage")[0]).join(
        text_stats, "node", "left"
    )

    def score_diversity(mean_log_count: Column) -> Column:
        entropy = F.greatest(1 - mean_log_count / F.log(page_count), F.lit(0))
        return F.when(page_count > 1, entropy).otherwise(1)

    chars = F.zeroifnull("chars")
    branch_chars = F.col("branch_chars")
    prior = F.try_divide("prior_chars", chars)
    content = F.zeroifnull(prior * score_diversity(F.try_divide("spread", chars)))
    presentation = F.when(
        F.col("layouts") > 0, score_diversity(F.col("sameness") / page_count)
    )
    nodes = nodes.withColumns({"content": content, "presentation": presentation})

    # Unroll the recursive formula: each node contributes to every ancestor, attenuated per level.
    score = (1 - ATTENUATION) * F.coalesce("presentation", "content") * branch_chars
    score += ATTENUATION * F.col("content") * chars
    attrs = F.struct(
        "host",
        F.get("lineage", 1).alias("parent"),
        "label",
        "pages",
        "presentation",
        "content",
    )
    is_self = F.col("pos") == 0
    subtree_score = F.sum(F.col("own") * F.pow(ATTENUATION, "pos"))
    return (
        nodes.select(
            attrs.alias("facts"),
            score.alias("own"),
            branch_chars,
            F.posexplode("lineage"),
        )
        .groupBy(F.col("col").alias("node"))
        .agg(
            F.max(F.when(is_self, F.col("facts"))).alias("facts"),
            F.try_divide(subtree_score, F.max(F.when(is_self, branch_chars))).alias(
                "blend"
            ),
        )
        .select(
            "node", "facts.*", F.round(F.zeroifnull("blend"), 9).alias("importance")
        )
    )


def _with_page_noise_nodes(
    rows: DataFrame, outlines: DataFrame, noise: DataFrame
) -> DataFrame:
    """Join each page to its list of noise nodes, for when the full set is too big to broadcast."""
    page_nodes = outlines.select(
        F.col("page").alias("noisy_page"), F.explode("nodes.lineage")
    )
    page_noise = (
        page_nodes.join(noise, skew_join_condition(F.col("col")[0], F.col("node")))
        .groupBy("noisy_page")
        .agg(F.collect_set("node").alias("noise"))
    )
    return rows.join(
        page_noise, skew_join_condition(F.col("page"), F.col("noisy_page")), "left"
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
