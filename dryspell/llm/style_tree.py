"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each element is identified by the styles on its
path. Content varies between pages while boilerplate stays the same, so entropy measures the
importance of each node. Trees are merged by grouping on hashes, so no task has to hold all the
pages of a site.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from dryspell.llm.markup import CONTAINER_TAGS, HEADING_TAGS, Block, Element, Page
from dryspell.llm.tasks import rebatch_by_bytes, sanitize_text
from dryspell.operators.combining import join_lookup, union_tables
from dryspell.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# A node's occurrence on a page: either a text block with its length, or a layout with length 0.
_NODE_OCCURRENCE_TYPE = pa.struct(
    dict.fromkeys(("node", "shown", "length"), pa.int64())
)
_PAGE_OCCURRENCES_TYPE = pa.struct(
    {
        "site": pa.int64(),
        "page": pa.int64(),
        "sightings": pa.list_(_NODE_OCCURRENCE_TYPE),
    }
)

# Trees with up to this many nodes are joined to their pages in full. For larger trees, each page
# gets only the nodes it contains, which gives the same text but requires parsing the page again.
_SMALL_TREE_SIZE = 500

# Score multipliers for locating the body. Text is boosted if it shares the headline's container or
# is in an article element. The headline is downweighted so it decides only if there is nothing else.
_FAVOUR, _HEADLINE_FAVOUR = 3, 0.01
_MIN_UNLINKED_SHARE = 0.3

# Maps each node to its content and presentation importance, both from 0 to 1.
Importance = Mapping[int, tuple[float, float]]
_DEFAULT_IMPORTANCE = 1.0, 1.0


@dataclass(frozen=True)
class PruningRule:
    """Thresholds for building and pruning a site's style tree.

    A node is scored if it occurs on at least ``min_pages`` pages, regardless of site size. Rarer
    nodes are not considered boilerplate and get full importance. A branch's importance is a
    weighted average of its text and layout importance, with ``layout_weight`` on the layout.
    Branches below ``threshold`` are pruned.
    """

    min_pages: int = 3
    layout_weight: float = 0.1
    threshold: float = 0.4


def extract_main_text(pages: DataFrame, rule: PruningRule = PruningRule()) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url`` and ``text`` for each row of ``page_id``, ``url`` and ``html``.

    The site's style tree locates the page body and the boilerplate in and around it. Entropy cannot
    detect noise that changes on every page, such as rotating ads or reader comments, so elements
    whose markup identifies them as boilerplate get zero importance, as do link lists. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are
    separated by a blank line.

    Pages are parsed in full, even if long, deeply nested or malformed. Null or empty HTML and pages
    with only boilerplate produce empty text. Extraction relies on markup alone if the URL is null
    or has no host, or if the site has few pages. Ties between candidate bodies go to the first.
    Duplicate articles count once in the tree, but every input row produces one output row.
    """

    def extract_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, column="html"):
            tree_cache, texts = {}, []
            keys = zip(batch["site"].to_pylist(), batch["part"].to_pylist())
            for key, html, tree in zip(keys, batch["html"], batch["tree"]):
                if key not in tree_cache:
                    nodes = map(dict.values, tree.as_py() or ())
                    tree_cache[key] = {
                        node: tuple(importance) for node, *importance in nodes
                    }
                blocks = _prune(Page(html.as_py()), tree_cache[key], rule)
                texts.append("\n\n".join(block.text for block in blocks))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    with_trees = _with_trees(_with_sites(pages), build_style_trees(pages, rule))
    return with_trees.mapInArrow(extract_texts, "page_id long, url string, text string")


def build_style_trees(pages: DataFrame, rule: PruningRule = PruningRule()) -> DataFrame:
    """Compute ``n_pages``, ``content`` and ``presentation`` for each ``site`` and ``node``.

    ``presentation`` is the entropy of the node's child layouts, with log base ``n_pages``.
    ``content`` is 1 minus the length-weighted mean entropy of its text blocks across those pages.
    Both are 0 if the node is identical on all pages, and 1 if it differs on every page.
    """

    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, column="html"):
            records = [
                (row["site"], *_extract_node_occurrences(Page(row["html"])))
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(records, _PAGE_OCCURRENCES_TYPE)
            )

    count = col("count")
    is_layout = col("length") == 0
    n_pages = F.sum(when(is_layout, count))

    def compute_diversity(weight: Column) -> Column:
        redundancy = try_divide(
            F.sum(weight * log(count)), F.sum(weight) * log(n_pages)
        )
        return F.round(1 - coalesce(redundancy, lit(0.0)), 6)

    return materialize(
        _with_sites(pages)
        .select("site", "html")
        .dropna(subset="site")
        .mapInArrow(
            extract_occurrences, from_arrow_schema(pa.schema(_PAGE_OCCURRENCES_TYPE))
        )
        .groupBy("site", "page")
        .agg(inline(F.min("sightings")))
        .groupBy("site", "node", "shown", "length")
        .count()
        .groupBy("site", "node")
        .agg(
            n_pages.alias("n_pages"),
            compute_diversity(count * col("length")).alias("content"),
            compute_diversity(when(is_layout, count)).alias("presentation"),
        )
        .where(col("n_pages") >= rule.min_pages)
    )


def _with_trees(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a ``tree`` containing all of each page's scored nodes, keyed by ``site`` and ``part``."""
    large_sites = nodes.groupBy("site").count().where(col("count") > _SMALL_TREE_SIZE)
    is_large = col("count").isNotNull()
    full_tree_key = lit(0).cast("long")
    # Hash collisions are harmless: colliding pages just receive each other's nodes as well.
    keyed = join_lookup(pages, large_sites, ["site"], "left").withColumn(
        "part", when(is_large, xxhash64("html")).otherwise(full_tree_key)
    )
    parts = [
        join_lookup(nodes, large_sites, ["site"], "left_anti").withColumn(
            "part", full_tree_key
        )
    ]
    if not large_sites.isEmpty():
        parts.append(
            join_lookup(
                _extract_content_nodes(keyed.where(is_large)), nodes, ["site", "node"]
            )
        )
    trees = (
        union_tables(parts)
        .groupBy("site", "part")
        .agg(collect_list(struct("node", "content", "presentation")).alias("tree"))
    )
    return join_lookup(keyed.drop("count"), trees, ["site", "part"], "left")


def _extract_content_nodes(pages: DataFrame) -> DataFrame:
    """Return distinct ``site``, ``part`` and ``node`` rows, excluding boilerplate elements."""

    def list_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, column="html"):
            nodes = [
                list(
                    {
                        element.node
                        for element in Page(html).elements
                        if not element.is_furniture
                    }
                )
                for html in batch["html"].to_pylist()
            ]
            yield batch.select(["site", "part"]).append_column("nodes", pa.array(nodes))

    return materialize(
        pages.select("site", "part", "html")
        .mapInArrow(list_nodes, "site long, part long, nodes array<long>")
        .select("site", "part", explode("nodes").alias("node"))
        .distinct()
    )


def _with_sites(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    site = when(host != "", xxhash64(host)).alias("site")
    return pages.select(col("page_id").cast("long"), url, site, sanitize_text("html"))


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1


def _extract_node_occurrences(page: Page) -> tuple[int, list[tuple[int, int, int]]]:
    """Return the page's fingerprint and its distinct node occurrences."""
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    # Pages with the same headings and longest block are duplicates, even if their ads differ.
    # Without deduplication, an article with many copies would be classified as boilerplate.
    headings = (block.text for block in blocks if block.element.tag in HEADING_TAGS)
    fingerprint = _hash(
        "\n".join(
            [*headings, max((block.text for block in blocks), key=len, default="")]
        )
    )
    layouts = {
        element.node: element.layout
        for element in page.elements
        if not element.is_furniture
    }
    occurrences = {
        (node, _hash(",".join(layout)), 0) for node, layout in layouts.items()
    }
    occurrences |= {
        (block.element.node, _hash(block.text), len(block.text)) for block in blocks
    }
    return fingerprint, sorted(occurrences)


def _prune(page: Page, importance: Importance, rule: PruningRule) -> list[Block]:
    """Return the article's blocks after pruning low-importance branches."""
    weights = {
        block: block.unlinked
        * importance.get(block.element.node, _DEFAULT_IMPORTANCE)[0]
        for block in page.blocks
        if not block.element.is_furniture
    }
    if not weights:
        return []
    headline = _find_headline(weights, importance, rule)
    core_block = _find_core_block(weights, headline)
    body = _find_container(core_block.element)
    if not (weights[core_block] or body.article):
        return []

    protected_nodes = set()
    for element in (core_block.element, headline):
        while element:
            protected_nodes.add(element.node)
            element = element.parent
    pruned = set()
    for element, score in _branch_importance(page, weights, importance, rule).items():
        # Unstyled headings, lists and tables belong to the surrounding prose, even if often repeated.
        is_standalone = element.tag == "div" or element.style != element.tag
        is_noise = (
            score < rule.threshold
            and is_standalone
            and element.node not in protected_nodes
        )
        if is_noise or element.parent in pruned:
            pruned.add(element)

    def should_keep(block: Block) -> bool:
        element = block.element
        is_prose = element.parent is body and (
            element.tag == "p" or element.tag in HEADING_TAGS
        )
        is_link_heavy = block.unlinked < _MIN_UNLINKED_SHARE * len(block.text)
        return element not in pruned and (
            is_prose or element is headline or not is_link_heavy
        )

    start, end = _find_article_bounds(page, body, headline)
    return [
        block
        for block in page.blocks[start:end]
        if block in weights and should_keep(block)
    ]


def _find_headline(
    blocks: Iterable[Block], importance: Importance, rule: PruningRule
) -> Element | None:
    """Return the longest ``h1`` in an article element, or else the longest non-boilerplate one."""
    titles = sorted(
        (x for x in blocks if x.element.tag == "h1"), key=lambda x: -len(x.text)
    )
    headings = [block.element for block in titles]
    content_headings = (
        h1
        for h1 in headings
        if importance.get(h1.node, _DEFAULT_IMPORTANCE)[0] >= rule.threshold
    )
    return next((h1 for h1 in headings if h1.article), None) or next(
        content_headings, None
    )


def _find_core_block(weights: Mapping[Block, float], headline: Element | None) -> Block:
    """Return the highest-weighted block in the highest-scoring container."""
    article = headline and headline.article
    headline_container = headline and _find_container(headline)
    containers = {
        block: _find_container(block.element)
        for block in weights
        if not article or block.element.article is article
    }
    scores = Counter()
    for block, container in containers.items():
        multiplier = (
            _FAVOUR if container is headline_container or container.article else 1
        )
        if block.element is headline:
            multiplier = _HEADLINE_FAVOUR
        scores[container] += weights[block] * multiplier
    body = max(scores, key=scores.get)
    return max(
        (block for block in containers if containers[block] is body), key=weights.get
    )


def _find_container(element: Element) -> Element:
    """Return the nearest container at or above the element.

    Unstyled, text-only ``div`` and ``td`` elements are treated as paragraphs and skipped.
    """
    while element.parent and (
        element.tag not in CONTAINER_TAGS
        or element.style in ("div", "td")
        and not element.layout
    ):
        element = element.parent
    return element


def _find_article_bounds(
    page: Page, body: Element, headline: Element | None
) -> tuple[int, int]:
    """Return the block range of the article element, or else from headline to end of body."""
    if body.article:
        return body.article.first, body.article.end
    sections = [
        element
        for element in page.elements
        if element.node == body.node
        or element.parent is body.parent
        and element.style == body.style == "section"
    ]
    return min(sections[0].first, (headline or sections[0]).first), sections[-1].end


def _branch_importance(
    page: Page,
    weights: Mapping[Block, float],
    importance: Importance,
    rule: PruningRule,
) -> dict[Element, float]:
    """Return the composite importance of each element that contains text, parents first."""
    lengths, branch_weights = Counter(), Counter()
    for block in weights:
        lengths[block.element] += len(block.text)
        branch_weights[block.element] += weights[block]
    for element in reversed(page.elements[1:]):
        lengths[element.parent] += lengths[element]
        branch_weights[element.parent] += branch_weights[element]
    return {
        element: (1 - rule.layout_weight) * branch_weights[element] / lengths[element]
        + rule.layout_weight * importance.get(element.node, _DEFAULT_IMPORTANCE)[1]
        for element in page.elements
        if lengths[element]
    }
