"""Main text extraction using tag-path ratios (based on Wu et al., "Web news extraction via path ratios", 2013).

An article's paragraphs share a few tag paths with high text and punctuation density. Menus and notices have separate,
low-density paths, and comments are spread over many small regions. Each page is processed independently, map-side:

1. *Aggregate* text length and punctuation per path, as totals and as ratios per region and per node.
2. *Weight* each path by its boilerplate hints. The top-scoring path is the article's *core*. Hints on the core and its
   ancestors are assumed to be on layout wrappers and are ignored, regardless of article length. All others fully apply.
3. *Smooth* each feature over the path tree, so that headings and lists are boosted by adjacent paragraphs.
4. *Fuse* the features into one score and smooth it in document order, boosting nodes between high-scoring ones.
5. *Threshold* the score relative to the page's maximum, and keep the blocks that pass.
"""

import math
import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.html_blocks import (
    HEADING_TAGS,
    REGION_TAGS,
    TITLED,
    Block,
    TagPath,
    parse_blocks,
)
from shelfwatch.llm.page_marks import BoilerplateHint
from shelfwatch.llm.tasks import map_chunks

DEFAULT_THRESHOLD = 0.5

Scores = dict[TagPath, float]

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")
# Damping factors for a feature that crosses the boundary of a region or of a boilerplate element.
_REGION_DAMPING = 0.2
_BOILERPLATE_DAMPING = 0.0001
# Weights for text outside a declared article, and for text under an ambiguous hint during core path selection.
_OUTSIDE_ARTICLE_WEIGHT = 0.001
_AMBIGUOUS_WEIGHT = 0.3
_MAX_LINK_DENSITY = 0.6
_EMBEDDED_CONTENT_TAGS = ("pre", "table", "figure")


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and its ``n_chars``, without a shuffle.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages are parsed in full regardless of length or
    nesting depth, and tied paths are all kept. Each input row produces one output row, including duplicates and rows
    with a null id or URL, so empty input gives empty output. Other input columns are ignored regardless of name.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["url"],
            [main_text(page, threshold) for page in batch["html"].to_pylist()],
        ]

    input_df = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    extracted_df = map_chunks(
        input_df, extract_batch, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(page: str | None, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return the blocks that score at least ``threshold`` times the page's maximum, joined by blank lines."""
    paths, blocks = parse_blocks(page or "")
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    features = {
        path: _aggregate_features(group)
        for path, group in blocks_by_path.items()
        if _is_prose(path, group)
    }
    priors = _compute_priors(paths, blocks)
    core_path = max(
        features,
        key=lambda path: _fuse_features(
            priors[path] * value for value in features[path]
        ),
        default=None,
    )
    if core_path is None or not priors[core_path]:
        return ""

    headline_index = _find_headline(paths, blocks, features, core_path)
    wrappers = _with_ancestors(
        [core_path]
        if headline_index is None
        else [core_path, blocks[headline_index].path]
    )
    weights = _cumulative_products(
        paths,
        {
            path: _BOILERPLATE_DAMPING
            for path in paths
            if path.mark and path not in wrappers
        },
    )
    outside_weight = _OUTSIDE_ARTICLE_WEIGHT if core_path.in_article else 1
    tree = _PathTree(paths, features, wrappers)
    smoothed = [
        tree.smooth(
            {
                path: value * weights[path] * (path.in_article or outside_weight)
                for path, value in zip(features, values)
            }
        )
        for values in zip(*features.values())
    ]
    scores = {
        path: _fuse_features(feature[path] for feature in smoothed) for path in features
    }
    min_score = threshold * max(scores.values())
    block_scores = _smooth_along_page(blocks, scores, weights, headline_index)
    return "\n\n".join(
        block.text for block, score in zip(blocks, block_scores) if score >= min_score
    )


def _is_link_heavy(blocks: list[Block]) -> bool:
    return sum(block.link_chars for block in blocks) > _MAX_LINK_DENSITY * sum(
        len(block.text) for block in blocks
    )


def _is_prose(path: TagPath, blocks: list[Block]) -> bool:
    return (path.in_article and path.tag in ("h1", "p")) or not _is_link_heavy(blocks)


def _aggregate_features(blocks: list[Block]) -> tuple[float, ...]:
    """Return a path's non-link text length (total and per region) and punctuation count (total and per node)."""
    non_link_chars = max(sum(len(block.text) - block.link_chars for block in blocks), 1)
    n_punctuation = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        non_link_chars,
        non_link_chars / len({block.region for block in blocks}),
        n_punctuation,
        n_punctuation / len(blocks),
    )


def _fuse_features(features: Iterable[float]) -> float:
    return math.sqrt(math.prod(features))


def _with_ancestors(paths: Iterable[TagPath]) -> set[TagPath]:
    visited = set()
    for path in paths:
        while path and path not in visited:
            visited.add(path)
            path = path.parent
    return visited


def _cumulative_products(paths: list[TagPath], factors: Scores) -> Scores:
    """Return the product of the factors from the root down to each path. Missing factors default to 1."""
    products = {None: 1.0}
    for path in paths:
        products[path] = products[path.parent] * factors.get(path, 1)
    return products


def _compute_priors(paths: list[TagPath], blocks: list[Block]) -> Scores:
    """Compute each path's prior weight for being the core path, using only the markup."""
    exempt_paths = _with_ancestors(path for path in paths if path.declared == "main")
    exempt_paths |= {
        ancestor
        for ancestor in _with_ancestors(path for path in paths if path.declared)
        if ancestor.tag == "form"
    }
    factors = {
        path: _AMBIGUOUS_WEIGHT * (path.mark is BoilerplateHint.DOUBTFUL)
        for path in paths
        if path.mark and path not in exempt_paths
    }

    # Reduce the penalty for a class or id hint that encloses the top-level heading, if there is none elsewhere.
    eligible = _cumulative_products(
        paths,
        {
            path: 0
            for path in factors
            if path.mark in (BoilerplateHint.LANDMARK, BoilerplateHint.MASTHEAD)
        },
    )
    headings = [
        block
        for block in blocks
        if block.path.tag in HEADING_TAGS and eligible[block.path]
    ]
    top_tag, weights = min(
        (heading.path.tag for heading in headings), default=""
    ), _cumulative_products(paths, factors)
    top_headings = [heading for heading in headings if heading.path.tag == top_tag]
    if top_headings and all(weights[heading.path] < 1 for heading in top_headings):
        blocks_by_region = defaultdict(list)
        for block in blocks:
            blocks_by_region[block.region].append(block)
        menu_regions = {
            region
            for region, group in blocks_by_region.items()
            if _is_link_heavy(group)
        }
        heading_ancestors = _with_ancestors(
            heading.path
            for heading in top_headings
            if heading.region not in menu_regions
        )
        factors |= {
            path: max(factors[path], int(top_tag[1]) ** -3)
            for path in heading_ancestors & factors.keys()
        }
        weights = _cumulative_products(paths, factors)

    outside_weight = (
        1
        if _articles_are_teasers([block for block in headings if weights[block.path]])
        else _OUTSIDE_ARTICLE_WEIGHT
    )
    return {
        path: weights[path]
        * (1 if path.in_article and weights[path] == 1 else outside_weight)
        for path in paths
    }


def _articles_are_teasers(headings: list[Block]) -> bool:
    """Return whether the headline is outside the declared articles and all their headings link to other pages."""
    link_flags = [
        heading.link_chars >= len(heading.text)
        for heading in headings
        if heading.path.in_article
    ]
    h1_paths = [heading.path for heading in headings if heading.path.tag == "h1"]
    return (
        bool(link_flags and h1_paths)
        and all(link_flags)
        and not any(path.in_article for path in h1_paths)
    )


class _PathTree:
    """A tree of tag paths, with an upward and a downward damping factor on each edge.

    Region boundaries damp in both directions, and boilerplate hints damp almost to zero. Regions within one article
    and titled sections are not damped. A region that only wraps a code block, table or figure has no downward damping.
    """

    def __init__(
        self,
        paths: list[TagPath],
        text_paths: Iterable[TagPath],
        wrappers: set[TagPath],
    ):
        in_body_text = _cumulative_products(
            paths, {path: 0 for path in paths if path.tag in _EMBEDDED_CONTENT_TAGS}
        )
        body_text_paths = _with_ancestors(filter(in_body_text.get, text_paths))
        self._paths, self._edges = paths, []
        for path in paths[1:]:
            is_within_article = (
                path.parent.in_article
                and path.parent.tag != "main"
                and path.tag != "article"
            )
            is_titled_section = path.tag == "section" and path.label in (
                TITLED,
                "section",
            )
            up_factor = (
                _REGION_DAMPING
                if path.tag in REGION_TAGS
                and not is_within_article
                and not is_titled_section
                else 1
            )
            down_factor = up_factor if path in body_text_paths else 1
            if path.mark and path not in wrappers:
                up_factor = down_factor = _BOILERPLATE_DAMPING
            self._edges.append((path, up_factor, down_factor))

    def smooth(self, feature: Scores) -> Scores:
        """Assign each path the maximum value over all paths, damped by the edges between them.

        Values propagate in two passes: bottom-up, then top-down.
        """
        smoothed = dict.fromkeys(self._paths, 0.0) | feature
        for path, up_factor, _ in reversed(self._edges):
            smoothed[path.parent] = max(
                smoothed[path.parent], smoothed[path] * up_factor
            )
        for path, _, down_factor in self._edges:
            smoothed[path] = max(smoothed[path], smoothed[path.parent] * down_factor)
        return smoothed


def _smooth_along_page(
    blocks: list[Block], scores: Scores, weights: Scores, headline_index: int | None
) -> Iterator[float]:
    """Yield each block's path score, raised to at least ``weight * min(best score before, best score after)``.

    The headline gets the top path's score, so a lead paragraph between the two passes. Link lists stay at 0.
    """
    base_scores = [scores.get(block.path, 0) for block in blocks]
    if headline_index is not None:
        base_scores[headline_index] = max(scores.values())
    prefix_max = accumulate(base_scores, max)
    suffix_max = reversed(list(accumulate(reversed(base_scores), max)))
    for block, score, context_score in zip(
        blocks, base_scores, map(min, prefix_max, suffix_max)
    ):
        yield (
            max(score, context_score * weights[block.path])
            if block.path in scores or block.path.tag in HEADING_TAGS
            else 0
        )


def _find_headline(
    paths: list[TagPath],
    blocks: list[Block],
    prose_paths: Container[TagPath],
    core_path: TagPath,
) -> int | None:
    """Return the block index of the highest-level non-boilerplate heading before the core path, if any.

    A heading separated from the core by a menu qualifies only if it is in a region that encloses the core. A heading
    in a header qualifies only if there is no other candidate and that header is not the page-level one.
    """
    wrappers = _with_ancestors([core_path]) - {paths[0]}
    headline_index = None
    is_past_menu = False
    boilerplate_paths = [path for path in paths if path.mark and path not in wrappers]
    weights = _cumulative_products(
        paths,
        {
            path: (path.mark is BoilerplateHint.MASTHEAD and path.parent in wrappers)
            / 2
            for path in boilerplate_paths
        },
    )
    for index in reversed(
        range(
            next(index for index, block in enumerate(blocks) if block.path is core_path)
        )
    ):
        path, best_path = blocks[index].path, (
            None if headline_index is None else blocks[headline_index].path
        )
        is_past_menu |= path not in prose_paths
        if (
            path.tag in HEADING_TAGS
            and weights[path]
            and (not is_past_menu or path.parent in wrappers and path in prose_paths)
        ):
            if not best_path or (
                path.tag < best_path.tag
                and weights[path] == 1
                and path.in_article >= best_path.in_article
            ):
                headline_index = index
    return headline_index
