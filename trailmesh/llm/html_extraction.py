"""Extract the main text of web pages using tag-path ratios (based on Wu et al., CIKM 2013)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from trailmesh.llm.batches import with_computed_columns
from trailmesh.llm.columns import null_to_empty
from trailmesh.llm.html_blocks import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    TagPath,
    parse_blocks,
)

# Sentence punctuation in the Latin, Chinese, Japanese, Arabic and Devanagari scripts.
PUNCTUATION = ".,;:!?。，、！？،؟।"
# Decay factors for a ratio propagated to a container from its parent container or from the body, respectively.
INNER_BOX, OUTER_BOX = 0.75, 0.25
# Penalty factors for paths outside the article or the headline's container, when the page marks them up.
OUTSIDE_ARTICLE, AWAY_FROM_HEADLINE = 0.02, 0.3
MAX_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame, threshold: float = 0.6, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, replacing existing columns with those names.

    Each page is parsed in full and independently, in linear time; see `main_text`. Null, empty and
    boilerplate-only pages produce empty text. Every row is returned, including duplicates, and no
    shuffle is needed.
    """

    def extract(markup: pa.Array) -> dict:
        texts = [main_text(page, threshold) for page in markup.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_computed_columns(
        pages, null_to_empty(html), "text string, n_chars long", extract
    )


def main_text(page: str, threshold: float = 0.6) -> str:
    """Return a page's content blocks, one per line, with HTML entities decoded and whitespace collapsed.

    Text length and punctuation are aggregated per tag path. Both ratios are smoothed over related
    paths, so that an article's headings and lists inherit the ratios of its paragraphs, and their
    geometric mean is the path's score. Paths scoring at least `threshold` times the best score count as
    content, as does a headline whose container encloses the best path. Paths that are marked up as
    boilerplate or contain mostly links are not scored.
    """
    blocks, paths = parse_blocks(page)
    blocks = _drop_link_lists(_drop_boilerplate(blocks, paths))
    if not blocks:
        return ""
    node_counts = Counter()
    char_counts = Counter()
    punctuation_counts = Counter()
    for path, text, link_chars in blocks:
        node_counts[path] += 1
        char_counts[path] += len(text) - link_chars
        punctuation_counts[path] += sum(map(text.count, PUNCTUATION))

    containers = _find_containers(paths)
    h1_containers = {containers[path] for path in node_counts if path.tag == "h1"}
    weights = _compute_markup_weights(list(node_counts), paths, h1_containers)
    # Dividing by the square root of the node count balances a path's total against its mean per node.
    length_ratios, punctuation_ratios = (
        _smooth_ratios(
            {
                path: weights[path] * (counts[path] + 1) / math.sqrt(node_counts[path])
                for path in node_counts
            },
            containers,
            h1_containers,
        )
        for counts in (char_counts, punctuation_counts)
    )
    scores = {
        path: math.sqrt(length_ratios[path] * punctuation_ratios[path])
        for path in node_counts
    }
    best_path = max(scores, key=scores.get)
    ancestors = set(_iter_path_to_root(best_path))
    content_paths = {
        path for path in node_counts if scores[path] >= threshold * scores[best_path]
    }
    content_paths |= {
        path
        for path in node_counts
        if path.tag == "h1" and containers[path] in ancestors
    }
    return "\n".join(block.text for block in blocks if block.path in content_paths)


def _iter_path_to_root(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _drop_boilerplate(blocks: list[Block], paths: list[TagPath]) -> list[Block]:
    """Drop blocks inside boilerplate elements.

    A container that encloses the main element, or a headline and most of the text, is treated as a page
    wrapper and kept regardless of its class, id or role.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.path] += len(block.text)
    landmarks = {path: {path.tag} & {"main", "h1"} for path in paths}
    for path in reversed(paths[1:]):
        char_counts[path.parent] += char_counts[path]
        landmarks[path.parent] |= landmarks[path]
    dropped_paths = set()
    for path in paths[1:]:
        is_wrapper = (
            "main" in landmarks[path]
            or "h1" in landmarks[path]
            and 2 * char_counts[path] > char_counts[paths[0]]
        )
        if (
            path.parent in dropped_paths
            or path.furniture
            and (path.tag in (*BOILERPLATE_TAGS, "header") or not is_wrapper)
        ):
            dropped_paths.add(path)
    return [block for block in blocks if block.path not in dropped_paths]


def _drop_link_lists(blocks: list[Block]) -> list[Block]:
    excess_link_chars = Counter()
    for path, text, link_chars in blocks:
        excess_link_chars[path] += (
            link_chars - MAX_LINK_DENSITY * sum(map(str.isalnum, text))
            if link_chars
            else -len(text)
        )
    return [
        b
        for b in blocks
        if excess_link_chars[b.path] <= 0
        or b.path.in_article
        and b.path.tag in HEADING_TAGS
    ]


def _compute_markup_weights(
    text_paths: list[TagPath], paths: list[TagPath], h1_containers: set[TagPath]
) -> dict[TagPath, float]:
    """Return a weight for each path with text, based on where the semantic markup locates the article."""
    article_paths = {path for path in text_paths if path.in_article} or {
        path for path in text_paths if path.in_main
    }
    near_headline = set(h1_containers)
    for path in paths:
        if path.parent in near_headline:
            near_headline.add(path)
    # An article element without the page's headline may only be a teaser.
    if (
        article_paths
        and paths[0] not in h1_containers
        and all(path.tag != "h1" for path in article_paths)
    ):
        article_paths |= near_headline
    return {
        path: (OUTSIDE_ARTICLE if article_paths and path not in article_paths else 1.0)
        * (AWAY_FROM_HEADLINE if h1_containers and path not in near_headline else 1.0)
        for path in text_paths
    }


def _is_text_element(path: TagPath) -> bool:
    """Check whether a path represents text elements rather than layout containers."""
    if path.parent.in_article:
        return path.tag != "article"
    children = path.children.values()
    has_single_block = (
        all(child.tag in PROSE_TAGS for child in children)
        and sum(c.elements for c in children) <= path.elements
    )
    if path.tag == "td":
        return has_single_block
    return (
        path.tag in PROSE_TAGS
        or has_single_block
        and (path.elements > 1 or path.depth > 1 and not path.classes)
    )


def _find_containers(paths: list[TagPath]) -> dict[TagPath, TagPath]:
    """Map each path to its nearest enclosing container. Containers map to themselves."""
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        containers[path] = containers[path.parent] if _is_text_element(path) else path
    return containers


def _smooth_ratios(
    ratios: dict[TagPath, float],
    containers: dict[TagPath, TagPath],
    h1_containers: set[TagPath],
) -> dict:
    """Propagate ratios up from text elements to their containers, then down, decaying at each nested container.

    A nested container also propagates its ratio up if its parent is in `h1_containers`.
    """
    smoothed = dict.fromkeys(containers, 0.0) | ratios
    paths = list(containers)[1:]
    for path in reversed(paths):
        decay = (
            1.0
            if containers[path] is not path
            else INNER_BOX * (path.depth > 1 and path.parent in h1_containers)
        )
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
    for path in paths:
        decay = (
            1.0
            if containers[path] is not path
            else INNER_BOX if path.depth > 1 else OUTER_BOX
        )
        smoothed[path] = max(smoothed[path], decay * smoothed[path.parent])
    return smoothed
