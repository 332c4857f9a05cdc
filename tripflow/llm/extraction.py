"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a few tag paths, which contain long, punctuated text. Classifying paths
rather than blocks keeps an article's short paragraphs and drops a sidebar's single long one.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.markup import HEADING_TAGS, BoilerplateKind, ParsedPage, TagPath
from tripflow.llm.texts import apply_text_kernel

# Sentence punctuation of the Latin, Chinese, Japanese, Arabic and Devanagari scripts.
_PUNCTUATION = ".,;:!?。，、；：！？،؛؟।"
# Text structure elements, as opposed to page layout elements.
_TEXT_TAGS = HEADING_TAGS | set(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th"
    " thead tr ul".split()
)
_MAX_LINK_DENSITY = 0.2
_MAX_LINK_SHARE = 0.6
# Score multipliers for containers inside an article or main element, and for those containing the title.
_ARTICLE_WEIGHT = 8
_TITLE_WEIGHT = 2
# Fraction of a page's text above which an element marked as boilerplate is treated as an article wrapper.
_TITLED_WRAPPER_RATIO = 0.5
_UNTITLED_WRAPPER_RATIO = 0.9


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, separator: str = " "
) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, joined by ``separator`` in document order.

    Keeps paths that score at least ``threshold`` times the page's top score. Character references are
    decoded. Null or empty HTML and boilerplate-only pages yield an empty string.
    Rows are processed independently, including duplicates, with no shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(html, threshold, separator)
                for html in html_batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_kernel(extract_batch, "string", "html"))


def extract_page_text(html: str, threshold: float = 0.5, separator: str = " ") -> str:
    """Extract one page's article: compute, smooth and fuse path ratios, then keep paths that meet the threshold."""
    page = ParsedPage(html)
    ratios = _compute_path_ratios(page)
    if not ratios:
        return ""
    containers = _find_containers(page.paths)
    scores = _fuse_ratios(_smooth_ratios(ratios, containers))
    content_paths = {
        path for path, score in zip(ratios, scores) if score >= threshold * scores.max()
    }
    # Headings are too short to meet the threshold alone, so keep those with content at or below their level.
    content_ancestors = _with_ancestors(content_paths) - {page.paths[0]}
    for path in ratios:
        container = containers[path]
        if path.tag in HEADING_TAGS and (
            container in content_ancestors
            or path.tag == "h1"
            and container.parent in content_ancestors
        ):
            content_paths.add(path)
    return separator.join(
        block.text for block in page.blocks if block.path in content_paths
    )


def _compute_path_ratios(page: ParsedPage) -> dict[TagPath, np.ndarray]:
    """Compute non-link text length and punctuation count, total and per block, for each candidate content path."""
    path_stats = defaultdict(lambda: np.zeros(4))
    for path, text, non_link_text in page.blocks:
        path_stats[path] += (
            1,
            len(text),
            len(non_link_text),
            sum(map(non_link_text.count, _PUNCTUATION)),
        )
    boilerplate_paths = _find_boilerplate_paths(
        page.paths, {path: stats[2] for path, stats in path_stats.items()}
    )
    return {
        path: np.array(
            [
                non_link_length,
                punct_count + 1,
                non_link_length / num_blocks,
                (punct_count + 1) / num_blocks,
            ]
        )
        for path, (
            num_blocks,
            total_length,
            non_link_length,
            punct_count,
        ) in path_stats.items()
        if path not in boilerplate_paths
        and (
            path.tag == "h1"
            or total_length - non_link_length <= _MAX_LINK_SHARE * total_length
        )
    }


def _find_boilerplate_paths(
    paths: list[TagPath], lengths: dict[TagPath, float]
) -> set[TagPath]:
    """Return the paths inside elements marked as boilerplate.

    The mark is ignored on a wrapper that contains the title and most of the text, not counting comment
    sections. If the page has no title besides the site's, its article elements are used instead.
    """
    header_paths = _with_descendants(
        {path for path in paths if path.tag == "header" and path.mark}, paths
    )
    title_ancestors = _with_ancestors(
        {
            path
            for path in paths
            if path.tag == "main" or path.tag == "h1" and path not in header_paths
        }
    )
    comment_paths = _with_descendants(
        {path for path in paths if path.mark is BoilerplateKind.COMMENTS}
        - title_ancestors,
        paths,
    )
    wrapper_candidates = title_ancestors or _with_ancestors(
        {path for path in paths if path.tag == "article"} - comment_paths
    )

    subtree_lengths = defaultdict(
        float,
        {path: length for path, length in lengths.items() if path not in comment_paths},
    )
    for path in reversed(paths):
        subtree_lengths[path.parent] += subtree_lengths[path]
    length_threshold = subtree_lengths[paths[0]] * (
        _TITLED_WRAPPER_RATIO if title_ancestors else _UNTITLED_WRAPPER_RATIO
    )
    wrappers = {
        path for path in wrapper_candidates if subtree_lengths[path] > length_threshold
    }
    return _with_descendants({path for path in paths if path.mark} - wrappers, paths)


def _find_containers(paths: list[TagPath]) -> dict[TagPath, TagPath]:
    """Map each path to its nearest layout element.

    A table cell with paragraphs counts as one; an unnamed section or div inside an article does not.
    """
    paragraph_parents = {path.parent for path in paths if path.tag == "p"}
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        is_text = path.tag in _TEXT_TAGS and not (
            path.tag == "td" and path in paragraph_parents
        )
        is_article_section = (
            path.parent.in_article
            and (path.tag == "section" or path.tag == "div")
            and not path.names
        )
        containers[path] = (
            containers[path.parent] if is_text or is_article_section else path
        )
    return containers


def _smooth_ratios(
    ratios: dict[TagPath, np.ndarray], containers: dict[TagPath, TagPath]
) -> np.ndarray:
    """Replace each path's ratios with its container's weighted total plus a fraction of its neighbours' totals.

    Neighbours are the parent and child containers, and within an article also the sibling containers.
    """
    container_totals = defaultdict(float)
    child_totals = defaultdict(float)
    title_containers = {containers[path] for path in ratios if path.tag == "h1"}
    for path, values in ratios.items():
        weight = (_ARTICLE_WEIGHT if path.in_article else 1) * (
            _TITLE_WEIGHT if containers[path] in title_containers else 1
        )
        container_totals[containers[path]] += weight * values
    for container, values in container_totals.items():
        child_totals[containers.get(container.parent)] += values

    def smooth_container(container: TagPath) -> np.ndarray:
        parent = containers.get(container.parent)
        sibling_totals = (
            child_totals[parent] - container_totals[container]
            if parent and parent.in_article
            else 0
        )
        return container_totals[container] + _MAX_LINK_DENSITY * (
            child_totals[container] + container_totals.get(parent, 0) + sibling_totals
        )

    return np.array([smooth_container(containers[path]) for path in ratios])


def _fuse_ratios(ratios: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each row, so a high score requires both length and punctuation."""
    return ratios.prod(axis=1) ** (1 / ratios.shape[1])


def _with_descendants(roots: set[TagPath], paths: list[TagPath]) -> set[TagPath]:
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _with_ancestors(paths: set[TagPath]) -> set[TagPath]:
    visited = set()
    for path in paths:
        while path and path not in visited:
            visited.add(path)
            path = path.parent
    return visited
