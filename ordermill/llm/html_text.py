"""Main content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, weighted to penalize links. The element with the
highest sum of child densities is the core of the article. The minimum density on the path from the
body to the core sets the threshold for including other parts of the page.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import dropwhile, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import text_or_empty, with_batch_columns
from ordermill.llm.html_tree import INLINE_TAGS, Element, parse_page

_WHITE_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that make up body text and are never an article on their own.
_TEXT_BLOCKS = _HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
# Subtrees outside the core must reach this fraction of its density sum, which excludes isolated notices.
_MIN_CORE_RATIO = 0.2
# Relax the threshold: on a page that is nearly all article, half of the subtrees are less dense than the body.
_PATH_DENSITY_RATIO = 0.5
_POST_TAGS = frozenset("div li section article blockquote".split())
_MAX_BYLINE_CHARS = 60


@dataclass(slots=True)
class DensityStats:
    """Counts and densities for a subtree. ``peak`` is its container element with the highest ``child_sum``."""

    own_chars: int
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    holds_article: bool = False
    holds_title: bool = False
    is_dropped: bool = False
    density: float = 0.0
    child_sum: float = 0.0
    peak: Element | None = None


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's article text as ``text`` and its length in code points as ``n_chars``, without a shuffle.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space, and
    the trimmed blocks are joined with newlines; ``<br>`` also ends a block. Scripts, styles, hidden
    elements, link lists and anything marked up as boilerplate or comments are removed.

    Null or empty HTML and pages without article text yield an empty string. Malformed markup is parsed
    on a best-effort basis, at any length or depth. If subtrees tie on density sum, the first is the core.
    Duplicate rows are preserved.
    """

    def extract_batch(batch: pa.Array) -> dict:
        return {"text": [extract_article_text(html) for html in batch.to_pylist()]}

    extracted = with_batch_columns(
        pages, text_or_empty(html_col), extract_batch, "text string"
    )
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements = parse_page(html)
    stats_map = compute_densities(elements)
    blocks = _iter_text_blocks(
        elements[0], _select_content_roots(elements[0], stats_map), stats_map
    )
    return "\n".join(
        _WHITE_SPACE.sub(" ", block).strip(" ")
        for block in blocks
        if block and not block.isspace()
    )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that is large for link-free text and 0 for link-only text."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    clamped_link_chars = max(link_chars, 1)
    log_base = math.log(
        chars / (chars - link_chars) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / clamped_link_chars * tags / max(link_tags, 1), log_base)
    )


def compute_densities(elements: list[Element]) -> dict[Element, DensityStats]:
    """Compute density stats for every element, bottom-up. Boilerplate counts as link text, so its density is 0."""
    stats_map = _compute_subtree_counts(elements)
    link_ratio = stats_map[elements[0]].link_chars / max(
        stats_map[elements[0]].chars, 1
    )
    for element in reversed(elements):
        stats = stats_map[element]
        if stats.chars == stats.link_chars:
            continue
        stats.density = composite_density(
            stats.chars, stats.tags, stats.link_chars, stats.link_tags, link_ratio
        )
        # Treat the element's direct text as one additional child.
        stats.child_sum += composite_density(stats.own_chars, 1, 0, 0, link_ratio)
        if element.tag not in INLINE_TAGS and element.tag not in _TEXT_BLOCKS:
            stats.peak = _pick_higher_scoring(element, stats.peak, stats_map)
        if element.parent:
            parent_stats = stats_map[element.parent]
            parent_stats.child_sum += stats.density
            parent_stats.peak = _pick_higher_scoring(
                stats.peak, parent_stats.peak, stats_map
            )
    return stats_map


def _compute_subtree_counts(elements: list[Element]) -> dict[Element, DensityStats]:
    stats_map = {
        element: DensityStats(
            sum(
                [
                    len(child.strip())
                    for child in element.children
                    if isinstance(child, str)
                ]
            )
        )
        for element in elements
    }
    page_chars = sum(stats.own_chars for stats in stats_map.values())
    has_landmark = any(
        element.is_article or element.tag in ("main", "h1") for element in elements
    )
    after_title = dropwhile(lambda element: element.tag != "h1", elements)
    after_content_start = set(
        dropwhile(lambda element: element.tag != "p", after_title)
    )
    for element in reversed(elements):
        stats = stats_map[element]
        stats.chars += stats.own_chars
        stats.holds_article |= element.is_article or element.tag == "main"
        stats.holds_title |= element.tag == "h1"
        if element.is_furniture:
            stats.is_dropped = not _wraps_article(
                element, stats, stats.chars / max(page_chars, 1), has_landmark
            )
        elif (
            stats.tags >= 6 and element in after_content_start and not stats.holds_title
        ):
            stats.is_dropped = _is_comment_thread(element, stats_map)
        if element.in_link or stats.is_dropped:
            stats.link_chars, stats.link_tags = stats.chars, stats.tags
        if element.parent:
            parent_stats = stats_map[element.parent]
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_chars += stats.link_chars
            parent_stats.link_tags += stats.link_tags + (
                element.in_link or stats.is_dropped
            )
            parent_stats.holds_article |= stats.holds_article
            parent_stats.holds_title |= stats.holds_title
    return stats_map


def _wraps_article(
    element: Element, stats: DensityStats, page_fraction: float, has_landmark: bool
) -> bool:
    """Return whether apparent boilerplate, such as a form or a "with-sidebar" class, actually wraps the article."""
    if (
        element.tag in ("nav", "aside", "footer")
        or element.is_comment
        and not stats.holds_title
    ):
        return False
    if element.is_article and stats.holds_title:
        return True
    return (
        page_fraction > 0.5 and (stats.holds_article or stats.holds_title)
        if has_landmark
        else page_fraction > 0.9
    )


def _is_comment_thread(
    element: Element, stats_map: dict[Element, DensityStats]
) -> bool:
    """Whether an element is unmarked comments: posts of one build, each with a short byline that stands out.

    Within an article such a run is more likely questions and answers, and stays.
    """

    def get_signature(post: Element) -> tuple[str, str] | None:
        parts = [
            part
            for part in post.children
            if isinstance(part, Element) and stats_map[part].chars
        ]
        if (
            post.tag not in _POST_TAGS
            or len(parts) < 2
            or any(part.tag in _HEADINGS for part in parts)
        ):
            return None
        first, second = parts[:2]
        is_distinct = first.tag != second.tag or stats_map[first].link_chars > 0
        return (
            (first.tag, second.tag)
            if is_distinct and stats_map[first].chars <= _MAX_BYLINE_CHARS
            else None
        )

    children = [child for child in element.children if isinstance(child, Element)]
    posts = [
        (signature, stats_map[child].chars)
        for child in children
        if (signature := get_signature(child))
    ]
    if (
        len(posts) < 2
        or len(dict(posts)) > 1
        or sum(chars for _, chars in posts) < 0.7 * stats_map[element].chars
    ):
        return False
    return not any(
        ancestor.is_article for ancestor in _iter_self_and_ancestors(element)
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _pick_higher_scoring(
    first: Element | None,
    second: Element | None,
    stats_map: dict[Element, DensityStats],
) -> Element | None:
    if first and second:
        return (
            first
            if stats_map[first].child_sum >= stats_map[second].child_sum
            else second
        )
    return first or second


def _select_content_roots(
    body: Element, stats_map: dict[Element, DensityStats]
) -> set[Element]:
    """Return the roots of the subtrees that make up the article."""
    core = stats_map[body].peak
    if not core:
        return set()
    path = list(_iter_self_and_ancestors(core))
    threshold = _PATH_DENSITY_RATIO * min(
        stats_map[element].density for element in path
    )
    min_child_sum = _MIN_CORE_RATIO * stats_map[core].child_sum

    # If the core is inside an article element, select that whole element, including its short sections.
    article = next((element for element in path if element.is_article), None)
    roots = {article or core}
    for node, parent in pairwise(_iter_self_and_ancestors(article or core)):
        for sibling in parent.children:
            if (
                isinstance(sibling, str)
                or sibling is node
                or article
                and not stats_map[sibling].holds_article
            ):
                continue
            stats = stats_map[sibling]
            if not article and _is_continuation(sibling, node):
                roots.add(sibling)
            elif (
                stats.density >= threshold
                and stats_map[stats.peak or sibling].child_sum >= min_child_sum
            ):
                roots.add(
                    sibling
                    if stats.link_chars == 0 or sibling.is_article
                    else stats.peak or sibling
                )
    return roots


def _is_continuation(element: Element, sibling: Element) -> bool:
    """Return whether an element belongs with its sibling's content, as a title, body text or a matching section."""
    same_tag_and_class = (element.tag, element.style_class) == (
        sibling.tag,
        sibling.style_class,
    )
    is_section = same_tag_and_class and (
        element.tag == "section" or bool(element.style_class)
    )
    return (
        element.tag == "h1"
        or is_section
        or element.tag in _TEXT_BLOCKS
        and element.parent.tag != "body"
    )


def _iter_text_blocks(
    body: Element, roots: set[Element], stats_map: dict[Element, DensityStats]
) -> Iterator[str]:
    """Yield the text of the selected subtrees in document order, split at block boundaries."""
    parts, stack = [], [(body, False)]
    while stack:
        node, is_selected = stack.pop()
        if node is None:
            yield "".join(parts)
            parts = []
        elif isinstance(node, str):
            if is_selected:
                parts.append(node)
        else:
            boundary = [] if node.tag in INLINE_TAGS else [(None, False)]
            children = (
                []
                if stats_map[node].is_dropped or _is_menu(node, stats_map[node])
                else node.children
            )
            is_selected = is_selected or node in roots
            stack += [
                *boundary,
                *[(child, is_selected) for child in reversed(children)],
                *boundary,
            ]


def _is_menu(element: Element, stats: DensityStats) -> bool:
    """Return whether an element is a container with multiple links and no other text."""
    is_text_element = (
        element.tag in INLINE_TAGS
        or element.tag in _HEADINGS
        or element.tag in ("p", "li", "td", "tr")
    )
    return (
        not is_text_element and stats.link_tags >= 2 and stats.chars == stats.link_chars
    )
