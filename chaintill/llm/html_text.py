"""Extract the main text of web pages using text-to-tag ratios.

See Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010. Per-line text-to-tag
ratios are smoothed with a Gaussian kernel, and a threshold found by clustering separates content
from boilerplate. Link text, and text that the page itself marks as menus, adverts, comments and
the like, counts as markup. The highest-scoring content region is then expanded to its enclosing
element to retain the article's title and short paragraphs. Unless the page marks that element as
an article, all sibling content regions are kept too.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chaintill.llm.html_lines import HEADING_TAGS, Element, Line, PageParser

# Score multiplier, applied once if an element is an article and once if it contains the page title.
_HINT_WEIGHT = 4
# Maximum number of lines by which the title may precede the content element.
_MAX_TITLE_DISTANCE = 3


def extract_main_text(
    pages: DataFrame, html_column: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add a `text` column with each page's article blocks in order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    `smoothing` is the Gaussian's standard deviation in lines. Each page is parsed in full and
    independently, even if malformed. Null, empty or boilerplate-only pages yield an empty string.
    Other columns pass through, but an existing `text` column is overwritten.
    """

    @arrow_udf("string")
    def extract_batch(htmls: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(html.as_py() or "", smoothing).encode() for html in htmls
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_batch(html_column))


def extract_page_text(html: str, smoothing: float = 1.0) -> str:
    page = PageParser(html)
    lines = page.lines
    lengths = np.array([len(line.text) for line in lines], int)
    is_title = np.array([line.block.tag == "h1" for line in lines], bool)
    eligible = ~_boilerplate_mask(page.furniture, lengths, is_title)
    non_link_chars = eligible * np.maximum(lengths - [line.linked for line in lines], 0)
    if not non_link_chars.any():
        return ""

    ratios = np.log1p(non_link_chars / [max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(ratios, smoothing)
    # Smoothing also boosts boilerplate next to an article, so cap scores using the raw ratio.
    scores = np.minimum(smoothed, 2 * ratios)
    threshold = content_threshold(scores[non_link_chars > 0])
    is_content = scores >= threshold
    selected = _expand_content_region(
        lines, is_content * non_link_chars, ratios >= threshold, is_title & eligible
    )
    # A paragraph or heading may be a single link; elsewhere, consecutive links indicate a menu.
    is_link = (2 * non_link_chars < lengths) & [
        line.block.tag not in HEADING_TAGS | {"p"} for line in lines
    ]
    is_menu = is_link & (
        np.r_[False, is_link[:-1]] | np.r_[is_link[1:], False] | (non_link_chars == 0)
    )
    return "\n\n".join(
        lines[i].text for i in np.flatnonzero(selected & eligible & ~is_menu)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, padding both ends with the edge values."""
    radius = int(np.ceil(3 * sigma))
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, radius, "edge"), kernel / kernel.sum(), "valid")


def content_threshold(ratios: np.ndarray) -> float:
    """Return the k-means (k=2) decision boundary, with the non-content centroid fixed at zero.

    Fixing the centroid avoids splitting a page that contains only content.
    """
    threshold = 0.0
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _boilerplate_mask(
    boilerplate: list[Element], lengths: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Flag lines inside boilerplate elements. Whole-page wrappers are exempt regardless of name."""
    cum_chars = np.r_[0, lengths.cumsum()]
    cum_titles = np.r_[0, is_title.cumsum()]
    depth_deltas = np.zeros(len(lengths) + 1, int)
    for element in boilerplate:
        start, end = element.first_line, element.end_line
        has_most_text = 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
        has_title = cum_titles[end] > cum_titles[start]
        if not (
            element.tag in ("article", "div", "form", "section")
            and has_most_text
            and has_title
        ):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _expand_content_region(
    lines: list[Line],
    content_chars: np.ndarray,
    is_dense: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Return a line mask for the top-scoring element, its siblings with content, and its title.

    Regions that are siblings only when wrappers are ignored must contain an `is_dense` line, one
    that meets the threshold before smoothing.
    """
    chars_by_element = Counter()
    for i in np.flatnonzero(content_chars):
        chars_by_element[
            lines[i].block.article or lines[i].block.container
        ] += content_chars[i]
    cum_titles = np.r_[0, is_title.cumsum()]

    def has_title(element: Element) -> bool:
        return bool(cum_titles[element.end_line] > cum_titles[element.first_line])

    def score_element(element: Element) -> int:
        return chars_by_element[element] * _HINT_WEIGHT ** (
            (element.tag == "article") + has_title(element)
        )

    best = max(chars_by_element, key=score_element)
    selected = np.zeros(len(lines), bool)
    if best.tag == "body":
        first, last = np.flatnonzero(content_chars)[[0, -1]]
        selected[first : last + 1] = True
    elif best.tag == "article":
        # Exclude nested articles, which are comments on the outer article.
        selected[:] = [line.block.article is best for line in lines]
    else:
        cum_content = np.r_[0, content_chars.cumsum()]
        parent = _find_content_parent(best, cum_content)
        for element in chars_by_element:
            span = slice(element.first_line, element.end_line)
            is_wrapped_sibling = (
                _find_content_parent(element, cum_content) is parent
                and is_dense[span].any()
            )
            if element.parent is best.parent or is_wrapped_sibling:
                selected[span] = True
        if parent:
            # Paragraphs and headings may appear between regions without their own container.
            is_standalone = np.array(
                [line.block.container is parent.container for line in lines]
            )
            is_standalone[: parent.first_line] = is_standalone[parent.end_line :] = (
                False
            )
            first, last = np.flatnonzero(
                selected | (is_standalone & (content_chars > 0))
            )[[0, -1]]
            selected[first : last + 1] |= (is_standalone | is_title)[first : last + 1]
    if not (selected & is_title)[: best.end_line].any():
        title_span = slice(
            max(selected.argmax() - _MAX_TITLE_DISTANCE, 0), selected.argmax()
        )
        selected[title_span] = is_title[title_span]
    return selected


def _find_content_parent(element: Element, cum_content: np.ndarray) -> Element | None:
    """Return the element's nearest ancestor, skipping wrappers that contain no other content."""

    def count_content_chars(node: Element) -> int:
        return cum_content[node.end_line] - cum_content[node.first_line]

    parent = element.parent
    while parent and count_content_chars(parent) == count_content_chars(element):
        parent = parent.parent
    return parent
