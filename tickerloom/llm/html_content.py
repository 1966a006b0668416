"""Select a page's main text using its markup and the number of pages on the same host that repeat each block.

Repetition cannot detect ads, menus and comments that differ on every page, so elements that the markup identifies as
boilerplate are also removed, along with everything outside the element with the most unique text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from tickerloom.llm.html_blocks import (
    ARTICLE,
    POSSIBLE_BOILERPLATE,
    FURNITURE,
    HEADER,
    HEADING,
    MAIN,
    OTHER,
    Page,
    Region,
)

# Minimum fraction of a block that must be repeated (or link text) for the whole block to count as such.
MIN_COVERAGE_RATIO = 0.8
# An article element without a heading is the main content if it exceeds this fraction of the page's unique text.
MIN_ARTICLE_RATIO = 0.25
# A block with at least this many characters of unique text is treated as article text rather than navigation.
MIN_PARAGRAPH_LENGTH = 100
# Elements that contain only part of an article, regardless of their size.
CONTENT_PART_TAGS = set("blockquote dl li ol p pre section table tbody tr ul".split())
# Elements that may wrap the article, regardless of their CSS classes.
WRAPPER_TAGS = {"article", "div", "form", "main", "section"}


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a repeat (a whole block, or at least ``tokens`` tags and words) as host boilerplate.

    Outside the page's main paragraphs, a repeat only has to occur on ``pages`` distinct pages. Articles get reprinted
    and quoted, so within those paragraphs it must also occur on a ``share`` of all pages, and within an article element
    on nearly all of them (``article_share``). Shares are evaluated for both the host and the page's section; in the
    section, the repeat must also occur on at least ``article_pages`` pages.
    """

    tokens: int = 10
    pages: int = 2
    share: float = 0.25
    article_pages: int = 5
    article_share: float = 0.9


def _region_mask(regions: list[Region], num_blocks: int) -> list[bool]:
    """Return a mask indicating which of the ``num_blocks`` blocks fall inside any region."""
    depth_deltas = [0] * (num_blocks + 1)
    for region in regions:
        depth_deltas[region.start] += 1
        depth_deltas[region.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


class _RegionSums:
    """Prefix sums of per-block values, used to compute the total for a region."""

    def __init__(self, values: list[int]):
        self._before = [0, *accumulate(values)]
        self.whole = self._before[-1]

    def of(self, region: Region) -> int:
        return self._before[region.end] - self._before[region.start]


def _filter_regions_by_kind(page: Page, *kinds: str) -> list[Region]:
    return [region for region in page.regions if region.kind in kinds]


def _find_boilerplate_regions(
    page: Page, unique_text_sums: _RegionSums
) -> list[Region]:
    """Return the regions marked up as boilerplate, excluding article headers and elements that wrap the article."""
    num_blocks = len(page.blocks)
    in_article = _region_mask(_filter_regions_by_kind(page, ARTICLE, MAIN), num_blocks)
    heading_or_main_sums = _RegionSums(
        _region_mask(_filter_regions_by_kind(page, HEADING, MAIN), num_blocks)
    )
    heading_sums, article_sums = (
        _RegionSums(_region_mask(_filter_regions_by_kind(page, kind), num_blocks))
        for kind in (HEADING, ARTICLE)
    )
    main_article = next(
        (
            article
            for article in _filter_regions_by_kind(page, ARTICLE)
            if heading_sums.of(article) == heading_sums.whole > 0
        ),
        None,
    )

    def is_wrapper(region: Region) -> bool:
        if (
            main_article
            and region.name in WRAPPER_TAGS
            and region.start <= main_article.start
            and main_article.end <= region.end
        ):
            return True
        has_main_content = heading_or_main_sums.of(region) or (
            region.name == "form" and article_sums.of(region)
        )
        return (
            bool(has_main_content)
            and 2 * unique_text_sums.of(region) > unique_text_sums.whole
        )

    headers = [
        region
        for region in _filter_regions_by_kind(page, HEADER)
        if not in_article[region.start]
    ]
    return [
        region
        for region in _filter_regions_by_kind(page, FURNITURE, POSSIBLE_BOILERPLATE)
        + headers
        if not is_wrapper(region)
    ]


def _find_densest_region(regions: list[Region], text_sums: _RegionSums) -> Region:
    """Return the region with the most text outside its nested regions. ``regions`` must be ordered innermost first."""
    stack: list[Region] = []
    direct_text_sizes = []
    for region in regions:
        direct_text_sizes.append(text_sums.of(region))
        while stack and stack[-1].start >= region.start:
            direct_text_sizes[-1] -= text_sums.of(stack.pop())
        stack.append(region)
    return regions[direct_text_sizes.index(max(direct_text_sizes))]


def _find_content_regions(
    page: Page, text_sums: _RegionSums, heading_sums: _RegionSums
) -> tuple[Region, Region]:
    """Return the element containing the main paragraphs and the enclosing element to extract text from.

    Both are the highest-scoring article element, if one qualifies. Otherwise the first is the densest element, and the
    second is the smallest enclosing one that includes the page's heading or, if there is none, two thirds of the text.
    """
    best_article = max(
        _filter_regions_by_kind(page, ARTICLE),
        key=lambda region: (heading_sums.of(region) > 0, text_sums.of(region)),
        default=None,
    )
    if best_article and (
        heading_sums.of(best_article)
        or text_sums.of(best_article) > MIN_ARTICLE_RATIO * text_sums.whole
    ):
        return best_article, best_article

    containers = [
        region
        for region in page.regions
        if region.end - region.start > 1 and region.name not in CONTENT_PART_TAGS
    ]
    containers.append(Region("html", OTHER, 0, len(page.blocks)))
    core = _find_densest_region(containers, text_sums)
    return core, next(
        region
        for region in containers
        if region.start <= core.start and region.end >= core.end
        if region.kind == MAIN
        or (
            heading_sums.of(region)
            if heading_sums.whole
            else 3 * text_sums.of(region) >= 2 * text_sums.whole
        )
    )


class _BlockSelection(NamedTuple):
    """Indices of the selected ``blocks``, a mask of page-specific ``headings``, and whether markup identifies the content."""

    blocks: list[int]
    headings: list[bool]
    is_marked: bool


def _select_blocks(
    page: Page,
    supports: Sequence[list[int]],
    page_counts: Sequence[int],
    thresholds: TemplateThresholds,
) -> _BlockSelection:
    (host_support, section_support), (host_pages, section_pages), num_blocks = (
        supports,
        page_counts,
        len(page.blocks),
    )
    # Weight text that occurs on n pages by 1/n, so an article that is reprinted in full can still be found.
    weights = [
        1 + (len(block.text) - block.linked) // support
        for block, support in zip(page.blocks, host_support)
    ]
    boilerplate_regions = _find_boilerplate_regions(page, _RegionSums(weights))
    boilerplate_mask = _region_mask(boilerplate_regions, num_blocks)
    weights = [
        0 if is_boilerplate else weight
        for weight, is_boilerplate in zip(weights, boilerplate_mask)
    ]
    core_threshold = max(thresholds.pages, thresholds.share * host_pages)
    heading_mask = _region_mask(_filter_regions_by_kind(page, HEADING), num_blocks)
    heading_mask = [
        is_heading and not is_boilerplate and support < core_threshold
        for is_heading, is_boilerplate, support in zip(
            heading_mask, boilerplate_mask, host_support
        )
    ]
    core, content = _find_content_regions(
        page, _RegionSums(weights), _RegionSums(heading_mask)
    )
    is_marked = content.kind in (ARTICLE, MAIN)
    body = content if is_marked else core

    def belongs_to_article(region: Region) -> bool:
        is_inside = (
            body.name not in ("html", "body")
            and body.start <= region.start
            and region.end <= body.end
        )
        if region.kind != POSSIBLE_BOILERPLATE or not is_inside:
            return False
        blocks = page.blocks[region.start : region.end]
        unique_blocks = [
            block
            for block, support in zip(blocks, host_support[region.start : region.end])
            if support < thresholds.pages
        ]
        return 2 * sum(len(block.text) - block.linked for block in unique_blocks) > sum(
            len(block.text) for block in blocks
        )

    def is_content_block(index: int) -> bool:
        block = page.blocks[index]
        share = (
            thresholds.article_share if content.kind == ARTICLE else thresholds.share
        )
        if section_support[index] >= max(
            thresholds.article_pages, share * section_pages
        ):
            return False
        if content.kind == ARTICLE:
            return host_support[index] < max(
                thresholds.article_pages, share * host_pages
            )
        limit = (
            core_threshold
            if heading_mask[index] or core.start <= index < core.end
            else thresholds.pages
        )
        return host_support[index] < limit and (
            heading_mask[index] or block.linked < MIN_COVERAGE_RATIO * len(block.text)
        )

    boilerplate_mask = _region_mask(
        [region for region in boilerplate_regions if not belongs_to_article(region)],
        num_blocks,
    )
    selected_indices = [
        index
        for index in range(content.start, content.end)
        if not boilerplate_mask[index] and is_content_block(index)
    ]
    return _BlockSelection(selected_indices, heading_mask, is_marked)


def _select_blocks_standalone(page: Page) -> _BlockSelection:
    return _select_blocks(
        page, [[1] * len(page.blocks)] * 2, (1, 1), TemplateThresholds()
    )


def dedup_key_texts(page: Page) -> list[str]:
    """Return the texts used to deduplicate pages: only the content blocks if markup identifies them, else all blocks."""
    selection = _select_blocks_standalone(page)
    return [
        page.blocks[index].text
        for index in (
            selection.blocks if selection.is_marked else range(len(page.blocks))
        )
    ]


def select_main_text(
    page: Page,
    supports: Sequence[list[int]],
    page_counts: Sequence[int],
    thresholds: TemplateThresholds,
) -> str:
    """Return the text of the selected blocks, one per line.

    For the host and the section, ``supports`` holds the number of distinct pages containing each block, and
    ``page_counts`` holds the total number of distinct pages.

    If removing repeats drops at least half of the text and leaves nothing resembling an article, the repeats are
    assumed to be the article and the page one of its near-duplicates. These are then counted as a single page.
    """

    def text_length(indices: list[int]) -> int:
        return sum(len(page.blocks[index].text) for index in indices)

    selection = _select_blocks(page, supports, page_counts, thresholds)
    if max(supports[0], default=1) > 1 and not any(
        selection.headings[index] for index in selection.blocks
    ):
        standalone = _select_blocks_standalone(page)
        has_paragraph = any(
            text_length([index]) >= MIN_PARAGRAPH_LENGTH for index in selection.blocks
        )
        if (
            standalone.blocks
            and 2 * text_length(selection.blocks) <= text_length(standalone.blocks)
            and (standalone.is_marked or not has_paragraph)
        ):
            longest_dropped = max(
                set(standalone.blocks) - set(selection.blocks),
                key=lambda index: (text_length([index]), -index),
            )
            normalized_supports = [
                [max(num_pages // support[longest_dropped], 1) for num_pages in support]
                for support in supports
            ]
            selection = _select_blocks(
                page, normalized_supports, page_counts, thresholds
            )
    return "\n".join(page.blocks[index].text for index in selection.blocks)
