"""Main content extraction from web pages, using a minimum cut over text blocks.

A classifier scores each block with the log-odds of being content, based on its text and its position
in the DOM. The scores become edge capacities to the source (content) or the sink (boilerplate).
Smoothness edges, weighted by proximity in the tree, penalize giving neighbouring blocks different
labels. Pages are independent, so the job runs in a single pass without a shuffle.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from offerloom.llm.arrays import fit_logistic
from offerloom.llm.columns import draw, is_sampled, text_bytes
from offerloom.llm.min_cut import find_source_side
from offerloom.llm.page_blocks import Block, Page
from offerloom.llm.page_roles import (
    ADVERT_CAPTION,
    AUXILIARY_CAPTION,
    ARTICLE,
    FURNITURE,
    BOILERPLATE_TAGS,
    HEADER,
    HEADINGS,
    MAIN,
    PLAIN,
    WIDGET,
)
from offerloom.session import ensure_parallelism

# Prior weight of each block feature, before any training.
PRIOR_WEIGHTS = {
    "bias": -2.0,
    "log_words": 0.7,
    "link_share": -3.0,
    "ends_sentence": 0.8,
    "is_heading": 1.0,
    "is_paragraph": 1.0,
}

# Scores in log-odds: the cap on a block's text score, followed by the structural scores.
MAX_TEXT_SCORE = 3.0
MARKED_ARTICLE_SCORE = 4.0
DENSEST_CONTAINER_SCORE = 3.25
UNDIVIDED_PAGE_SCORE = 0.5
BOILERPLATE_SCORE = -12.0

# Penalties in log-odds for separating adjacent blocks, and siblings with the same tag and class.
ADJACENCY_WEIGHT = 0.75
SIBLING_WEIGHT = 2.0

MAX_HEADLINE_DISTANCE = (
    3  # In blocks; allows for a byline and a date between a headline and its article
)

_CAPACITY_SCALE = 100  # Capacities are integers, in hundredths of log-odds
_ROOT_TAGS = ("", "html", "body")
# Elements that group text within an article and are never the article container.
_GROUPING_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
_SENTENCE_ENDS = '.!?…。؟"”'


def train_block_classifier(
    pages: DataFrame, max_pages: int = 1_000, max_blocks: int = 50_000
) -> np.ndarray:
    """Fit the block feature weights on unlabelled ``pages`` (``html``).

    Pages with explicit article markup provide weak labels for their blocks, and the learned text weights
    generalize to pages without it. About ``max_pages`` pages are parsed, and at most ``max_blocks``
    blocks are collected to the driver. Returns the prior weights if there are no training examples.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for html in batch[0]
                for row in _PageLayout(html.as_py()).labelled_features()
            ]
            yield pa.record_batch({"row": pa.array(rows, pa.list_(pa.float64()))})

    sample = (
        pages.where(is_sampled("html", max_pages / max(pages.count(), 1)))
        .select(text_bytes("html"))
        .distinct()
    )
    rows = (
        sample.mapInArrow(extract_examples, "row array<double>")
        .orderBy(draw("row"))
        .limit(max_blocks)
        .toArrow()
    )
    training_data = np.array(sorted(rows["row"].to_pylist())).reshape(
        -1, len(PRIOR_WEIGHTS) + 1
    )
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    # The labels come from few templates, so scale regularization with sample size to keep the prior relevant.
    return fit_logistic(
        training_data[:, :-1],
        training_data[:, -1],
        prior,
        pull=10 + 0.02 * len(training_data),
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the article ``text`` to ``pages`` (``html``), using weights from :func:`train_block_classifier`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in
    document order with a blank line. Null pages and pages without an article get an empty string.
    Malformed markup is parsed on a best-effort basis, and duplicate rows are processed independently.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_batch],
            pa.string(),
        )

    return ensure_parallelism(pages).withColumn(
        "text", arrow_udf(extract_batch, "string")(text_bytes("html"))
    )


def extract_page_text(html: bytes, weights: np.ndarray) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    layout = _PageLayout(html)
    if not layout.blocks:
        return ""
    text_scores = (
        np.array([layout.features(block) for block in layout.blocks]) @ weights
    ).clip(-MAX_TEXT_SCORE, MAX_TEXT_SCORE)
    capacities = np.rint(
        _CAPACITY_SCALE
        * (text_scores + [layout.evidence(block) for block in layout.blocks])
    ).astype(int)
    content_mask = find_source_side(capacities.tolist(), layout.smoothness_edges())
    return "\n\n".join(
        block.text
        for block, is_content in zip(layout.blocks, content_mask)
        if is_content
    )


class _PageLayout:
    """A parsed page's text blocks, boilerplate elements and article container."""

    def __init__(self, html: bytes):
        page = Page(html.decode(errors="replace"))
        self.blocks = page.blocks
        self._elements = page.elements
        self._is_furniture = self._find_furniture()
        candidate_blocks = [
            block for block in self.blocks if not self._is_furniture[block.element]
        ]
        self._core, self._is_marked = self._find_article(candidate_blocks)
        self._anchors = self._find_anchors(candidate_blocks)

    def features(self, block: Block) -> list[float]:
        """Return features in :data:`PRIOR_WEIGHTS` order. Word count is estimated, as not all scripts use spaces."""
        tag = self._elements[block.element].tag
        flags = map(
            float, (block.text[-1] in _SENTENCE_ENDS, tag in HEADINGS, tag == "p")
        )
        return [1.0, math.log1p(len(block.text) / 6), block.link_share, *flags]

    def labelled_features(self) -> list[list[float]]:
        """Return each block's features and content label, or an empty list if the page has no article markup."""
        return [
            [*self.features(block), 1.0 * (self.evidence(block) > 0)]
            for block in self.blocks
            if self._is_marked
        ]

    def evidence(self, block: Block) -> float:
        """Return a block's content log-odds from its DOM position. Link density is penalized inside the article."""
        if self._is_furniture[block.element]:
            return BOILERPLATE_SCORE
        score = MARKED_ARTICLE_SCORE if self._is_marked else DENSEST_CONTAINER_SCORE
        if block in self._anchors:
            return score
        if self._elements[self._core].tag in _ROOT_TAGS:
            score = UNDIVIDED_PAGE_SCORE
        return (
            score * (1 - 1.5 * block.link_share**2)
            if self._is_in_core(block)
            else -score
        )

    def smoothness_edges(self) -> Iterator[tuple[int, int, int]]:
        """Yield edges to the previous block, weighted by tree distance, and to the previous matching sibling.

        Siblings match on tag and class. A ``div`` or table cell without a class never matches, because
        these are used for general page layout.
        """
        last_sibling = {}
        for index, block in enumerate(self.blocks):
            if index:
                distance = self._steps_between(
                    self.blocks[index - 1].element, block.element
                )
                yield index - 1, index, round(
                    _CAPACITY_SCALE * ADJACENCY_WEIGHT / max(distance - 1, 1) ** 2
                )
            sibling_key = self._family(block.element)
            if sibling_key and sibling_key in last_sibling:
                yield last_sibling[sibling_key], index, round(
                    _CAPACITY_SCALE * SIBLING_WEIGHT
                )
            last_sibling[sibling_key] = index

    def _find_anchors(self, blocks: list[Block]) -> set[Block]:
        """Return the article's longest non-link block and its headlines, or else a headline and lead just above it."""
        non_link_blocks = {block for block in blocks if block.link_share < 0.5}
        article_blocks = list(filter(self._is_in_core, blocks))
        longest = heapq.nlargest(
            1,
            (block for block in article_blocks if block in non_link_blocks),
            key=lambda b: len(b.text),
        )
        headlines = {
            block for block in blocks if self._elements[block.element].tag == "h1"
        }
        if article_headlines := headlines.intersection(article_blocks):
            return {*longest, *article_headlines}
        lead_paragraphs = []
        preceding_blocks = list(
            itertools.takewhile(lambda block: not self._is_in_core(block), self.blocks)
        )
        for block in reversed(preceding_blocks[-MAX_HEADLINE_DISTANCE:]):
            if block in headlines:
                return {*longest, block, *lead_paragraphs}
            if (
                block in non_link_blocks
                and self._elements[block.element].tag == "p"
                and block.text[-1] in _SENTENCE_ENDS
            ):
                lead_paragraphs.append(block)
        return set(longest)

    def _is_in_core(self, block: Block) -> bool:
        return self._core <= block.element < self._elements[self._core].end

    def _family(self, index: int) -> tuple | None:
        element = self._elements[index]
        is_generic = (
            element.tag in ("div", "td", "tr", *_ROOT_TAGS) and not element.css_class
        )
        return None if is_generic else (element.parent, element.tag, element.css_class)

    def _steps_between(self, u: int, v: int) -> int:
        distance = 0
        while u != v:
            u, v = self._elements[max(u, v)].parent, min(u, v)
            distance += 1
        return distance

    def _within_each(self, values: list[float]) -> list[float]:
        """Sum per-element values over each element's subtree."""
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self._elements[index].parent] += totals[index]
        return totals

    def _prose(self, blocks: list[Block]) -> list[float]:
        """Count the non-link characters directly contained in each element."""
        char_counts = [0.0] * len(self._elements)
        for block in blocks:
            char_counts[block.element] += len(block.text) * (1 - block.link_share)
        return char_counts

    def _find_furniture(self) -> list[bool]:
        """Flag boilerplate elements (menus, ads, comments, etc.) and their descendants.

        A header belongs to the article if it is inside it, or has a headline and follows the site header.
        Widgets count as boilerplate unless the page has almost no non-link text outside them.
        """
        elements = self._elements
        chars = self._prose(self.blocks)
        h1_counts = self._within_each([element.tag == "h1" for element in elements])
        is_in_article = self._inherited(
            {i for i, element in enumerate(elements) if element.role in (MAIN, ARTICLE)}
        )
        by_role = defaultdict(set)
        for index, element in enumerate(elements):
            by_role[element.role].add(index)
        first_header_end = elements[min(by_role[HEADER], default=0)].end
        site_headers = {
            i
            for i in by_role[HEADER]
            if not (is_in_article[i] or h1_counts[i] and i >= first_header_end)
        }

        boilerplate = by_role[FURNITURE].union(
            site_headers, self._captioned(h1_counts), self._nested_comments(h1_counts)
        )
        wrappers = self._wrappers(chars)
        strict = self._inherited((boilerplate | by_role[WIDGET]) - wrappers)
        lenient = self._inherited(boilerplate - wrappers)
        retained_strict, retained_lenient = (
            sum(chars) - sum(itertools.compress(chars, mask))
            for mask in (strict, lenient)
        )
        return strict if 10 * retained_strict >= retained_lenient else lenient

    def _inherited(self, indices: set[int]) -> list[bool]:
        """Flag the elements at the given indices and all their descendants."""
        flags = [False] * len(self._elements)
        for index, element in enumerate(self._elements):
            flags[index] = index in indices or flags[element.parent]
        return flags

    def _wrappers(self, direct_chars: list[float]) -> set[int]:
        """Find page-level wrapper elements, such as some forms, regardless of how they are named.

        A wrapper contains most of the non-link text and the landmarks, or all headlines and an article with one.
        """
        elements = self._elements
        subtree_chars = self._within_each(direct_chars)
        landmarks = self._within_each(
            [element.tag in ("h1", "main") for element in elements]
        )
        is_aside = self._inherited(
            {
                i
                for i, element in enumerate(elements)
                if element.tag in ("aside", "footer")
            }
        )
        articles = self._within_each(
            [
                element.role == ARTICLE and not aside
                for element, aside in zip(elements, is_aside)
            ]
        )
        titled_articles = self._within_each(
            [
                element.tag == "article" and count
                for element, count in zip(elements, landmarks)
            ]
        )

        def is_wrapper(index: int) -> bool:
            if (
                titled_articles[index]
                and landmarks[index] == landmarks[0]
                and elements[index].tag not in BOILERPLATE_TAGS
            ):
                return True
            has_landmark = (
                landmarks[index] > 0 or articles[index] == 1 and not landmarks[0]
            )
            return (
                has_landmark
                and 2 * subtree_chars[index] > subtree_chars[0]
                and articles[index] == articles[0]
            )

        return set(filter(is_wrapper, range(len(elements))))

    def _captioned(self, h1_counts: list[float]) -> Iterator[int]:
        """Yield captions like "Advertisement", and sections with a heading like "3 comments" that follow a paragraph."""
        elements = self._elements
        visited = set()
        seen_paragraph = False
        block_counts = Counter(block.element for block in self.blocks)
        subtree_sizes = self._within_each(
            [block_counts[index] for index in range(len(elements))]
        )
        for block in self.blocks:
            newly_visited, index, tag = [], block.element, elements[block.element].tag
            while index and index not in visited and not h1_counts[index]:
                visited.add(index)
                newly_visited.append(index)
                index = elements[index].parent
            is_caption = AUXILIARY_CAPTION.fullmatch(block.text)
            if is_caption or ADVERT_CAPTION.fullmatch(block.text):
                yield from (
                    index for index in newly_visited if subtree_sizes[index] == 1
                )
            if is_caption and seen_paragraph and newly_visited and tag in HEADINGS:
                section = next(
                    (index for index in newly_visited if subtree_sizes[index] > 1), 0
                )
                has_own_section = (
                    elements[section].role == PLAIN
                    and elements[section].tag not in _ROOT_TAGS
                )
                yield from (
                    [section] if has_own_section else self._under_heading(block.element)
                )
            seen_paragraph |= tag == "p"

    def _under_heading(self, index: int) -> Iterator[int]:
        """Yield the plain siblings after a heading, up to the next paragraph or heading of equal or higher rank."""
        elements = self._elements
        heading = self._elements[index]
        while (index := elements[index].end) < len(elements) and elements[
            index
        ].parent == heading.parent:
            if (
                (tag := elements[index].tag) == "p"
                or tag in HEADINGS
                and tag <= heading.tag
            ):
                break
            if elements[index].role == PLAIN:
                yield index

    def _nested_comments(self, h1_counts: list[float]) -> Iterator[int]:
        """Yield nested articles that follow several paragraphs of the outer one, the HTML convention for comments."""
        elements = self._elements
        paragraph_counts = Counter()
        nearest_article = [0] * len(elements)
        for index, element in enumerate(elements):
            outer_article = nearest_article[element.parent]
            nearest_article[index] = index if element.role == ARTICLE else outer_article
            paragraph_counts[outer_article] += element.tag == "p"
            if (
                element.role == ARTICLE
                and outer_article
                and paragraph_counts[outer_article] > 1
                and not h1_counts[index]
            ):
                yield index

    def _find_article(self, blocks: list[Block]) -> tuple[int, bool]:
        """Return the index of the article container and whether it was found from explicit markup.

        Selects the marked element with the most non-link text, weighted 3x if it contains a headline.
        If a main area has a nested container with both the headline and the paragraphs, that is used instead.
        """
        elements = self._elements
        is_headline = [False] * len(elements)
        for block in blocks:
            is_headline[block.element] = elements[block.element].tag == "h1"
        densest = self._densest_container(blocks, is_headline)
        subtree_chars = self._within_each(self._prose(blocks))
        h1_counts = self._within_each(is_headline)
        h1_container = densest
        while h1_container and (
            not h1_counts[h1_container] or elements[h1_container].role == HEADER
        ):
            h1_container = elements[h1_container].parent
        for role in (ARTICLE, MAIN):
            candidates = [
                index
                for index, element in enumerate(elements)
                if element.role == role and subtree_chars[index]
            ]
            best = max(
                candidates,
                key=lambda index: subtree_chars[index] * (3 if h1_counts[index] else 1),
                default=None,
            )
            if best is not None and (
                role == ARTICLE
                and h1_counts[best]
                or 4 * subtree_chars[best] >= subtree_chars[0]
            ):
                if role == MAIN and best < h1_container < elements[best].end:
                    return h1_container, True
                is_section = (
                    role == MAIN
                    and not h1_counts[best]
                    and self._has_like_sibling(best, subtree_chars)
                )
                return elements[best].parent if is_section else best, True
        return densest, False

    def _densest_container(self, blocks: list[Block], is_headline: list[bool]) -> int:
        """Return the element whose children have the most non-link text, or its parent if it has matching siblings.

        Text next to a headline is weighted 3x, and text in grandchildren 0.5x.
        """
        elements = self._elements
        h1_parents = {
            element.parent for element, flag in zip(elements, is_headline) if flag
        }
        direct_chars = self._prose(blocks)
        block_counts = Counter(block.element for block in blocks)
        density = [0.0] * len(elements)
        containers = list(range(len(elements)))
        for index, element in enumerate(elements):
            if element.tag in _GROUPING_TAGS:
                containers[index] = containers[element.parent]
            is_container = (
                min(element.end, len(elements)) > index + 1 or block_counts[index] > 1
            )
            container = containers[index if is_container else element.parent]
            density[container] += direct_chars[index] * (
                3 if container in h1_parents and not is_headline[index] else 1
            )
            density[elements[container].parent] += (
                direct_chars[index] / 2 if container else 0
            )
        best = max(range(len(elements)), key=lambda index: (density[index], index))
        return (
            elements[best].parent
            if best not in h1_parents and self._has_like_sibling(best, density)
            else best
        )

    def _has_like_sibling(self, index: int, text_sizes: list[float]) -> bool:
        """Check whether an element is one of several siblings with the same tag and class that contain non-link text."""
        sibling_key = self._family(index)
        return (
            bool(sibling_key)
            and sum(
                size > 0 and self._family(i) == sibling_key
                for i, size in enumerate(text_sizes)
            )
            > 1
        )
