"""HTML element matching, the only extraction step with no built-in Spark function.

This runs on executors and only returns raw selector matches. Selecting and cleaning the matches
is done with column expressions in :mod:`offerloom.operators.extraction`.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import cache, lru_cache
from html import unescape

# The HTML elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_REST_OF_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+>"""
_MARKUP = re.compile(
    rf"""(<(?:
        /[^>]*+>
      | (?i: script(?=[\s/>]){_REST_OF_TAG}.*?(?:</script(?=[\s/>])[^>]*+>?|\Z)
           | style(?=[\s/>]){_REST_OF_TAG}.*?(?:</style(?=[\s/>])[^>]*+>?|\Z) )
      | [A-Za-z]{_REST_OF_TAG}
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?][^>]*+>
      | [!?/A-Za-z].*   # the page ends inside this tag
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(
    r"<(/?)(?!(?i:script|style)[\s/>])([A-Za-z][^\s/>]*)(.*)>", re.ASCII | re.DOTALL
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?\w+;")
# Python rejects integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SELECTOR_PART = re.compile(
    r"""(?P<tag>[\w-]+) | \.(?P<css_class>[\w-]+)
      | \[\s*(?P<attribute>[\w:-]+)\s*(?P<operator>\*?=)\s*(?P<value>"[^"]*"|'[^']*'|[\w-]+)\s*\]
      | \s*(?P<comma>,)\s* | (?P<descendant>\s+) | (?P<unsupported>.)""",
    re.VERBOSE,
)

_OPERATORS = {
    "=": lambda actual, expected: actual == expected,
    "~=": lambda actual, expected: expected in actual.split(),
    "*=": lambda actual, expected: expected != "" and expected in actual,
}
_OPENS, _CLOSES, _EMPTY = range(
    3
)  # Markup token types; comments and scripts count as empty
_TAG_NAME = ""  # Pseudo-attribute key used to match the tag name
_MAX_CACHED_TAG_LENGTH = (
    512  # Longer tokens, such as whole scripts or inline images, rarely repeat
)

Test = tuple[str, str, str]  # (attribute, CSS operator, value)
Selector = tuple[
    int | None, int
]  # (field index or None for cards, 1-based position in the selector list)


def decoded(text: str) -> str:
    """Decode HTML character references the way a browser does."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_selector(selector: str) -> list[list[list[Test]]]:
    """Parse a CSS selector into one ancestor-to-descendant chain of steps per comma-separated alternative."""
    chains = [[[]]]
    for token in _SELECTOR_PART.finditer(selector.strip()):
        step = chains[-1][-1]
        if token["comma"]:
            chains.append([[]])
        elif token["descendant"]:
            chains[-1].append([])
        elif token["tag"]:
            step.append((_TAG_NAME, "=", token["tag"].lower()))
        elif token["css_class"]:
            step.append(("class", "~=", token["css_class"]))
        elif token["attribute"]:
            value = (
                token["value"][1:-1] if token["value"][0] in "\"'" else token["value"]
            )
            step.append((token["attribute"].lower(), token["operator"], value))
        else:
            raise ValueError(f"unsupported {token[0]!r} in the selector {selector!r}")
    if not all(step for chain in chains for step in chain):
        raise ValueError(f"empty part in the selector {selector!r}")
    return chains


def _matches_step(attributes: dict[str, str], step: list[Test]) -> bool:
    for name, operator, expected in step:
        actual = attributes.get(name)
        if actual is None or not _OPERATORS[operator](actual, expected):
            return False
    return True


class CardFinder:
    """Matches all of one retailer's selectors in a single pass over a page.

    Each selector step is assigned one bit in a bitmask. An element matches a step if it satisfies the
    step's predicates and either the step starts a chain or an ancestor matched the previous step.
    """

    def __init__(
        self,
        card_selectors: list[str],
        field_selectors: list[list[str]],
        tag_cache: Callable | None = None,
    ):
        self._field_count = len(field_selectors)
        self._steps: dict[int, list[Test]] = {}
        self._first_steps = 0
        self._last_steps: dict[int, Selector] = {}
        for field, selectors in [(None, card_selectors), *enumerate(field_selectors)]:
            for selector_no, selector in enumerate(selectors, 1):
                for chain in parse_selector(selector):
                    bits = [
                        1 << len(self._steps) + index for index in range(len(chain))
                    ]
                    self._steps.update(zip(bits, chain))
                    self._first_steps |= bits[0]
                    self._last_steps[bits[-1]] = (field, selector_no)
        # A retailer's pages share one template, so nearly every tag is a cache hit.
        self._recall_tag = tag_cache or _build_tag_cache()
        self._selectors_ending = cache(self._selectors_ending)

    def cards(self, html: str) -> tuple[int | None, list[tuple[list, ...]]]:
        """Return the number of the first matching card selector and the cards it matches.

        Each card has one list per field, holding the first match of each of the field's selectors
        within the card, in document order, as (selector number, text nodes, href). A card that
        fails to parse gets empty lists, so it keeps its position but produces no offer.
        """
        matches, texts = self._scan(html)
        card_selector_no = min(
            (selector_no for field, selector_no in matches if field is None),
            default=None,
        )
        cards = []
        for start, end, _ in matches.get((None, card_selector_no), []):
            try:
                cards.append(self._fields_between(start, end, matches, texts))
            except Exception:
                cards.append(tuple([] for _ in range(self._field_count)))
        return card_selector_no, cards

    def _fields_between(
        self, card_start: int, card_end: int, matches: dict, texts: list[str]
    ) -> tuple[list, ...]:
        first_matches = []
        for (field, selector_no), elements in matches.items():
            first_index = bisect_right(
                elements, card_start, key=lambda element: element[0]
            )
            if (
                field is not None
                and first_index < len(elements)
                and elements[first_index][0] < card_end
            ):
                first_matches.append((*elements[first_index], field, selector_no))
        fields = tuple([] for _ in range(self._field_count))
        for start, end, href, field, selector_no in sorted(first_matches):
            fields[field].append(
                (
                    selector_no,
                    [decoded(text) for text in texts[start:end] if text],
                    href,
                )
            )
        return fields

    def _scan(self, html: str) -> tuple[dict[Selector, list[list]], list[str]]:
        """Return each selector's ordered [start, end, href] matches and ``texts``; a match spans ``texts[start:end]``."""
        tokens = _MARKUP.split(html)
        texts, matches = tokens[::2], defaultdict(list)
        open_elements = []
        open_counts = defaultdict(int)
        ancestor_mask = 0
        parse = self._read_tag
        parse_cached = self._recall_tag
        tags = (
            (
                parse(token)
                if len(token) > _MAX_CACHED_TAG_LENGTH
                else parse_cached(self, token)
            )
            for token in tokens[1::2]
        )
        for position, (token_type, tag, predicate_mask, href) in enumerate(tags, 1):
            if token_type == _CLOSES:
                # An end tag also closes any open descendants. Unmatched end tags are ignored.
                closed_tag = None
                while closed_tag != tag and open_counts[tag]:
                    closed_tag, ancestor_mask, element = open_elements.pop()
                    open_counts[closed_tag] -= 1
                    element[1] = position
                continue
            element = [position, position, href]
            matched_mask = predicate_mask and predicate_mask & (
                self._first_steps | ancestor_mask << 1
            )
            if matched_mask:
                for selector in self._selectors_ending(matched_mask):
                    matches[selector].append(element)
            if token_type == _OPENS:
                element[1] = len(texts)
                open_elements.append((tag, ancestor_mask, element))
                open_counts[tag] += 1
                ancestor_mask |= matched_mask
        return matches, texts

    def _selectors_ending(self, matched_mask: int) -> set[Selector]:
        return {
            selector for bit, selector in self._last_steps.items() if bit & matched_mask
        }

    def _read_tag(self, markup: str) -> tuple[int, str, int, str | None]:
        """Parse a markup token into (token type, tag name, bitmask of steps whose predicates it satisfies, href)."""
        tag_match = _TAG.fullmatch(markup)
        if tag_match is None:
            return _EMPTY, "", 0, None
        slash = tag_match[1]
        tag = tag_match[2].lower()
        attribute_text = tag_match[3]
        if slash:
            return _CLOSES, tag, 0, None
        attributes, unquoted = {_TAG_NAME: tag}, ""
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            attribute_text
        ):
            value = double_quoted or single_quoted or unquoted
            attributes.setdefault(
                name.lower(), _ENTITY.sub(lambda entity: decoded(entity[0]), value)
            )
        is_self_closing = attribute_text.endswith("/") and not unquoted.endswith("/")
        predicate_mask = sum(
            bit for bit, step in self._steps.items() if _matches_step(attributes, step)
        )
        return (
            _EMPTY if is_self_closing or tag in VOID_TAGS else _OPENS,
            tag,
            predicate_mask,
            attributes.get("href"),
        )


def build_card_finders(selectors: dict[str, tuple]) -> dict[str, CardFinder]:
    """Build one finder per retailer. They share a tag cache, so its size limit holds for any number of retailers."""
    tag_cache = _build_tag_cache()
    return {
        retailer: CardFinder(*selector_lists, tag_cache)
        for retailer, selector_lists in selectors.items()
    }


def _build_tag_cache() -> Callable:
    """Return an LRU-cached tag parser. The cache key includes the finder because each has its own predicates."""
    return lru_cache(maxsize=10_000)(CardFinder._read_tag)
