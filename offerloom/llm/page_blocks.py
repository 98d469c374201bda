"""Split an HTML page into text blocks and record their markup metadata. Runs on executors."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

from offerloom.llm.page_roles import FURNITURE, PLAIN, WIDGET, classify_element
from offerloom.operators.markup import VOID_TAGS, decoded

# Elements that start a new block, and elements whose content is never rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Open elements that each start tag implicitly closes, in addition to <p>.
_ENDED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(slots=True)
class Element:
    """A block-level element. Its subtree spans from its own index to ``end`` (exclusive)."""

    tag: str
    css_class: str
    role: int
    parent: int
    end: int = 2**62


@dataclass(slots=True, eq=False)
class Block:
    """The text between block-level tags, with the index of its element and its link density."""

    text: str
    element: int
    link_share: float


class Page:
    """A parsed page with its ``elements`` and ``blocks`` in document order. Element 0 is the document root.

    Tolerates unclosed, unmatched and truncated tags. Scripts, styles, comments and hidden elements produce no text.
    """

    def __init__(self, html: str):
        self.elements = [Element("", "", PLAIN, 0)]
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int, bool]] = (
            []
        )  # tag, plus the element index and mute flag to restore on close
        self._open_counts = defaultdict(int)
        self._element, self._is_muted = 0, False
        self._pieces = []
        self._linked = 0
        self._is_at_break = False

        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._is_muted:
            text = decoded(text)
            self._pieces.append(text)
            self._is_at_break &= text.isspace()
            if self._open_counts["a"]:
                self._linked += len(text.strip())

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on a second consecutive one."""
        if self._is_at_break:
            self._end_block()
        self._add_text(" ")
        self._is_at_break = True

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._element, min(self._linked / len(text), 1.0))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, markup: str) -> None:
        attributes, role = _read_tag(tag, markup)
        is_block = tag in BLOCK_TAGS or "-" in tag and role != PLAIN
        if is_block:
            self._end_block()
            while (current_tag := self.elements[self._element].tag) in (
                "p",
                *_ENDED_BY.get(tag, ()),
            ):
                self._end(current_tag)
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self._end(tag)
        if (
            tag in VOID_TAGS
            or markup[-2:] in ("/", " /", '"/', "'/")
            or tag == "a"
            and "href" not in attributes
        ):
            return

        self._open.append((tag, self._element, self._is_muted))
        self._open_counts[tag] += 1
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"])
        )
        if (
            is_hidden
            or tag in NON_TEXT_TAGS
            or role in (FURNITURE, WIDGET)
            and not is_block
            and not self._is_in_code()
        ):
            self._is_muted = True
        if is_block:
            self.elements.append(
                Element(tag, attributes.get("class", ""), role, self._element)
            )
            self._element = len(self.elements) - 1

    def _end(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. Ignore unmatched end tags except ``</p>``."""
        if tag == "p":
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, parent_index, self._is_muted = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if parent_index != self._element:
                self._end_block()
                self.elements[self._element].end = len(self.elements)
                self._element = parent_index

    def _is_in_code(self) -> bool:
        """Check for an open ``<pre>`` or ``<code>``, where syntax highlighters use class names like ``comment``."""
        return bool(self._open_counts["pre"] or self._open_counts["code"])


@lru_cache(maxsize=256)
def _read_tag(tag: str, markup: str) -> tuple[dict[str, str], int]:
    """Return a start tag's attributes and role. Cached because pages repeat a few tags many times."""
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(markup)
    }
    return attributes, classify_element(tag, attributes)
