"""Brute-force reference implementation of offer extraction, using the standard library's HTML parser and a simple DOM."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
_VALID_FIELD_PATTERNS = {"title": ".{4}", "price": r"\d", "link": "."}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    parent: Element | None
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element) and child.tag not in ("script", "style"):
                yield from child.walk()

    def select(self, selector: str) -> list[Element]:
        chains = [alternative.split() for alternative in selector.split(",")]
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and any(map(node.ends, chains))
        ]

    def ends(self, chain: list[str]) -> bool:
        if not all(map(self.passes, re.findall(r"\[.*?\]|\.?[\w-]+", chain[-1]))):
            return False
        return len(chain) == 1 or any(
            ancestor.ends(chain[:-1]) for ancestor in self.ancestors()
        )

    def ancestors(self) -> list[Element]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def passes(self, selector: str) -> bool:
        if selector.startswith("."):
            return selector[1:] in self.attributes.get("class", "").split()
        if not selector.startswith("["):
            return self.tag == selector
        name, expected_value = selector.strip("[]").replace('"', "").split("=")
        if name.endswith("*"):
            return expected_value in self.attributes.get(name[:-1], "")
        return self.attributes.get(name) == expected_value

    @property
    def texts(self) -> list[str]:
        return [node for node in self.walk() if isinstance(node, str)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.current = self.current.children[-1]

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(
            Element(
                tag,
                {name: value or "" for name, value in reversed(attrs)},
                self.current,
            )
        )

    def handle_endtag(self, tag):
        self.current = next(
            (
                e.parent
                for e in [self.current, *self.current.ancestors()]
                if e.tag == tag
            ),
            self.current,
        )
        self.current.children.append(None)

    def handle_comment(self, data):
        self.current.children.append(None)

    def handle_data(self, data):
        nodes = self.current.children
        nodes.append(
            nodes.pop() + data if nodes and isinstance(nodes[-1], str) else data
        )


@dataclass
class ExpectedExtraction:
    """Expected extraction result for a single page."""

    page: dict
    profile: dict | None
    status: str
    group_no: int | None = None
    cards: list[Element] = field(default_factory=list)

    @property
    def offers(self) -> list[dict]:
        extract_offer = (
            self._by_cascade
            if self.cards and self.profile["extract_mode"] == "cascade"
            else self._by_document_order
        )
        page_fields = {
            "page_id": self.page["page_id"],
            "retailer": self.page["retailer"],
        }
        return [
            page_fields | {"position": i} | offer
            for i, offer in enumerate(map(extract_offer, self.cards))
            if offer
        ]

    @property
    def leading_offers(self) -> list[dict]:
        eligible_offers = [
            offer
            for offer in self.offers
            if offer["position"] < self.profile["card_cap"]
        ]
        return eligible_offers[: self.profile["offer_cap"]] if eligible_offers else []

    def candidates(self, card: Element, field_name: str) -> list[tuple[int, str, bool]]:
        """Return (1-based selector index, value, is_valid) for each matching selector of a cascade field."""
        matches = []
        for index, selector in enumerate(self.profile[f"{field_name}_selectors"], 1):
            for element in card.select(selector)[:1]:
                text = " ".join("".join(element.texts).split())
                value = (
                    element.attributes.get("href", "") if field_name == "link" else text
                )
                matches.append(
                    (
                        index,
                        value,
                        bool(re.search(_VALID_FIELD_PATTERNS[field_name], value)),
                    )
                )
        return matches

    def _by_cascade(self, card: Element) -> dict | None:
        def extract_field(field_name: str, normalize) -> str:
            matches = self.candidates(card, field_name) or [(0, "", False)]
            return next(
                (normalize(text) for _, text, is_valid in matches if is_valid),
                matches[-1][1],
            )

        item = extract_field("title", lambda text: text[:200])
        price = extract_field("price", _extract_price_characters)
        offer = {
            "item": item,
            "price": price,
            "url": extract_field("link", self._absolute),
            "discount": "N/A",
        }
        return offer if item and price else None

    def _by_document_order(self, card: Element) -> dict | None:
        empty_element = Element("", {}, None)
        title_element, price_element, old_price_element = (
            next(
                iter(card.select(", ".join(self.profile[f"{field_name}_selectors"]))),
                empty_element,
            )
            for field_name in ("title", "price", "old_price")
        )
        item = "".join(text.strip() for text in title_element.texts)[:200]
        price, old_price = (
            _extract_price_characters("".join(element.texts))
            for element in (price_element, old_price_element)
        )
        old_amount = reference_parse_price(old_price)
        amount = reference_parse_price(price)
        offer = {
            "item": item,
            "price": price,
            "original_price": old_price or None,
            "url": self._absolute(title_element.attributes.get("href", "")),
            "discount": (
                "%d%%" % ((old_amount - amount) / old_amount * 100)
                if old_amount > amount
                else "N/A"
            ),
        }
        return offer if len(item) >= 3 and price else None

    def _absolute(self, href: str) -> str:
        return re.sub(r"\A(?!http|\Z)", self.profile["base_url"], href)[:500]


def _extract_price_characters(text: str) -> str:
    return "".join(c for c in text if c.isdecimal() or c.isspace() or c in ".,").strip()


def reference_parse_price(text: str) -> float:
    """Parse the digits as a price, treating the last period or comma as the decimal separator."""
    digits = "".join(filter(str.isdecimal, text))
    separator_index = max(text.rfind("."), text.rfind(","))
    decimal_places = (
        sum(map(str.isdecimal, text[separator_index:])) if separator_index >= 0 else 0
    )
    return int(digits or 0) / 10**decimal_places


def read_all(pages: list[dict], profiles: list[dict]) -> list[ExpectedExtraction]:
    profiles_by_retailer = {profile["retailer"]: profile for profile in profiles}
    return [
        _parse_page(page, profiles_by_retailer.get(page["retailer"])) for page in pages
    ]


def _parse_page(page: dict, profile: dict | None) -> ExpectedExtraction:
    if profile is None:
        return ExpectedExtraction(page, profile, "no_profile")
    if page["html"] is None or (page["http_status"] or 0) >= 400:
        return ExpectedExtraction(page, profile, "failed")
    builder = _TreeBuilder()
    builder.feed(page["html"])
    builder.close()
    groups = [
        (group_no, builder.root.select(selector))
        for group_no, selector in enumerate(profile["card_selectors"], 1)
    ]
    matched_groups = [group for group in groups if group[1]]
    return (
        ExpectedExtraction(page, profile, "ok", *matched_groups[0])
        if matched_groups
        else ExpectedExtraction(page, profile, "no_cards")
    )
