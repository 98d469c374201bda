"""Classify an HTML element's role in a page from its tag, names and captions. Runs on executors."""

from __future__ import annotations

import re

PLAIN, FURNITURE, HEADER, WIDGET, MAIN, ARTICLE = range(6)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog discussion
    disqus footer gdpr login masthead menu modal nav navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toc toolbar topbar""".split()
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Prefixes and suffixes joined to boilerplate keywords without a hyphen, as in "mainmenu" and "sharebuttons".
QUALIFIERS = """area bar block bottom box buttons container form left links list main page posts right section site
    sub top user wrap wrapper""".split()
# CSS classes that mark screen-reader-only text.
SCREEN_READER_CLASSES = frozenset(
    "screen-reader-text skip-link sr-only visually-hidden".split()
)

# Full captions of post-article sections and of adverts, in English, German, French and Spanish.
AUXILIARY_CAPTION = re.compile(
    r"""(?:\d+\ |no\ |readers?'?\ |user\ )?
        (?: comments? | kommentare? | commentaires? | comentarios? | (?<=\d\ )(?:replies|responses)
          | leave\ a\ (?:comment|reply) | (?:more|related)\ (?:articles|posts|stories)
          | you\ (?:may|might)\ also\ like
        )(?:\ \(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
ADVERT_CAPTION = re.compile(
    r"advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad",
    re.IGNORECASE,
)

_BOILERPLATE_NAME = re.compile(
    "(?:{0})?(?:{1})(?:{0})?".format("|".join(QUALIFIERS), "|".join(BOILERPLATE_WORDS))
)
_FIXED_POSITION_STYLE = re.compile(r"position\s*:\s*fixed", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's state or topic rather than its role.
_DESCRIPTIVE = re.compile(
    r"(?:has|with|no|tag|category|topic)[-_]|(?:comments|ads)[-_](?:open|closed|enabled|free)$"
)


def classify_element(tag: str, attributes: dict[str, str]) -> int:
    """Return the role implied by an element's own markup. Page-level analysis may override it."""
    if tag in ("html", "body"):
        return PLAIN
    if tag == "main":
        return MAIN
    names = _get_element_names(tag, attributes)
    words = {
        word.lower()
        for name in names
        if not _DESCRIPTIVE.match(name)
        for word in _NAME_WORD.findall(name)
    }
    if any(map(_BOILERPLATE_NAME.fullmatch, words)) or _has_boilerplate_markup(
        names, attributes
    ):
        return FURNITURE
    if tag == "header" or "header" in words and tag not in HEADINGS:
        return HEADER
    if tag in BOILERPLATE_TAGS:
        return FURNITURE
    if "widget" in words:
        return WIDGET
    return (
        ARTICLE
        if tag == "article"
        else (
            MAIN if words & ARTICLE_WORDS and tag in ("div", "section", "td") else PLAIN
        )
    )


def _get_element_names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Return identifying attribute values and any custom tag name. Skip heading ids, which derive from their text."""
    keys = ["class", "role", "itemprop", "data-testid", "data-component"] + (
        [] if tag in HEADINGS else ["id"]
    )
    return " ".join(attributes.get(key, "") for key in keys).split() + (
        [tag] if "-" in tag else []
    )


def _has_boilerplate_markup(names: list[str], attributes: dict[str, str]) -> bool:
    """Return whether the element is hidden, fixed-position, an ad slot or labelled as an auxiliary section."""
    captions = (
        attributes.get("aria-label", ""),
        attributes.get("itemtype", "").rpartition("/")[2],
    )
    is_hidden = (
        attributes.get("aria-hidden") == "true"
        or names == ["hidden"]
        or not SCREEN_READER_CLASSES.isdisjoint(names)
    )
    is_fixed_position = (
        _FIXED_POSITION_STYLE.search(attributes.get("style", "")) is not None
    )
    is_ad_slot = any(key.startswith("data-ad-") for key in attributes)
    return (
        is_hidden
        or is_fixed_position
        or is_ad_slot
        or any(map(AUXILIARY_CAPTION.fullmatch, captions))
    )
