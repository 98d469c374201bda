"""PII detection within a single text: rule-matched spans and unclassified candidates.

This code runs on executors. Classifying the candidates requires the whole corpus and is handled by
:mod:`offerloom.llm.personal_data`. Every regex here runs in time linear in the text length.
"""

from __future__ import annotations

import bisect
import itertools
import re
import string
from collections.abc import Iterator

from offerloom.llm.words import WORD_PATTERN

KINDS = ("email", "ip", "card", "phone")
SLOT = "_"
CONTEXT_CHARS = 80

# Consume the local part even if no domain follows, so that it is never rescanned.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_AROUND_AT = re.compile(r"(?<![A-Za-z0-9._%+@-])[A-Za-z0-9._%+-]*+@[A-Za-z0-9._%+@-]*+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Potential identifiers: grouped digits, or a token containing a digit or some form of "@".
_CANDIDATE = re.compile(
    r"""(?<![\w.@%+:\[\]-])(?:
        [+(]?[0-9]++(?:(?:\)\ ?|\ \(|[ .-])[0-9]++)*+(?![\w@\[]|[.:-]\w)
      | (?=[\w.%+:\[\]-]*?(?:[0-9@]|\[at\]))\w[\w.@%+:\[\]-]*(?<=\w)
    )""",
    re.VERBOSE,
)
# Obfuscated emails, e.g. "ann dot lee (at) example dot org". If "at" occurs twice, the second one is the separator.
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_DOMAIN = rf"{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
_SPELLED_OUT = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]++(?:{_DOT}[\w%+-]++){{0,3}}+{_DOMAIN}(?!{_DOMAIN})",
    re.IGNORECASE,
)
_SPELLINGS = ("(at)", "[at]", "(dot)", "[dot]", " dot ")
_MIN_CANDIDATE_LENGTH = 6
_WORD = re.compile(WORD_PATTERN)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PLAIN_BYTES = bytes(
    byte for byte in range(256) if chr(byte) not in string.digits + "@"
)


def find_mentions(data: bytes) -> list[tuple[int, int, str | None, str, list[str]]]:
    """Return (start, end, kind, text, context patterns) for each mention. The kind is None for candidates."""
    is_obfuscated = _has_spelled_out_separator(data)
    if not is_obfuscated and not data.translate(None, _PLAIN_BYTES):
        return []
    text = data.decode(errors="replace")
    spans = list(find_rule_spans(text))
    if is_obfuscated:
        spans += _exclude_overlapping(
            spans,
            (
                m
                for m in _SPELLED_OUT.finditer(text)
                if _has_spelled_out_separator(m[0].encode())
            ),
        )
    spans += _exclude_overlapping(
        spans,
        (m for m in _CANDIDATE.finditer(text) if len(m[0]) >= _MIN_CANDIDATE_LENGTH),
    )
    return [
        (
            start,
            end,
            kind,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def find_rule_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping those that fail validation."""
    for region in _AROUND_AT.finditer(text) if "@" in text else ():
        yield from (
            (*match.span(), "email")
            for match in _EMAIL.finditer(text, *region.span())
            if match[1]
        )
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield *match.span(), "ip"
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield *match.span(), "card"
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _has_spelled_out_separator(data: bytes) -> bool:
    lowercased = data.lower()
    return any(separator.encode() in lowercased for separator in _SPELLINGS)


def _exclude_overlapping(
    spans: list[tuple], matches: Iterator[re.Match]
) -> list[tuple[int, int, None]]:
    """Return the matches that do not overlap any of ``spans``, as spans with kind None."""
    intervals = sorted((start, end) for start, end, _ in spans)
    max_ends = list(itertools.accumulate((end for _, end in intervals), max, initial=0))
    candidates = (match.span() for match in matches)
    return [
        (start, end, None)
        for start, end in candidates
        if max_ends[bisect.bisect_left(intervals, (end,))] <= start
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return adjacent unigrams and bigrams with a placeholder for the mention: ``to _``, ``write to _``, ``_ today``."""
    before = _WORD.findall(
        text[max(start - CONTEXT_CHARS, 0) : start].translate(_LOWER)
    )
    after = _WORD.findall(text[end : end + CONTEXT_CHARS].translate(_LOWER))
    patterns = {
        " ".join(words)
        for count in (1, 2)
        for words in ([*before[-count:], SLOT], [SLOT, *after[:count]])
    }
    return sorted(patterns - {SLOT})
