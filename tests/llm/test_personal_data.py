"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offerloom.llm import jobs
from offerloom.llm.mentions import KINDS, find_mentions, find_rule_spans
from offerloom.llm.personal_data import find_personal_data, redact
from tests.helpers import collect_rows
from tests.llm.helpers import generate_text


def reference_rule_spans(text: str) -> list[tuple[int, int, str]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@..+- (é",
                "b.c",
                "x@y.z",
                "1",
                "00",
                "256",
                "1.2",
                "4111",
                "4111111111111111",
            ]
        ),
        max_size=24,
    )
)
def test_rule_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert sorted(find_rule_spans(text)) == sorted(reference_rule_spans(text))


@pytest.mark.parametrize(
    "text, candidates",
    [
        (
            "Mail me at ann dot lee at example dot org at noon.",
            ["ann dot lee at example dot org"],
        ),
        ("Ann1984 (AT) example (DOT) org", ["ann1984 (at) example (dot) org"]),
        ("Ask bo [at] example.org.", ["bo [at] example.org"]),
        ("Look at example.org, where the dot is red.", []),
    ],
)
def test_obfuscated_email_yields_single_candidate(text, candidates):
    assert [(kind, value) for _, _, kind, value, _ in find_mentions(text.encode())] == [
        (None, c) for c in candidates
    ]


def test_scans_pathological_text_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1 ",
        "1.",
        "a@",
        "+1(",
        "a-",
        "1 a",
        "1) ",
        "a dot ",
        "a at ",
        "a(at)",
        "a.",
    ):
        find_mentions((fragment * 100_000 + "x @ 1 (dot)").encode())
    assert time.process_time() - start_time < 10


def test_sample_spans_match_rules_without_false_positives(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in sample.rows("documents")}
    rows = collect_rows(jobs.personal_data_spans(spark, sample.folder))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = reference_rule_spans(texts[row["doc_id"]])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[2] == kind for span in spans) for kind in KINDS
        ]


def test_bootstraps_context_patterns_from_discovered_identifiers(table, as_if_large):
    rng = random.Random(0)
    local_numbers = [f"0161 496 0{number:03d}" for number in range(12)]
    phrases = [f"ring me on +44 20 7946 0{number:03d}" for number in range(30)]
    phrases += [f"ring me on {number}" for number in local_numbers]
    # No rule matches after "hotline", so this pattern can only be learnt from discovered numbers.
    phrases += [f"hotline {number}" for number in [*local_numbers, "555-0199"]]
    obfuscated_emails = ["ann[at]example.org", "bo at example dot org"]
    phrases += [f"write to name{number}@example.com" for number in range(10)]
    phrases += [f"write to {address}" for address in obfuscated_emails]
    # "the" is a low-precision pattern: it precedes many IP addresses, but far more ordinary words.
    phrases += (
        [f"the 10.0.0.{number}" for number in range(10)]
        + ["the model XK-2000", "the XK-3000"]
        + ["the end"] * 50
    )
    docs_df = table(
        [
            (doc_id, f"{generate_text(rng, 5)} {phrase} {generate_text(rng, 5)}")
            for doc_id, phrase in enumerate(phrases)
        ]
    )
    rows = collect_rows(find_personal_data(docs_df, keep=["text"]))
    discovered = {
        (row["text"][s["start"] : s["end"]], s["kind"])
        for row in rows
        for s in row["spans"]
        if s["discovered"]
    }
    expected_phones = {(number, "phone") for number in [*local_numbers, "555-0199"]}
    assert discovered == expected_phones | {
        (address, "email") for address in obfuscated_emails
    }


def test_redacts_edge_case_rows(table):
    long_text = "word " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.cd!"),
        (4, "x 1.2.3.4@b.cd y"),
        (4, "x 1.2.3.4@b.cd y"),
        (5, f"{long_text}8.8.8.8"),
    ]
    spans_df = find_personal_data(table(rows), keep=["doc_id", "text", "row"])
    redacted = [
        tuple(row)
        for row in spans_df.select(
            "doc_id", redact(col("text"), col("spans"))
        ).collect()
    ]
    expected = [
        (1, None),
        (2, ""),
        (4, "x <email> y"),
        (4, "x <email> y"),
        (5, f"{long_text}<ip>"),
        (None, "😀 <email>!"),
    ]
    assert sorted(redacted, key=str) == expected
    assert find_personal_data(table([])).isEmpty()
