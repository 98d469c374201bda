import random

import pytest

from offerloom.llm.lines import dedup_lines
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.helpers import assert_extra_columns_preserved, generate_text


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right:
        return len(left + right) <= max_edits
    pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in pairs
    )


def deduplicate_lines_brute_force(texts: list[str], max_edits: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            if not stripped or not any(
                is_within_edit_distance(stripped, seen_line, max_edits)
                for seen_line in seen
            ):
                retained_lines.append(line)
            seen |= {stripped} - {""}
        results.append("\n".join(retained_lines))
    return results


def mutate_line(rng: random.Random, line: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.choice(
            [0, 31, 32, len(line) // 2, len(line), rng.randrange(len(line) + 1)]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀", " "])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_line_deduplication_matches_brute_force(table, edits):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abé", k=length))
        for length in [*range(9), 30, 31, 32, 33, 63, 64, 65, 70] * 2
    ]
    texts = [
        "\n".join(mutate_line(rng, rng.choice(base_lines)) for _ in range(6))
        for _ in range(100)
    ]
    rows = collect_rows(dedup_lines(table(list(enumerate(texts))[::-1]), edits))
    assert [
        row["text"] for row in sorted(rows, key=lambda row: row["doc_id"])
    ] == deduplicate_lines_brute_force(texts, edits)


def test_handles_edge_case_rows(table, as_if_large):
    rows = [
        (None, "first line\nits own"),
        (2, None),
        (3, ""),
        (1, "first line\n\n first line\r\nab"),
        (4, "ba\n \nfirst lane"),
    ]
    deduped_df = dedup_lines(table([*rows, (5, "twice"), (5, "twice")]))
    actual = collect_rows(deduped_df)
    assert sorted(
        (
            (row["doc_id"], row["text"], row["n_lines"], row["n_removed"])
            for row in actual
        ),
        key=str,
    ) == [
        (1, "first line\n\nab", 3, 1),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, "ba\n ", 2, 1),
        (5, "twice", 1, 0),
        (5, "twice", 1, 0),
        (None, "its own", 2, 1),
    ]
    assert_extra_columns_preserved(actual)
    assert "Python" not in get_physical_plan(deduped_df)
    assert dedup_lines(table([])).isEmpty()


def test_handles_long_lines_and_large_near_duplicate_groups(table):
    line = generate_text(random.Random(0), 60_000)
    one_edit, two_edits = line[:200_000] + "#" + line[200_000:], "#" + line[1:-1] + "#"
    numbered = "\n".join(
        f"Page {number:05d} of the same long report" for number in range(20_000)
    )
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_rows(
            dedup_lines(table(list(enumerate([line, one_edit, two_edits, numbered]))))
        )
    }
    assert actual == {
        0: line,
        1: "",
        2: two_edits,
        3: "Page 00000 of the same long report",
    }
