"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, posexplode

from offerloom.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "<|turn|>",
    "<|text|>",
    "<|end|>\n",
    "</s>",
    "[INST]",
    "<",
    "[",
    "\\",
    "|",
    "|end|>",
    "s>",
    "\n",
    "😀",
    "$1",
    "a",
]


def reference_digests(rows: list[tuple]) -> list[dict]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return [
        {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(
                "".join(
                    f"{role}\n{text}\n" for *_, role, text in sorted(turns)
                ).encode()
            ).hexdigest(),
            "loss_chars": len(
                loss_text := "".join(
                    text for *_, role, text in sorted(turns) if role == "assistant"
                )
            ),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }
        for conv_id, turns in conversations.items()
    ]


def test_turns_are_sorted_merged_and_masked(table):
    rows = [
        (1, 3, "assistant", "Or </s>."),
        (1, 0, "user", "Hi 😀"),
        (1, 2, "assistant", "Hello."),
        (1, 1, "user", "Well?"),
    ]
    formatted_df = format_conversations(table(rows, SCHEMA))
    (row,) = collect_rows(formatted_df)
    assert (
        row["text"]
        == "<|turn|>user<|text|>Hi 😀<|text|>Well?<|end|>\n<|turn|>assistant<|text|>Hello.<|text|>Or <\\/s>.<|end|>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Hello.",
        "Or <\\/s>.",
    ]
    assert "Python" not in get_physical_plan(formatted_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_adversarial_texts_and_roles_round_trip(table, template):
    rng = random.Random(0)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for conv_id in range(150)
        for turn in range(5)
    ]
    formatted_df = format_conversations(
        table(rng.sample(rows, len(rows)), SCHEMA), template
    )
    parsed_df = formatted_df.select(
        "conv_id", posexplode(parse_turns(col("text"), template))
    ).select("conv_id", "pos", "col.*")
    assert sorted(map(tuple, parsed_df.collect())) == rows
    assert not any(
        token in row.text
        for row in formatted_df.collect()
        for token in template.reserved[1:]
    )
    assert_same_rows(
        compute_conversation_digests(formatted_df, template),
        reference_digests(rows),
        ignoring=("formatted_chars",),
    )


def test_handles_edge_case_rows_and_long_conversation(table):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, -1, "user", ""),
        (None, 0, "assistant", "x" * 500_000),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (2, 0, "assistant", "c"),
    ]
    rows += [
        (3, turn, "assistant" if turn % 3 else "user", f"turn {turn}")
        for turn in range(5_000)
    ]
    formatted_df = format_conversations(table(rows, SCHEMA))
    assert formatted_df.where("conv_id = 3").count() == 20
    assert_same_rows(
        compute_conversation_digests(formatted_df),
        reference_digests(rows),
        ignoring=("formatted_chars",),
    )
    assert compute_conversation_digests(
        format_conversations(table([], SCHEMA))
    ).isEmpty()


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn="<<turn>>")
