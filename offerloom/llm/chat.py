"""Conversation formatting and loss masking for training, in pure Spark SQL.

The turns of a conversation are collected and sorted, consecutive turns with the same role are merged into
one block, and the blocks are concatenated. With the default template, a block looks like this::

    <|turn|>user<|text|>first message<|text|>second message<|end|>

Control strings inside texts and roles are escaped, so the turns can be parsed back losslessly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from offerloom.functions.text import null_to_empty
from offerloom.operators.joins import lookup_join


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for block start, message start and block end, plus other reserved control strings."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no start of one inside it"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in message text."""
        return (self.turn, self.text, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of each control string, and of each that looks escaped already."""
        return self._replace_after_openers(text, "", r"\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return self._replace_after_openers(text, r"\\", "")

    def _replace_after_openers(self, text: Column, old: str, new: str) -> Column:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        # Most texts contain none of the first characters, and a substring check is much faster than the regex.
        has_first_char = reduce(
            or_,
            (
                text.contains(char)
                for char in sorted({control[0] for control in self.controls})
            ),
        )
        return when(
            has_first_char,
            regexp_replace(text, f"({'|'.join(patterns)}){old}", f"$1{new}"),
        ).otherwise(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as ``text`` and ``loss_spans`` per ``segment``.

    The spans (``start``, exclusive ``end``, in code points) cover exactly the messages from ``loss_role``.
    Each range of ``segment_turns`` turn numbers is formatted independently, so a very large conversation
    is distributed across tasks. Concatenating its segments in order gives the full conversation.

    A null text or role is treated as empty, a null turn sorts last, and null is a valid conversation id.
    Rows with duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role, text = (
        template.escape(null_to_empty(col(name))).alias(name)
        for name in ("role", "text")
    )
    segments = turns.groupBy(
        "conv_id", floor(turn_number / segment_turns).alias("segment")
    ).agg(
        _merge_same_roles(
            sort_array(collect_list(struct(turn_number.alias("turn"), role, text)))
        ).alias("blocks")
    )

    def render_block(block: Column) -> Column:
        def make_fragment(text: Column, in_loss_mask: Column | bool = False) -> Column:
            return struct(text.alias("text"), lit(in_loss_mask).alias("is_learned"))

        is_loss_role = block["role"] == template.escape(lit(loss_role))
        messages = transform(
            block["texts"],
            lambda text: array(
                make_fragment(lit(template.text)), make_fragment(text, is_loss_role)
            ),
        )
        header = concat(lit(template.turn), block["role"])
        footer = lit(f"{template.end}\n")
        return concat(
            array(make_fragment(header)),
            flatten(messages),
            array(make_fragment(footer)),
        )

    return segments.withColumn(
        "pieces", flatten(transform("blocks", render_block))
    ).select(
        "conv_id",
        "segment",
        array_join("pieces.text", "").alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, as they were before merging and escaping."""

    def parse_block(parts: Column) -> Column:
        role = template.unescape(parts[0]).alias("role")
        return transform(
            _drop_first(parts),
            lambda text: struct(role, template.unescape(text).alias("text")),
        )

    blocks = _drop_first(
        split(replace(formatted, lit(f"{template.end}\n")), re.escape(template.turn))
    )
    return flatten(
        transform(
            transform(blocks, lambda block: split(block, re.escape(template.text))),
            parse_block,
        )
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    texts = transform(
        spans,
        lambda span: substring(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return array_join(transform(texts, template.unescape), "")


def compute_conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for validation against the source.

    ``turns_sha256`` covers role, newline, text, newline for each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the text in the loss mask. SHA-256 cannot be partially
    aggregated, so this check, unlike the formatting, needs each conversation to fit in one row. Only
    multi-segment conversations are shuffled with their full text.
    """

    def hash_if(text: Column, condition: Column) -> Column:
        return when(condition, sha2(text, 256)).otherwise(text)

    keyed = segments.select(
        struct("conv_id").alias("key"), "segment", "text", "loss_spans"
    )
    multi_segment_keys = (
        keyed.groupBy("key")
        .agg(count("*").alias("segments"))
        .where(col("segments") > 1)
    )
    is_single_segment = col("segments").isNull()
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    part = struct(
        "segment",
        hash_if(array_join(lines, ""), is_single_segment).alias("transcript"),
        hash_if(col("learned"), is_single_segment).alias("learned"),
    )
    return (
        lookup_join(keyed, multi_segment_keys, ["key"], "left")
        .withColumn("turns", parse_turns(col("text"), template))
        .withColumn(
            "learned", extract_loss_text(col("text"), col("loss_spans"), template)
        )
        .groupBy("key.conv_id", "segments")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("learned")).alias("loss_chars"),
            F.sum(length("text")).alias("formatted_chars"),
            sort_array(collect_list(part)).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            hash_if(array_join("parts.transcript", ""), ~is_single_segment).alias(
                "turns_sha256"
            ),
            "loss_chars",
            hash_if(array_join("parts.learned", ""), ~is_single_segment).alias(
                "loss_sha256"
            ),
            "formatted_chars",
        )
    )


def _drop_first(values: Column) -> Column:
    return F.filter(values, lambda _, index: index > 0)


def _merge_same_roles(turns: Column) -> Column:
    """Merge sorted turns into blocks, each holding a ``role`` and its consecutive ``texts``."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        is_same_role = last_block["role"] == turn["role"]
        completed_blocks = when(
            is_same_role, F.slice(blocks, 1, size(blocks) - 1)
        ).otherwise(blocks)
        texts = when(
            is_same_role, array_append(last_block["texts"], turn["text"])
        ).otherwise(array(turn["text"]))
        return concat(
            completed_blocks,
            array(struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _loss_spans(fragments: Column) -> Column:
    def add_fragment(acc: Column, fragment: Column) -> Column:
        end = acc["length"] + length(fragment["text"])
        span = array(struct(acc["length"].alias("start"), end.alias("end")))
        spans = when(fragment["is_learned"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(fragments, initial, add_fragment, lambda acc: acc["spans"])
