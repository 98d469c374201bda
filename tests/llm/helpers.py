"""Synthetic text generators and brute-force reference implementations shared across tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "size",
    "score",
    "kept",
    "_kept",
    "_found",
    "_document",
    "line",
    "id",
    "row",
    "node",
    "spans",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zä".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def assert_extra_columns_preserved(rows: list[dict], but: tuple[str, ...] = ()) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in but
    )


def reference_simhash(text: str) -> int:
    tokens = text.encode().lower().split()
    shingles = [
        b" ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[str]]:
    doc_words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = min(len(item_words := plain_words(item_text)), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(doc_words) - n + 1):
            if tuple(doc_words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )
