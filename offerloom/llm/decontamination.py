"""Detect benchmark contamination in training documents, and remove the matching spans or documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task scans its documents with
a sliding window and verifies every hash match word for word, so the documents are never shuffled.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from offerloom.functions.text import null_to_empty
from offerloom.llm.arrays import distinct, find_sorted_indices
from offerloom.llm.columns import get_unused_column_names, text_bytes
from offerloom.llm.words import WORD_PATTERN, Words, chunk_texts
from offerloom.session import materialize, ensure_parallelism

_WORD = re.compile(WORD_PATTERN.encode())
_SPAN_TYPE = pa.struct({"first": pa.int64(), "end": pa.int64()})
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)
_ENTRY_BYTES = 200  # memory overhead per window in a task, excluding its text


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct pairs of ``item_id`` and normalised ``window``. A shorter, non-empty item yields one window."""
    lowercase_text = translate(
        null_to_empty(col("text")), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items.where(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(
            "item_id",
            array_join(F.slice("words", "start", window_words), " ")
            .cast("binary")
            .alias("window"),
        )
        .distinct()
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Annotate ``docs`` (``text``) with their overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits. All non-ASCII characters count as letters, and only ASCII case is
    ignored. A word is a hit if it lies in any occurrence of a window. The added columns are ``n_words``,
    ``n_hit``, ``contaminated``, ``hit_spans`` (zero-based word ranges, end exclusive) and
    ``item_ids`` (distinct, sorted as strings). A null text has no words, an item with a null id
    matches but is not listed, and duplicate documents are each annotated.

    At most about ``broadcast_bytes`` of windows are broadcast at a time. A larger benchmark
    is sharded by hash and takes one pass over the documents per shard, with the same result.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    total_bytes = windows.agg(F.sum(F.length("window") + _ENTRY_BYTES)).first()[0] or 0
    num_shards = total_bytes // broadcast_bytes + 1
    (matches_col,) = get_unused_column_names(docs, "found")

    marked = ensure_parallelism(docs).withColumn(
        matches_col, lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    )
    for shard in range(num_shards):
        scan_udf = _make_scan_udf(
            windows.where(pmod(xxhash64("window", "item_id"), lit(num_shards)) == shard)
        )
        marked = (materialize(marked) if shard else marked).withColumn(
            matches_col, scan_udf(text_bytes(), matches_col)
        )

    spans = col(matches_col)["hit_spans"]
    output_columns = {
        "n_words": col(matches_col)["n_words"],
        "n_hit": aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["first"],
        ),
        "contaminated": size(spans) > 0,
        "hit_spans": spans,
        "item_ids": col(matches_col)["item_ids"],
    }
    return marked.withColumns(output_columns).drop(matches_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **options: int
) -> DataFrame:
    """Remove contaminated ``documents``, or only their matching ``spans``, keeping the columns of ``docs``.

    A removed span runs from its first word to its last and is replaced by a newline. ``options``
    are passed to :func:`mark_contamination`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"can remove documents or spans, not {remove!r}")
    marked = mark_contamination(
        docs.select(struct("*").alias("doc"), "text"), benchmark, **options
    )
    if remove == "documents":
        return marked.where(~col("contaminated")).select("doc.*")
    cleaned_bytes = arrow_udf(_remove_spans, "binary")(
        when(col("contaminated"), text_bytes()), "hit_spans"
    )
    text = coalesce(cleaned_bytes.cast("string"), "text")
    return marked.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _make_scan_udf(windows: DataFrame) -> Callable[..., Column]:
    """Build a UDF that scans a text for ``windows`` and merges the result with its previous matches."""
    table = windows.toArrow()
    items_by_window = defaultdict(list)
    for window, item_id in zip(
        table["window"].to_pylist(), table["item_id"].to_pylist()
    ):
        items_by_window[window].append(item_id)
    hashes = [
        np.zeros(0, np.uint64),
        *(Words(chunk).phrase_hashes() for chunk in chunk_texts(items_by_window)),
    ]
    lengths = {window.count(b" ") + 1 for window in items_by_window}
    broadcast_windows = windows.sparkSession.sparkContext.broadcast(
        (distinct(np.concatenate(hashes)), lengths, dict(items_by_window))
    )

    def scan(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
        window_set = _WindowSet(*broadcast_windows.value)
        matches = (
            hits
            for chunk in chunk_texts(texts.to_pylist())
            for hits in window_set.hits(chunk)
        )
        return pa.array(
            [
                _merge_matches(*hits, previous)
                for hits, previous in zip(matches, previous_matches.to_pylist())
            ],
            _CONTAMINATION_TYPE,
        )

    # Mark as nondeterministic so the optimiser does not repeat the scan for a filter on its result.
    return arrow_udf(scan, from_arrow_type(_CONTAMINATION_TYPE)).asNondeterministic()


class _WindowSet:
    """Hash index of windows, with a bitmap prefilter that rejects most non-matches in a single lookup."""

    def __init__(
        self,
        hashes: np.ndarray,
        lengths: set[int],
        items_by_window: dict[bytes, list[str | None]],
    ):
        self._hashes = hashes
        self._lengths = lengths
        self._items = items_by_window
        prefix_bits = len(hashes).bit_length() + 5
        self._shift = 64 - prefix_bits
        self._bitmap = np.zeros(2**prefix_bits, bool)
        self._bitmap[hashes >> self._shift] = True

    def hits(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, list[tuple[int, int]], set[str | None]]]:
        """Yield each text's word count, the word ranges of its matching windows, and their item ids."""
        words = Words(texts)
        candidate_spans = defaultdict(list)
        for length, hashes in words.gram_hashes(max(self._lengths, default=0)):
            if length in self._lengths:
                positions = np.flatnonzero(
                    self._bitmap[(hashes >> self._shift).view(np.int64)]
                )
                positions = positions[
                    find_sorted_indices(self._hashes, hashes[positions])
                    < len(self._hashes)
                ]
                positions = words.within_one_text(positions, length)
                doc_indices = words.owners[positions]
                for doc_index, start in zip(
                    doc_indices.tolist(),
                    (positions - words.firsts[doc_indices]).tolist(),
                ):
                    candidate_spans[doc_index].append((start, start + length))

        for i, text in enumerate(texts):
            tokens = _WORD.findall(text.lower()) if i in candidate_spans else []
            spans, windows = [], set()
            for start, end in candidate_spans[i]:
                if (window := b" ".join(tokens[start:end])) in self._items:
                    spans.append((start, end))
                    windows.add(window)
            yield int(words.counts[i]), spans, set().union(
                *map(self._items.get, windows)
            )


def _merge_matches(
    n_words: int,
    spans: list[tuple[int, int]],
    item_ids: set[str | None],
    previous: dict | None,
) -> tuple:
    if previous:
        spans = spans + [(span["first"], span["end"]) for span in previous["hit_spans"]]
        item_ids = item_ids.union(previous["item_ids"])
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return n_words, merged, sorted(item_ids - {None})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, hit_spans: list[dict]) -> bytes:
        word_offsets = [word.span() for word in _WORD.finditer(text)]
        starts = [0, *(word_offsets[span["end"] - 1][1] for span in hit_spans)]
        ends = [*(word_offsets[span["first"]][0] for span in hit_spans), len(text)]
        return b"\n".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        [
            text and remove_from_text(text, hit_spans)
            for text, hit_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
        pa.binary(),
    )
