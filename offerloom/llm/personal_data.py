"""Detect personal data (PII) using rules and context patterns learned from the corpus.

Rule matches act as seeds, and the words around each seed form lexical patterns. Patterns and
identifiers form a bipartite graph and score each other iteratively (Riloff and Jones, "Learning
Dictionaries for Information Extraction by Multi-Level Bootstrapping", 1999). A trusted pattern such
as ``call me on _`` discovers identifiers that the rules miss, which in turn support further patterns.

Texts are scanned twice and never shuffled. Intermediate tables store identifiers only as hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from offerloom.llm.columns import text_bytes
from offerloom.llm.mentions import KINDS, find_mentions
from offerloom.llm.words import Words, chunk_texts
from offerloom.operators.joins import lookup_join
from offerloom.session import materialize, ensure_parallelism

FILTER_BITS = 24
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


def find_personal_data(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.6,
    min_support: int = 3,
    max_rounds: int = 5,
) -> DataFrame:
    """Return the ``keep`` columns and the personal data ``spans`` for each row of ``docs`` (``text``).

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` (email, ip, card or
    phone), a ``confidence``, and a ``discovered`` flag that is false for rule matches. Spans are sorted by
    start, then kind. Rule matches are always retained and may overlap if their kinds differ. Null and empty
    texts have no spans. Duplicate rows each get their spans but add no evidence.

    A pattern is trusted when it matches at least ``min_support`` distinct identifiers of one kind, and
    these account for at least ``min_confidence`` of its slot fillers in the corpus. Every occurrence of
    an identifier discovered by a trusted pattern is tagged.
    """
    mentions = arrow_udf(_scan, from_arrow_type(pa.list_(_MENTION_TYPE)))(text_bytes())
    hashed = transform(
        "mentions",
        lambda mention: mention.withField("value", xxhash64(mention["value"])),
    )
    scanned = materialize(
        ensure_parallelism(docs.select(struct(*keep).alias("kept"), "text"))
        .select("kept", mentions.alias("mentions"))
        .select(
            "kept", hashed.alias("mentions"), monotonically_increasing_id().alias("row")
        )
    )
    mentions = scanned.select("row", inline("mentions"))
    identifiers = _bootstrap(
        _build_pattern_graph(docs, mentions, min_support),
        min_confidence,
        min_support,
        max_rounds,
    )

    rule_matches = mentions.where(col("kind").isNotNull()).withColumn(
        "confidence", lit(1.0)
    )
    discovered = lookup_join(
        mentions.where(col("kind").isNull()).drop("kind", "patterns"),
        identifiers,
        ["value"],
    )
    kind_order = array_position(lit(list(KINDS)), col("kind")).alias("order")
    span = struct(
        "start",
        kind_order,
        "end",
        "kind",
        "confidence",
        (col("confidence") < 1).alias("discovered"),
    )
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda x: x.dropFields("order")
    )
    spans = (
        rule_matches.drop("patterns")
        .unionByName(discovered)
        .groupBy("row")
        .agg(sorted_spans.alias("spans"))
    )
    keep_cols = [
        col("kept")[name].alias(name) for name in keep if name.lower() != "spans"
    ]
    return scanned.join(spans.hint("merge"), "row", "left").select(
        *keep_cols, coalesce("spans", array()).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a ``<kind>`` placeholder, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        text_before = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            concat(text_before, lit("<"), span["kind"], lit(">")),
        )
        end = greatest(acc["end"], span["end"])
        return struct(
            concat_ws("", acc["text"], segment).alias("text"), end.alias("end")
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _scan(texts: pa.Array) -> pa.Array:
    return pa.array(
        [find_mentions(text.as_py()) for text in texts], pa.list_(_MENTION_TYPE)
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Return edges from each ``pattern`` to each identifier ``value`` it matches, with ``kind`` set on seed edges.

    ``fillers`` counts the pattern's slot fillers: distinct identifiers plus all occurrences of ordinary words.
    Patterns with too few identifiers to be trusted, or with no candidates to discover, are filtered out.
    """
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(F.min("kind").alias("kind"), count("*").alias("mentions"))
    )
    patterns = materialize(
        edges.groupBy("pattern")
        .agg(
            count("*").alias("identifiers"),
            count("kind").alias("seeds"),
            F.sum("mentions").alias("mentions"),
        )
        .where(col("identifiers") > greatest("seeds", lit(min_support)))
        .withColumn("phrase", arrow_udf(_hash_phrases, "bigint")(text_bytes("pattern")))
    )
    non_identifier_count = greatest(col("occurrences") - col("mentions"), lit(0))
    filler_counts = patterns.join(
        _count_phrases(docs, patterns), "phrase", "left"
    ).select("pattern", (col("identifiers") + non_identifier_count).alias("fillers"))
    return materialize(
        lookup_join(edges.drop("mentions"), materialize(filler_counts), ["pattern"])
    )


def _hash_phrases(patterns: pa.Array) -> pa.Array:
    return pa.array(Words(patterns.to_pylist()).phrase_hashes().view(np.int64))


def _count_phrases(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the exact ``occurrences`` of each pattern's ``phrase`` across all texts.

    A fixed-size bitmap pre-filters phrases to reduce the shuffle. Its false positives also appear in the result.
    """
    bit_index = shiftrightunsigned("phrase", 64 - FILTER_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_words = (
        patterns.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(2**FILTER_BITS // 64, "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_candidate = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(
            bool
        )
        for chunk in chunk_texts(
            text.as_py() for batch in batches for text in batch[0]
        ):
            words = Words(chunk)
            for length, hashes in words.gram_hashes(2):
                positions = np.flatnonzero(
                    is_candidate[(hashes >> 64 - FILTER_BITS).view(np.int64)]
                )
                phrases, counts = np.unique(
                    hashes[words.within_one_text(positions, length)], return_counts=True
                )
                yield pa.record_batch(
                    {"phrase": phrases.view(np.int64), "count": counts}
                )

    counts = ensure_parallelism(docs.select(text_bytes())).mapInArrow(
        count_partition, "phrase bigint, count bigint"
    )
    return counts.groupBy("phrase").agg(F.sum("count").alias("occurrences"))


def _bootstrap(
    graph: DataFrame, min_confidence: float, min_support: int, max_rounds: int
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each ``value`` discovered by a trusted pattern.

    A pattern's score is the total confidence of its identifiers divided by ``fillers + 1``. An identifier takes
    the score of its best pattern. Scores never decrease, and iteration stops on convergence or at ``max_rounds``.
    """
    discovered = graph.select("value", "kind", lit(0.0).alias("confidence")).limit(0)
    seeds = graph.where(col("kind").isNotNull()).withColumn("confidence", lit(1.0))
    candidates = graph.where(col("kind").isNull()).drop("kind")
    total = 0
    best_match = F.max(struct("confidence", "kind")).alias("best")
    # Sum as decimals so that the result does not depend on aggregation order.
    confidence_sum = F.sum(col("confidence").cast("decimal(10, 9)"))
    for _ in range(max_rounds):
        trusted_patterns = (
            seeds.unionByName(lookup_join(candidates, discovered, ["value"]))
            .groupBy("pattern", "kind")
            .agg(
                (confidence_sum.cast("double") / (F.max("fillers") + 1)).alias(
                    "confidence"
                ),
                count("*").alias("support"),
            )
            .where(
                (col("confidence") >= min_confidence) & (col("support") >= min_support)
            )
        )
        scored_candidates = lookup_join(
            candidates, materialize(trusted_patterns), ["pattern"]
        )
        discovered = materialize(
            scored_candidates.groupBy("value").agg(best_match).select("value", "best.*")
        )
        prev_total = total
        total = discovered.agg(confidence_sum).first()[0] or 0
        if total - prev_total < min_confidence / 10:
            break
    return discovered
