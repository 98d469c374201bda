"""Detect near-duplicate documents as connected components of SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, xxhash64

from offerloom.llm.columns import get_unused_column_names, text_bytes
from offerloom.llm.components import find_component_roots
from offerloom.llm.pigeonhole import BITS, find_hamming_pairs
from offerloom.operators.joins import lookup_join
from offerloom.session import materialize, ensure_parallelism

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of UTF-8 bytes. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(
                itertools.islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, shingles),
                itertools.repeat(HASH_SEED),
            ),
            ">u8",
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py()) for text in texts], pa.int64()
        )

    return arrow_udf(fingerprints, "bigint")(text)


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    id in the connected component. ``kept`` flags the component's canonical document: the one with that id,
    with ties broken by the smallest ``text_hash``. Null ids sort last.
    Null and empty texts have fingerprint 0 and are matched like any other text.

    Only distinct fingerprints are searched, so a group of exact duplicates adds just one row to the search.
    """
    fingerprints = materialize(
        ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            simhash(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(
        col("doc_id").isNull().alias("is_nameless"), "doc_id", "text_hash"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(
        find_hamming_pairs(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    component_nodes = roots.unionByName(
        roots.select(col("root").alias("fingerprint"), "root").distinct()
    )
    members = materialize(component_nodes.join(distinct_fingerprints, "fingerprint"))
    canonical_docs = lookup_join(
        members.drop("first"),
        members.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )
    canonical_key = coalesce("leader", "first").alias("leader")
    assignments = distinct_fingerprints.join(
        canonical_docs, "fingerprint", "left"
    ).select("fingerprint", canonical_key)
    return lookup_join(fingerprints, materialize(assignments), ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return exactly one row per :func:`group_by_simhash` group, with all its columns, even if rows are duplicated."""
    (join_key,) = get_unused_column_names(docs, "document")
    groups = group_by_simhash(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.where("kept")
        .select(struct("doc_id", "text_hash").alias(join_key))
        .distinct()
    )
    # Rows are partially deduplicated before the shuffle. The join reuses that shuffle only if its keys need no cast.
    keyed_docs = docs.withColumn(
        join_key,
        struct("doc_id", xxhash64("text")).cast(
            canonical_keys.schema[join_key].dataType
        ),
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(canonical_keys.hint("merge"), join_key)
        .drop(join_key)
    )
