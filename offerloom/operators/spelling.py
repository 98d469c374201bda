"""Spelling correction for search terms with no results, without a cross join against the catalog vocabulary.

Each catalog word is indexed by itself and by every *pattern* that replaces one letter with a wildcard.
All words one edit away from a search term can then be found with a few pattern lookups per letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from offerloom.functions.text import word_set
from offerloom.operators.catalog import get_latest_deals
from offerloom.operators.joins import lookup_join
from offerloom.operators.search import find_frequent_terms, find_substring_matches
from offerloom.session import materialize

_WILDCARD = "?"  # Never occurs in a tokenized word


def build_vocabulary(deals: DataFrame) -> DataFrame:
    """Return each ``word`` in the current product names and categories, with its ``listing_count``."""
    words = word_set(concat_ws(" ", "product_name", "category"))
    postings = get_latest_deals(deals).select(explode(words).alias("word"))
    return postings.groupBy("word").agg(count("*").alias("listing_count"))


def suggest_corrections(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """For each search ``term`` that matches no listing, suggest the most frequent catalog word one edit away.

    An edit is an insertion, deletion, substitution or adjacent transposition. Terms with digits are
    skipped, because a model code one edit away identifies a different product.
    """
    vocabulary = materialize(build_vocabulary(deals))
    candidate = struct((-col("listing_count")).alias("rarity"), "word")
    index = (
        vocabulary.withColumn("place", explode(sequence(lit(0), length("word"))))
        .groupBy(
            xxhash64(_wildcard_pattern(col("word"), col("place"))).alias("pattern")
        )
        .agg(F.min(candidate).alias("choice"))
    )
    probes = (
        _find_unmatched_terms(requests, vocabulary)
        .withColumn("place", explode(sequence(lit(1), length("term") + 1)))
        .withColumn(
            "pattern", explode(_candidate_pattern_hashes(col("term"), col("place")))
        )
    )
    best_match = F.min("choice")
    matches = lookup_join(probes, index, ["pattern"]).groupBy("term", "request_count")
    return matches.agg(
        best_match["word"].alias("correction"),
        (-best_match["rarity"]).alias("listing_count"),
    )


def _find_unmatched_terms(requests: DataFrame, words: DataFrame) -> DataFrame:
    """Return alphabetic terms not contained in any word. Search matches substrings, so partial words need no correction."""
    is_alphabetic = col("term").rlike(r"\A\p{L}+\z")
    terms = materialize(find_frequent_terms(requests, min_share=0).where(is_alphabetic))
    matches = find_substring_matches(
        words.select(col("word").alias("text")),
        terms.select(col("term").alias("keyword")),
    )
    return terms.join(
        matches.select(col("keyword").alias("term")).distinct(), "term", "left_anti"
    )


def _wildcard_pattern(word: Column, position: Column) -> Column:
    """Replace the letter at ``position`` with the wildcard. Position 0 returns the word unchanged."""
    return when(position == 0, word).otherwise(overlay(word, lit(_WILDCARD), position))


def _candidate_pattern_hashes(term: Column, position: Column) -> Column:
    """Return the pattern hashes of words that become ``term`` after one edit at ``position``."""
    undo_insertion = overlay(term, lit(""), position, 1)
    undo_deletion = overlay(term, lit(_WILDCARD), position, 0)
    undo_substitution = overlay(term, lit(_WILDCARD), position, 1)
    undo_transposition = overlay(
        term, reverse(substr(term, position, lit(2))), position
    )
    return array(
        *map(
            xxhash64,
            (undo_insertion, undo_deletion, undo_substitution, undo_transposition),
        )
    )
