"""Exact and near-duplicate line removal across a corpus, based on edit distance.

Two lines within k edits become equal after deleting at most k characters from each (Bocek et
al., "Fast Similarity Search in Large Dictionaries", 2007). These deletion variants are hashed into
join keys, and the candidate pairs are verified by edit distance. Everything runs in Spark SQL.

Three optimizations reduce the work without changing the result. Identical lines are first
deduplicated to their earliest occurrence. Two lines within k edits share one of k + 1 segments (Li et
al., "Pass-Join", 2011), so lines that share no segment are pruned. Finally, among lines that produce
a variant through the same deletions, only the earliest is a match candidate, which avoids a
quadratic join on large groups of similar lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_position,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from offerloom.functions.text import null_to_empty
from offerloom.llm.columns import get_unused_column_names
from offerloom.operators.joins import lookup_join
from offerloom.session import materialize

_DOCUMENT_KEYS = ("id", "text_hash")
_LINE_KEYS = (*_DOCUMENT_KEYS, "line_no")
_NO_GAP = -1


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` of any earlier line, including removed ones.

    An edit is a single-character insertion, deletion or substitution. Lines are split on ``\\n`` and
    compared after trimming ASCII whitespace. They are ordered by the integer ``doc_id`` (nulls last),
    then by text hash for duplicate ids, then by position. Blank lines and null texts are preserved.
    Rows with the same id and text are treated as one document and get the same result.

    Returns every row, with ``n_lines`` (the non-blank line count) and ``n_removed`` added. A line of
    n characters has about n ** max_edits variants, so values above 1 are only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    first_occurrences = materialize(_find_first_occurrences(docs, max_edits))
    line_flags = first_occurrences.select(*_LINE_KEYS, lit(False).alias("is_near_copy"))
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _find_candidate_lines(docs, first_occurrences, max_edits), max_edits
        )
        line_flags = line_flags.unionByName(
            near_duplicates.select("place.*", lit(True).alias("is_near_copy"))
        )
    duplicate_indices = collect_list(when(col("is_near_copy"), col("line_no")))
    retained_indices = array_except(collect_list("line_no"), duplicate_indices)

    retained_col, lines_col, blank_col = get_unused_column_names(
        docs, "kept", "lines", "blank"
    )
    blank_indices = array_compact(
        transform(lines_col, lambda line, i: when(_trim_line(line) == "", i))
    )
    text = array_join(
        transform(
            sort_array(concat(retained_col, blank_col)), lambda i: get(lines_col, i)
        ),
        "\n",
    )
    n_lines = (size(lines_col) - size(blank_col)).cast("long")
    return (
        _join_line_aggregates(
            docs, line_flags, retained_indices.alias(retained_col), "left"
        )
        .withColumns(
            {retained_col: coalesce(retained_col, array()), lines_col: _split_lines()}
        )
        .withColumn(blank_col, blank_indices)
        .withColumns(
            {
                "text": when(col("text").isNotNull(), text),
                "n_lines": n_lines,
                "n_removed": n_lines - size(retained_col),
            }
        )
        .drop(retained_col, lines_col, blank_col)
    )


def _split_lines() -> Column:
    return split(null_to_empty(col("text")), "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r\v\f"))


def _document() -> list[Column]:
    """Return the key columns that identify and order documents."""
    id_nulls_last = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [id_nulls_last.alias("id"), xxhash64("text").alias("text_hash")]


def _join_line_aggregates(
    docs: DataFrame, lines: DataFrame, agg_expr: Column, how: str
) -> DataFrame:
    """Aggregate ``lines`` per document and join the result to ``docs``.

    Both call sites partition the documents identically, so Spark can reuse the exchange. The aggregate
    is reshuffled on a separate join key, which lets AQE split partitions skewed by heavily duplicated rows.
    """
    (join_key,) = get_unused_column_names(docs, "document")
    aggregates = (
        lines.groupBy(*_DOCUMENT_KEYS)
        .agg(agg_expr)
        .withColumn(join_key, struct(*_DOCUMENT_KEYS))
        .drop(*_DOCUMENT_KEYS)
    )
    return docs.join(
        aggregates.hint("shuffle_hash"), struct(*_document()) == col(join_key), how
    ).drop(join_key)


def _segment_layout(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (length difference, segment index, shift) at which a line may contain a segment of a near-duplicate."""
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _find_first_occurrences(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence of each distinct line with its ``segments`` hashes, which are also the dedup key."""

    def hash_segment(length_diff: int, segment: int, shift: int) -> Column:
        length = col("length") - length_diff
        start, end = (
            (length * float(bound) / (max_edits + 1)).cast("int")
            for bound in (segment, segment + 1)
        )
        return xxhash64(
            length, lit(segment), substring("line", start + shift + 1, end - start)
        )

    hashes = {
        f"segment_{i}": hash_segment(*spec)
        for i, spec in enumerate(_segment_layout(max_edits))
    }
    return (
        docs.select(*_document(), "text")
        .select(*_DOCUMENT_KEYS, posexplode(_split_lines()).alias("line_no", "line"))
        .withColumn("line", _trim_line(col("line")))
        .where(col("line") != "")
        .withColumn("length", F.length("line"))
        .withColumns(hashes)
        .groupBy(*hashes)
        .agg(F.min(struct(*_LINE_KEYS)).alias("place"))
        .select("place.*", array(*hashes).alias("segments"))
    )


def _find_candidate_lines(
    docs: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the line key (``place``) and text of each ``line`` that shares a segment with a different line.

    If a line shares only first or only last segments, ``head`` or ``tail`` is the length of a prefix or
    suffix common to all its matches.
    """
    segment_indices = lit([segment for _, segment, _ in _segment_layout(max_edits)])
    segments = first_occurrences.select(
        *_LINE_KEYS, posexplode("segments").alias("spot", "key")
    )
    shared_keys = segments.groupBy("key").count().where(col("count") > 1).select("key")
    segment = get(segment_indices, "spot")
    candidates = (
        lookup_join(segments, shared_keys, ["key"], "left_semi")
        .groupBy(*_LINE_KEYS)
        .agg(
            bool_and(segment == 0).alias("same_head"),
            bool_and(segment == max_edits).alias("same_tail"),
        )
    )
    (candidates_col,) = get_unused_column_names(docs, "wanted")
    candidates_agg = collect_list(struct("line_no", "same_head", "same_tail")).alias(
        candidates_col
    )
    # This condition is always true. It prevents column pruning, which would cause an extra shuffle.
    candidates_expr = when(struct("*").cast("string") != "", col(candidates_col)).alias(
        "wanted"
    )
    min_segment_length = greatest(
        ((F.length("line") - max_edits) / (max_edits + 1)).cast("int"), lit(0)
    )
    return (
        _join_line_aggregates(docs, candidates, candidates_agg, "inner")
        .select(*_document(), _split_lines().alias("lines"), candidates_expr)
        .select(*_DOCUMENT_KEYS, "lines", inline("wanted"))
        .withColumn("line", _trim_line(get("lines", "line_no")))
        .select(
            struct(*_LINE_KEYS).alias("place"),
            "line",
            *(
                (col(f"same_{side}").cast("int") * min_segment_length).alias(side)
                for side in ("head", "tail")
            ),
        )
    )


def _inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, or an empty array if ``last < first``."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def _delete_char(text_col: str, position: Column) -> Column:
    return concat(F.left(text_col, position), substr(text_col, position + 2))


def _generate_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hash ``key`` for every deletion variant of each line, with its last deletion position (``gap``).

    Building the full string for each last deletion would be quadratic in the line length. Instead, the
    variant is split into blocks, and the text around a block is hashed once for all deletions in it.
    A variant that skips the last deletion has ``gap`` set to ``_NO_GAP`` and one key per block.
    """
    partial_variants = candidates.select(
        "place", "head", "tail", col("line").alias("stem"), lit(0).alias("earlier_gaps")
    )
    for _ in range(max_edits - 1):
        position = col("gap")
        deletion_positions = array_append(
            _inclusive_range(col("head"), F.length("stem") - col("tail") - 1), _NO_GAP
        )
        updates = {
            "stem": when(position == _NO_GAP, col("stem")).otherwise(
                _delete_char("stem", position)
            ),
            "earlier_gaps": xxhash64("earlier_gaps", position),
        }
        partial_variants = (
            partial_variants.withColumn("gap", explode(deletion_positions))
            .withColumns(updates)
            .drop("gap")
        )

    deleted, length, width, start, position = map(
        col, ("deleted", "length", "width", "start", "gap")
    )
    max_position = length - col("tail")
    context_hash = xxhash64(
        start, F.left("stem", start), substr("stem", start + width + deleted + 1)
    )
    deletion_positions = _inclusive_range(
        greatest(start, "head"), least(start + width - 1, max_position)
    )
    block_text = when(position == _NO_GAP, col("piece")).otherwise(
        _delete_char("piece", position - start)
    )
    return (
        partial_variants.withColumn("deleted", explode(lit([0, 1])))
        .withColumn("length", F.length("stem") - deleted)
        .withColumn("width", sqrt(greatest(length, lit(32**2))).cast("int"))
        .withColumn(
            "block",
            explode(
                _inclusive_range(
                    (col("head") / width).cast("int"),
                    (max_position / width).cast("int"),
                )
            ),
        )
        .withColumn("start", col("block") * width)
        .withColumns(
            {
                "surroundings": context_hash,
                "piece": substring("stem", start + 1, width + deleted),
            }
        )
        .withColumn(
            "gap",
            explode(when(deleted == 1, deletion_positions).otherwise(lit([_NO_GAP]))),
        )
        .select(
            xxhash64("surroundings", block_text).alias("key"),
            "gap",
            "earlier_gaps",
            "place",
        )
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the line key (``place``) of every line within ``max_edits`` of an earlier line. Keys may repeat."""
    shared_variants = (
        _generate_deletion_variants(candidates, max_edits)
        # Lines are distinct, so the window size is bounded by the number of ways to insert characters into a variant.
        .withColumn("sharers", count("*").over(Window.partitionBy("key")))
        .where(col("sharers") > 1)
        .drop("sharers")
        # Both sides of the join reuse this shuffle, so the variants are filtered only once.
        .repartition("place")
    )
    earliest = shared_variants.groupBy(
        "key", col("gap").alias("its_gap"), "earlier_gaps"
    ).agg(F.min("place").alias("partner"))
    positions_match = (col("gap") == col("its_gap")) | (
        least("gap", "its_gap") == _NO_GAP
    )
    matches = shared_variants.join(earliest.hint("merge"), "key").where(
        positions_match & (col("partner") < col("place"))
    )
    pairs = matches.select("place", "partner").distinct()

    texts = candidates.select("place", "line").hint("merge")
    text_pairs = pairs.join(texts, "place").join(
        texts.toDF("partner", "other"), "partner"
    )
    trimmed_pairs = _strip_common_prefix(_strip_common_prefix(text_pairs))
    return trimmed_pairs.where(levenshtein("line", "other", max_edits) >= 0).select(
        "place"
    )


def _strip_common_prefix(pairs: DataFrame, chunk_size: int = 256) -> DataFrame:
    """Strip the common prefix of ``line`` and ``other`` in whole chunks, then reverse both strings.

    A second call therefore strips the common suffix. The edit distance is unchanged, but is much
    faster to compute for long lines.
    """
    chunks = (
        regexp_extract_all(name, lit(f"(?s).{{1,{chunk_size}}}"), 0)
        for name in ("line", "other")
    )
    first_mismatch = array_position(
        zip_with(*chunks, lambda left, right: left.eqNullSafe(right)), False
    )
    start = greatest(first_mismatch.cast("int") - 1, lit(0)) * chunk_size + 1
    # The explode prevents the optimizer from inlining this expression at every reference.
    return pairs.withColumn("start", explode(array(start))).select(
        "place",
        *(reverse(substr(name, "start")).alias(name) for name in ("line", "other")),
    )
