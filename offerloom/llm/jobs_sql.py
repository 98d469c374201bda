"""DuckDB reference queries used to test the jobs that can be expressed in plain SQL."""

# Omits the amount taken from each document, which is hash-based. Each round caps the sources that exceed their limit.
MIX_TARGETS = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
    FROM sized GROUP BY source
), rounds(round, per_weight) AS (
    SELECT 0, 0e0
    UNION ALL
    SELECT round + 1, (
        SELECT sum(source_size * if(weight * per_weight > 3 * source_size, -2, 1))
               / sum(if(weight * per_weight > 3 * source_size, 0, weight))
        FROM sources)
    FROM rounds WHERE round < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM rounds)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_doc, row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT false, NULL, NULL, item_id::VARCHAR, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE NOT is_doc AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT is_doc, row_no, item_id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN widths ON is_doc OR width = least(len(words), 10)
), hits AS (
    SELECT doc.row_no, item.item_id, unnest(range(doc.first, doc.first + doc.width)) AS word_no
    FROM windows doc JOIN windows item ON doc.phrase = item.phrase AND doc.is_doc AND NOT item.is_doc
), found AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (row_no)
WHERE is_doc"""
