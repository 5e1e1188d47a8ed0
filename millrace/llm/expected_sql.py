"""What the corpus queries return, in DuckDB's SQL and by plain comparison of words. The tests compare the two."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAPS = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
    ), items AS (
        SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
    ), item_windows AS (
        SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS width,
               unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
        FROM items WHERE len(words) > 0
    ), text_windows AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
               unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
                   AS passage
        FROM texts, (SELECT DISTINCT width FROM item_windows)
    ), hit_words AS (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM text_windows JOIN item_windows USING (passage)
    ), hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
        FROM hit_words GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ), links AS (
        SELECT shared.doc_id, other
        FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
        WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM texts
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, n_shingles,
           (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
    FROM sizes
"""
