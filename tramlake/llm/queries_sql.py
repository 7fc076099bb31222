"""DuckDB reference SQL for the corpus queries that have exact results, using plain joins instead of an index."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), false, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS size FROM split WHERE NOT is_document AND len(words) > 0
), patterns AS (
    SELECT DISTINCT item_id, size, words[start:start + size - 1] AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start)
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split WHERE is_document
), passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM numbered
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM passages JOIN patterns ON word = passage[1] AND ahead[1:size] = passage
), summary AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN summary USING (doc_id)
WHERE is_document
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM numbered QUALIFY place + 12 <= n_words
), repeats AS (
    SELECT doc_id, place AS start FROM passages QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
), removed AS (
    SELECT doc_id, unnest(range(start, start + 13)) AS place FROM repeats
), remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM numbered ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN remaining USING (doc_id)
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part <> 0 FOR part IN embedding])
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reachable.vec_id, other_id FROM reachable JOIN links ON links.vec_id = reached
), components AS (
    SELECT vec_id, min(reached) AS component_id FROM reachable GROUP BY vec_id
)
SELECT vec_id, count(other_id) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links USING (vec_id)
GROUP BY vec_id, component_id
"""
