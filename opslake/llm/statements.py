"""Brute-force DuckDB reference implementations of selected corpus queries, used in tests."""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
        coalesce(regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
places AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        least(len(words), 10) AS size
    FROM texts
),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM places
),
hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + item.size)) AS place
    FROM runs AS doc JOIN runs AS item ON doc.word = item.word AND doc.run[:item.size] = item.run
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL AND len(item.run) = item.size
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 2], ' ')
        FOR place IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
overlap AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM overlap JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part <> 0 FOR part IN embedding])
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reach (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""
