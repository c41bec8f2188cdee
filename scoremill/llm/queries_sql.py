"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVE_AND_LIST_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

EXACT_COPIES = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM compared
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""
