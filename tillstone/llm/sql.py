"""DuckDB reference SQL for this package's queries, where they can be expressed in SQL."""

CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND words <> []),
runs AS (
    SELECT is_item, id, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: {'start': i, 'run': array_to_string(words[i : i + size - 1], ' ')}),
        recursive := true)
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 13)),
hit_words AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item),
hits AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        CAST(list_inner_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (
        (CAST('0x' || substr(sha1(payload), 1 + 10 * (i // 8), 10) AS BIGINT) >> (35 - 5 * (i % 8)))
        & 31)]), '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
