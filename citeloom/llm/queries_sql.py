"""DuckDB SQL reference implementations for some of the corpus queries."""

LARGEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), products AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM products QUALIFY rank <= 5
"""

# DuckDB has no CRC-32 function, so compute it bit by bit with the reflected IEEE polynomial.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
    lambda crc, byte: list_reduce(
        list_prepend(xor(crc, byte), range(8)),
        lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384)
    ),
    4294967295
))"""

UNIGRAM_SCORES = rf"""
WITH texts AS (
    SELECT doc_id, {_ID_CHECKSUM} % 7 = 2 AS held_out, list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' ') AS tokens
    FROM documents WHERE doc_id IS NOT NULL
), counts AS (
    SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM texts WHERE NOT held_out)
    GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_different FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    fsum(log10((coalesce(n, 0) + 1) / (train_tokens + n_different + 1))) AS base_score
FROM (SELECT doc_id, held_out, unnest(tokens) AS token FROM (SELECT DISTINCT * FROM texts))
    LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
