"""DuckDB SQL that computes the expected results of the exact search queries."""

from __future__ import annotations

from citeloom.queries.chunks_sql import WORD_CHUNKS
from citeloom.queries.inputs_sql import (
    CHANGED_CHUNKS,
    CHUNK_VECTORS,
    TEST_VECTORS,
    squared_distance_sql,
    embedded_rows_sql,
    nearest_rows_sql,
    terms_sql,
)


def text_hits_sql(chunks: str = "FROM doc_chunks") -> str:
    """Return SQL for each test question's nearest chunks, using model-free text embeddings."""
    questions = embedded_rows_sql(
        "SELECT qid, question FROM test_questions", "qid", "question"
    )
    return nearest_rows_sql(questions, embedded_rows_sql(chunks, "id", "content"))


def passage_hits_sql(chunks: str) -> str:
    """Return SQL for each benchmark passage's nearest document chunks."""
    passages = embedded_rows_sql(
        "SELECT item_id AS qid, text FROM benchmark", "qid", "text"
    )
    key = "doc_id, chunk_no"
    return f"""
    WITH chunks AS MATERIALIZED ({chunks})
    SELECT qid, rank, {key}, content, distance
    FROM ({nearest_rows_sql(passages, embedded_rows_sql("FROM chunks", key, "content"), ties=key)})
    """


def _keyword_hits_sql(k: int) -> str:
    return f"""
    WITH texts AS (
        SELECT id, {terms_sql("content")} AS terms, len(terms) AS n FROM doc_chunks WHERE n > 0
    ), postings AS (
        SELECT id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT id, n, unnest(terms) AS term FROM texts) GROUP BY id, n, term
    ), scores AS (
        SELECT qid, id, round(sum(
            ln(1 + (total - df + 0.5) / (df + 0.5))
                * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * n / mean))
        ), 6) AS score
        FROM (SELECT qid, unnest(list_distinct({terms_sql("question")})) AS term FROM test_questions)
        JOIN postings USING (term), (SELECT count(*) AS total, avg(n) AS mean FROM texts)
        GROUP BY qid, id
    )
    SELECT qid, (row_number() OVER (PARTITION BY qid ORDER BY score DESC, id))::INTEGER AS rank,
        id, score
    FROM scores QUALIFY rank <= {k}
    """


_ALL_DISTANCES = f"""
WITH q AS MATERIALIZED ({TEST_VECTORS}), v AS MATERIALIZED ({CHUNK_VECTORS})
SELECT qid, id, {squared_distance_sql("q.embedding", "v.embedding")} AS distance FROM q, v
"""

_KNOWN_VECTORS = f"FROM ({CHUNK_VECTORS}) JOIN doc_chunks USING (id)"

RETRIEVED_CHUNKS = (
    f"SELECT qid, rank, id, url, content, distance FROM ({text_hits_sql()})"
)

HITS_AFTER_SYNC_SQL = f"""
WITH synced AS ({text_hits_sql(CHANGED_CHUNKS)}), built AS ({text_hits_sql()})
SELECT qid, a.rank, id, a.url, a.distance, b.rank AS old_rank
FROM synced a LEFT JOIN built b USING (qid, id)
"""

NEAREST_VECTORS_SQL = f"""
SELECT qid, rank, id, distance FROM ({nearest_rows_sql(TEST_VECTORS, CHUNK_VECTORS)})
"""

NEAREST_PDF_VECTORS_SQL = f"""
SELECT qid, rank, id, url, distance
FROM ({nearest_rows_sql(TEST_VECTORS, _KNOWN_VECTORS + " WHERE url LIKE '%.pdf'")})
"""

RANGE_SEARCH_SQL = f"FROM ({_ALL_DISTANCES}) WHERE distance <= 0.5"

NEAREST_DOCUMENTS_SQL = f"""
SELECT qid, (row_number() OVER (PARTITION BY qid ORDER BY distance, id))::INTEGER AS rank,
    url, id, distance
FROM (
    FROM ({_ALL_DISTANCES}) JOIN (SELECT id, url FROM doc_chunks WHERE url IS NOT NULL) USING (id)
    QUALIFY row_number() OVER (PARTITION BY qid, url ORDER BY distance, id) = 1
)
QUALIFY rank <= 4
"""

MMR_HITS_SQL = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT qid, rank, id, distance, c.embedding::DOUBLE[] AS vector,
        list_cosine_similarity(vector, q.embedding::DOUBLE[]) AS relevance
    FROM ({nearest_rows_sql(TEST_VECTORS, CHUNK_VECTORS, 20)}) c JOIN test_questions q USING (qid)
), picks AS (
    SELECT qid, rank, id, distance, [id] AS ids, [vector] AS vectors FROM candidates WHERE rank = 1
    UNION ALL
    SELECT qid, p.rank + 1, c.id, c.distance, p.ids || [c.id], p.vectors || [c.vector]
    FROM picks p JOIN candidates c USING (qid)
    WHERE p.rank < 4 AND NOT list_contains(p.ids, c.id)
    QUALIFY 1 = row_number() OVER (PARTITION BY qid ORDER BY round(0.5 * relevance - 0.5 * list_max(
        list_transform(p.vectors, lambda picked: list_cosine_similarity(picked, c.vector))
    ), 6) DESC, c.id)
)
SELECT qid, rank, id, distance FROM picks
"""

KEYWORD_HITS_SQL = _keyword_hits_sql(4)

HYBRID_HITS_SQL = f"""
WITH by_words AS ({_keyword_hits_sql(20)}),
    by_vector AS ({nearest_rows_sql(TEST_VECTORS, _KNOWN_VECTORS, 20)})
SELECT qid, (row_number() OVER (PARTITION BY qid ORDER BY score DESC, id))::INTEGER AS rank,
    id, score, keyword_rank, vector_rank
FROM (
    SELECT qid, id, w.rank AS keyword_rank, v.rank AS vector_rank,
        round(coalesce(1 / (60 + w.rank), 0) + coalesce(1 / (60 + v.rank), 0), 9) AS score
    FROM by_words w FULL JOIN by_vector v USING (qid, id)
)
QUALIFY rank <= 4
"""

PASSAGE_HITS_SQL = passage_hits_sql(WORD_CHUNKS)
