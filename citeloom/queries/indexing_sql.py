"""DuckDB reference SQL for the indexing queries."""

from __future__ import annotations

from citeloom.queries.inputs_sql import CHANGED_CHUNKS, hashed_slots_sql


def _index_entries_sql(chunks_query: str) -> str:
    return f"""
    SELECT id, url, chunk_no, content, sum((slot + 1) * abs(value::DOUBLE)) AS vector_check
    FROM ({chunks_query}) JOIN ({hashed_slots_sql(chunks_query, "id", "content")}) USING (id) GROUP BY ALL
    """


CHUNK_SLOTS = hashed_slots_sql("FROM doc_chunks", "id", "content")

INDEX_ENTRIES = _index_entries_sql("FROM doc_chunks")

SYNCED_ENTRIES = _index_entries_sql(CHANGED_CHUNKS)

VECTOR_PROBLEMS = """
SELECT coalesce(c.id, v.id) AS id, url, CASE
    WHEN c.id IS NULL THEN 'orphan'
    WHEN v.id IS NULL THEN if(content IS NULL, NULL, 'missing')
    WHEN embedding IS NULL THEN 'null_vector'
    WHEN len(embedding) <> 128 THEN 'wrong_dimension'
    WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 128 THEN 'not_finite'
    WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero_vector' END AS problem
FROM doc_chunks c FULL JOIN chunk_vectors v ON c.id = v.id
WHERE problem IS NOT NULL
"""
