"""DuckDB reference SQL for the change queries."""

from citeloom.queries.inputs_sql import CHANGED_CHUNKS, latest_changes_sql

STAGED_CHANGES = """
WITH fresh AS (
    SELECT DISTINCT url, chunk_no, content FROM staged_chunks
), held AS (
    SELECT *, id = min(id) OVER (PARTITION BY url, chunk_no) AS is_first
    FROM doc_chunks SEMI JOIN fresh USING (url)
)
SELECT CASE WHEN h.id IS NULL THEN 'insert' WHEN f.url IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    coalesce(f.url, h.url) AS url, coalesce(f.chunk_no, h.chunk_no) AS chunk_no,
    h.id AS old_id, h.content AS old_content, f.content AS new_content
FROM held h FULL JOIN fresh f ON h.url = f.url AND if(h.is_first, h.chunk_no, NULL) = f.chunk_no
WHERE h.id IS NULL OR f.url IS NULL OR h.content IS DISTINCT FROM f.content
"""

NET_CHANGES = f"""
SELECT coalesce(a.id, b.id) AS id,
    CASE WHEN b.id IS NULL THEN 'insert' WHEN a.id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    if(a.id IS NULL, b.url, a.url) AS url,
    if(a.id IS NULL, b.chunk_no, a.chunk_no) AS chunk_no,
    if(a.id IS NULL, b.content, a.content) AS content,
    a.content IS NOT NULL AND a.content IS DISTINCT FROM b.content AS needs_embedding
FROM doc_chunks b FULL JOIN ({CHANGED_CHUNKS}) a ON a.id = b.id
WHERE (a.id, a.url, a.chunk_no, a.content) IS DISTINCT FROM (b.id, b.url, b.chunk_no, b.content)
"""

CHUNK_HISTORY = f"""
WITH events AS (
    FROM doc_chunks UNION ALL BY NAME ({latest_changes_sql(per="id, commit_version")})
), spans AS (
    SELECT *,
        lead(commit_version) OVER (PARTITION BY id ORDER BY commit_version NULLS FIRST) AS until
    FROM events
)
SELECT id,
    (row_number() OVER (PARTITION BY id ORDER BY commit_version NULLS FIRST))::INTEGER AS revision,
    commit_version AS from_version, until AS to_version, url, chunk_no, content
FROM spans WHERE change_type IS DISTINCT FROM 'delete'
"""
