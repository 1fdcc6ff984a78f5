"""DuckDB reference SQL for the usage and quality queries."""

from __future__ import annotations

from citeloom.queries.chunks_sql import WORD_CHUNKS, word_chunks_sql
from citeloom.queries.inputs_sql import (
    CHUNK_VECTORS,
    JUDGED_PAIRS,
    TEST_VECTORS,
    TOP_HITS,
    VALID_HITS,
    nearest_rows_sql,
    terms_sql,
    latest_changes_sql,
)
from citeloom.queries.quality import CHUNK_SETTINGS
from citeloom.queries.search_sql import NEAREST_VECTORS_SQL, passage_hits_sql

SOURCE_USAGE = f"""
SELECT url, n_chunks, count(qid) AS n_hits, count(DISTINCT qid) AS n_questions,
    count(DISTINCT id) AS n_chunks_hit
FROM (SELECT url, count(*) AS n_chunks FROM doc_chunks WHERE url IS NOT NULL GROUP BY url)
LEFT JOIN ({TOP_HITS}) USING (url)
GROUP BY url, n_chunks
"""

_CHANGES_BEFORE_HITS = f"""
SELECT qid, rank, id, h.content AS served, c.content, change_type, commit_version
FROM ({TOP_HITS}) h JOIN questions USING (qid) JOIN chunk_changes c USING (id)
WHERE commit_time <= asked_at
"""

STALE_HITS = f"""
SELECT qid, rank, id, if(change_type = 'delete', 'deleted', 'edited') AS reason, commit_version
FROM ({latest_changes_sql(_CHANGES_BEFORE_HITS, per="qid, rank")})
WHERE change_type = 'delete' OR content IS DISTINCT FROM served
"""

QUESTION_COVERAGE = f"""
SELECT array_to_string({terms_sql("question")}, ' ') AS wording, count(DISTINCT qid) AS n_asked,
    count(DISTINCT qid) FILTER (covered IS NULL) AS n_uncovered, max(asked_at) AS last_asked_at
FROM questions
LEFT JOIN (SELECT qid, true AS covered FROM ({VALID_HITS}) WHERE distance <= 0.9) USING (qid)
WHERE wording <> '' GROUP BY wording
"""


def _first_relevant_ranks_sql(chunks_query: str) -> str:
    """Return SQL for the rank of the first relevant hit for each benchmark passage.

    A hit is relevant if its document contains the passage. Passages that appear in no document
    are excluded.
    """
    return f"""
    SELECT qid, min(rank) AS first_rank
    FROM (
        SELECT item_id AS qid, doc_id FROM benchmark b JOIN documents d ON contains(d.text, b.text)
    )
    LEFT JOIN ({passage_hits_sql(chunks_query)}) USING (qid, doc_id)
    GROUP BY qid
    """


HIT_RATES = f"""
SELECT k::INTEGER AS k, count(qid) AS n_questions, count(*) FILTER (first_rank <= k) AS n_found,
    n_found / nullif(n_questions, 0) AS hit_rate
FROM range(1, 5) AS depths(k) LEFT JOIN ({_first_relevant_ranks_sql(WORD_CHUNKS)}) ON true
GROUP BY depths.k
"""

CHUNK_SETTING_SCORES = "UNION ALL".join(f"""(
    WITH tried AS MATERIALIZED ({word_chunks_sql(size, overlap)})
    SELECT {size} AS chunk_size, {overlap} AS chunk_overlap, count(*) AS n_chunks,
        coalesce(sum(n_tokens), 0)::BIGINT AS total_tokens,
        (SELECT avg((first_rank IS NOT NULL)::INTEGER) FROM ({_first_relevant_ranks_sql("FROM tried")}))
            AS hit_rate
    FROM tried
    )""" for size, overlap in CHUNK_SETTINGS)

GRADED_QUALITY = f"""
WITH relevant AS (
    SELECT *, row_number() OVER (PARTITION BY qid ORDER BY grade DESC) AS ideal_rank
    FROM ({JUDGED_PAIRS}) WHERE grade >= 1
)
SELECT qid, count(*)::INTEGER AS n_relevant, count(rank) / count(*) AS recall,
    coalesce(1 / min(rank), 0) AS reciprocal_rank,
    round(coalesce(sum(grade / log2(rank + 1)), 0)
        / sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 4), 12) AS ndcg
FROM relevant LEFT JOIN ({TOP_HITS}) USING (qid, id) GROUP BY qid
"""

RECALL_CURVE = f"""
WITH stored AS MATERIALIZED ({CHUNK_VECTORS}), centres AS MATERIALIZED (
    FROM stored
    QUALIFY row_number() OVER (ORDER BY md5(id::VARCHAR)) <= ceil(sqrt(count(*) OVER ()))
), members AS (
    SELECT m.qid AS id, m.id AS cell
    FROM ({nearest_rows_sql("SELECT id AS qid, embedding FROM stored", "FROM centres", 1)}) m
), scanned AS (
    SELECT p.qid, p.rank AS place, members.id
    FROM ({nearest_rows_sql(TEST_VECTORS, "FROM centres", 32)}) p JOIN members ON members.cell = p.id
), truth AS MATERIALIZED ({NEAREST_VECTORS_SQL})
SELECT n_probe,
    count(truth.id) / nullif((SELECT count(*) FROM truth), 0) AS recall,
    count(scanned.id)
        / nullif((SELECT count(DISTINCT qid) FROM truth) * (SELECT count(*) FROM stored), 0)
        AS scanned_share
FROM unnest([1, 2, 4, 8, 16, 32]) AS depths(n_probe)
LEFT JOIN scanned ON place <= n_probe
LEFT JOIN truth ON truth.qid = scanned.qid AND truth.id = scanned.id
GROUP BY n_probe
"""

BEST_THRESHOLD = f"""
WITH curve AS (
    SELECT distance AS threshold, count(*) OVER so_far AS kept, count(*) OVER () AS n_pairs,
        count(*) FILTER (grade >= 1) OVER so_far AS good,
        count(*) FILTER (grade >= 1) OVER () AS wanted
    FROM (SELECT DISTINCT * FROM search_hits WHERE isfinite(distance))
    JOIN ({JUDGED_PAIRS}) USING (qid, id)
    WINDOW so_far AS (ORDER BY distance)
)
SELECT threshold, good / kept AS "precision", good / wanted AS recall,
    2 * good / (kept + wanted) AS f1, n_pairs
FROM curve WHERE wanted > 0 ORDER BY f1 DESC, threshold LIMIT 1
"""
