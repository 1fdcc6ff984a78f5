"""DuckDB reference SQL for the context and answer queries."""

from __future__ import annotations

from citeloom.queries.inputs_sql import (
    CITATION_LABEL,
    PARSED_RESPONSES,
    TOP_HITS,
    words_sql,
)
from citeloom.queries.search_sql import text_hits_sql

_PROMPT = """
concat_ws(chr(10),
    'You help staff with policies and roles.',
    'Cite each fact''s source in square brackets.',
    'Use line breaks to keep the answer readable.',
    'Rely on this context alone:',
    context,
    '',
    concat('Question: ', question))
"""

_ECHOED_PROMPT = f"array_to_string({words_sql(_PROMPT)}[:200], ' ')"

_LOGGED_ANSWERS = f"""
SELECT qid, max(attempt) AS attempt, arg_max(answer, attempt) AS answer
FROM ({PARSED_RESPONSES}) WHERE outcome = 'ok' GROUP BY qid
"""


def _contexts_sql(questions_table: str, hits_query: str) -> str:
    return f"""
    SELECT qid, question,
        coalesce(string_agg('[' || label || '] ' || content, chr(10) || chr(10) ORDER BY rank), '')
            AS context,
        count(rank)::INTEGER AS n_hits,
        coalesce(string_agg(label, ',' ORDER BY rank), '') AS sources
    FROM (SELECT DISTINCT qid, question FROM {questions_table})
    LEFT JOIN (SELECT qid, rank, content, {CITATION_LABEL} AS label FROM ({hits_query})) USING (qid)
    GROUP BY qid, question
    """


def echoed_answers_sql(questions_table: str, hits_query: str) -> str:
    """Return SQL for the stub model's answer to each question, given its ranked hits."""
    contexts_query = _contexts_sql(questions_table, hits_query)
    return f"SELECT qid, question, {_ECHOED_PROMPT} AS answer, sources FROM ({contexts_query})"


BEST_HITS = f"SELECT qid, id, url, content, distance FROM ({TOP_HITS}) WHERE rank = 1"

HIT_LABELS = f"SELECT qid, rank, id, {CITATION_LABEL} AS label FROM ({TOP_HITS})"

CONTEXTS = f"SELECT * EXCLUDE (sources) FROM ({_contexts_sql('questions', TOP_HITS)})"

WIDENED_HITS = f"""
WITH placed AS (
    SELECT url, chunk_no::BIGINT AS place, arg_min(content, id) AS content
    FROM doc_chunks WHERE content IS NOT NULL GROUP BY ALL
)
SELECT qid, rank, id, concat_ws(chr(10), b.content, h.content, a.content) AS passage,
    list_count([b.content, h.content, a.content])::INTEGER AS n_chunks
FROM ({TOP_HITS}) h
LEFT JOIN placed b ON b.url = h.url AND b.place + 1 = h.chunk_no
LEFT JOIN placed a ON a.url = h.url AND a.place - 1 = h.chunk_no
"""

PROMPTS = f"SELECT qid, {_PROMPT} AS prompt FROM ({CONTEXTS})"

ECHOED_QUESTIONS = f"""
SELECT qid, if(len(words) > 0, array_to_string(words[:200], ' '), NULL) AS content,
    CASE WHEN len(words) > 200 THEN 'length' WHEN len(words) > 0 THEN 'stop' END AS finish_reason,
    content IS NULL AS failed, if(failed, 'RejectedRequest: the prompt has no words', NULL) AS error
FROM (SELECT DISTINCT qid, {words_sql("question")} AS words FROM questions)
"""

RESPONSE_OUTCOMES = f"""
SELECT qid, attempt, outcome, answer, finish_reason, error_code FROM ({PARSED_RESPONSES})
"""

CITATION_VERDICTS = rf"""
WITH citing AS (
    SELECT qid, attempt,
        list_distinct(regexp_extract_all(answer, '\[([\p{{L}}\p{{N}}_]+-[0-9]+)\]', 1)) AS cited
    FROM ({_LOGGED_ANSWERS})
)
SELECT qid, attempt, len(cited)::INTEGER AS n_cited,
    len(list_filter(cited, lambda c: NOT list_contains(coalesce(offered, []), c)))::INTEGER
        AS n_unknown,
    CASE WHEN n_cited = 0 THEN 'uncited' WHEN n_unknown > 0 THEN 'unsupported' ELSE 'supported' END
        AS verdict
FROM citing
LEFT JOIN (SELECT qid, list(label) AS offered FROM ({HIT_LABELS}) GROUP BY qid) USING (qid)
"""

TEST_ANSWERS = echoed_answers_sql("test_questions", text_hits_sql())

RESUMED_ANSWERS = f"""
SELECT qid, coalesce(l.answer, e.answer) AS answer, if(l.answer IS NULL, 'new', 'logged') AS origin
FROM ({echoed_answers_sql("questions", TOP_HITS)}) e LEFT JOIN ({_LOGGED_ANSWERS}) l USING (qid)
"""
