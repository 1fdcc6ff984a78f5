"""DuckDB reference SQL for the chunking queries."""

from __future__ import annotations

from citeloom.queries.inputs_sql import WHITESPACE_CHARS, words_sql

SENTENCES = f"""
SELECT doc_id, (generate_subscripts(found, 1) - 1)::INTEGER AS sentence_no,
    unnest(found) AS sentence
FROM (
    SELECT doc_id, regexp_extract_all(text, '[^.!?]*[.!?]+[{WHITESPACE_CHARS}]*|[^.!?]+') AS found
    FROM documents
)
"""


def word_chunks_sql(size: int = 500, overlap: int = 50) -> str:
    """Return SQL that chunks the documents, with ``size`` and ``overlap`` measured in words."""
    return f"""
    WITH RECURSIVE cut AS (
        SELECT doc_id, sentence_no, if(
            len({words_sql("sentence")}) > {size},
            regexp_extract_all(sentence, '[{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*'),
            [sentence]
        ) AS pieces
        FROM ({SENTENCES})
    ), units AS MATERIALIZED (
        SELECT doc_id, unit, len({words_sql("unit")}) AS n,
            sum(n) OVER (PARTITION BY doc_id ORDER BY sentence_no, piece_no) AS hi, hi - n AS lo
        FROM (
            SELECT doc_id, sentence_no, generate_subscripts(pieces, 1) AS piece_no,
                unnest(pieces) AS unit
            FROM cut
        )
    ), spans AS MATERIALIZED (
        SELECT s.doc_id, s.lo, e.hi, t.lo AS next_lo
        FROM units s
        ASOF JOIN units e ON e.doc_id = s.doc_id AND s.lo + {size} >= e.hi
        LEFT JOIN units f ON f.doc_id = e.doc_id AND f.lo = e.hi AND f.n > 0
        ASOF LEFT JOIN units t
            ON t.doc_id = f.doc_id AND greatest(e.hi - {overlap}, f.hi - {size}, s.lo + 1) <= t.lo
    ), walk AS (
        FROM spans WHERE lo = 0 AND hi > 0
        UNION ALL
        SELECT s.* FROM walk w JOIN spans s ON s.doc_id = w.doc_id AND s.lo = w.next_lo
    )
    SELECT w.doc_id,
        (row_number() OVER (PARTITION BY w.doc_id ORDER BY w.lo) - 1)::INTEGER AS chunk_no,
        regexp_replace(string_agg(unit, '' ORDER BY u.lo), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')
            AS content,
        (w.hi - w.lo)::INTEGER AS n_tokens
    FROM walk w JOIN units u ON u.doc_id = w.doc_id AND u.lo >= w.lo AND u.hi <= w.hi
    GROUP BY w.doc_id, w.lo, w.hi
    """


WORD_CHUNKS = word_chunks_sql()

PDF_CHUNKS = "FROM doc_chunks WHERE url LIKE '%.pdf'"

FIRST_PDF_CHUNKS = f"{PDF_CHUNKS} ORDER BY id LIMIT 10"
