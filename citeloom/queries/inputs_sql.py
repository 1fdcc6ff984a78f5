"""DuckDB SQL for the notions that several queries share.

The ``*_sql`` modules state what the queries beside them return, in the most direct way and without
regard to cost. They expect each table as a view of its name; the tests compare the two results.
"""

from __future__ import annotations

WHITESPACE_CHARS = r"\t\n\v\f\r "


def terms_sql(text: str) -> str:
    """The list of a text's terms."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def words_sql(text: str) -> str:
    """The list of a text's words."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def squared_distance_sql(left: str, right: str) -> str:
    """The rounded squared distance of two vectors."""
    return f"round(list_distance({left}::DOUBLE[], {right}::DOUBLE[]) ** 2, 6)"


def searchable_rows_sql(table: str) -> str:
    """The rows of a table whose vector can be searched."""
    return f"""
    FROM {table}
    WHERE len(embedding) = 128
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 128
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    """


def hashed_slots_sql(rows: str, key: str, text: str) -> str:
    """The non-zero ``slot`` and ``value`` pairs of each row's model-free vector."""
    return f"""
    WITH hashes AS (
        SELECT {key}, ('0x' || md5(term)[:15])::BIGINT AS h
        FROM (SELECT {key}, unnest(list_distinct({terms_sql(text)})) AS term FROM ({rows}))
    ), sums AS (
        SELECT {key}, (h % 256)::INTEGER AS slot, sum(1 - 2 * (h >> 59))::DOUBLE AS total
        FROM hashes GROUP BY ALL HAVING total <> 0
    )
    SELECT {key}, slot, (total / sqrt(sum(total * total) OVER (PARTITION BY {key})))::FLOAT AS value
    FROM sums
    """


def embedded_rows_sql(rows: str, key: str, text: str) -> str:
    """The rows that have a model-free vector, with it as ``embedding``."""
    return f"""
    SELECT * EXCLUDE (slots),
        list_transform(range(256), lambda s: coalesce(slots[s], 0)) AS embedding
    FROM ({rows}) JOIN (
        SELECT {key}, map_from_entries(list((slot::BIGINT, value))) AS slots
        FROM ({hashed_slots_sql(rows, key, text)}) GROUP BY ALL
    ) USING ({key})
    """


def nearest_rows_sql(queries: str, vectors: str, k: int = 4, ties: str = "id") -> str:
    """Each query's ``k`` nearest vectors, with ``rank`` and ``distance``."""
    return f"""
    WITH q AS MATERIALIZED ({queries}), v AS MATERIALIZED ({vectors}), ranked AS (
        SELECT qid, {ties}, {squared_distance_sql("q.embedding", "v.embedding")} AS distance,
            (row_number() OVER (PARTITION BY qid ORDER BY distance, {ties}))::INTEGER AS rank
        FROM q, v QUALIFY rank <= {k}
    )
    FROM ranked JOIN v USING ({ties})
    """


def latest_changes_sql(changes: str = "FROM chunk_changes", per: str = "id") -> str:
    """The deciding change of each id."""
    return f"""
    FROM ({changes}) WHERE change_type IN ('insert', 'update_postimage', 'delete')
    WINDOW strongest_first AS (PARTITION BY {per} ORDER BY commit_version DESC, change_type DESC)
    QUALIFY row_number() OVER strongest_first = 1
    """


TEST_VECTORS = searchable_rows_sql("test_questions")
CHUNK_VECTORS = searchable_rows_sql("chunk_vectors")

CHANGED_CHUNKS = f"""
WITH winners AS ({latest_changes_sql()})
FROM doc_chunks ANTI JOIN winners USING (id)
UNION ALL
SELECT id, url, chunk_no, content FROM winners WHERE change_type <> 'delete'
"""

CITATION_LABEL = r"""
regexp_replace(string_split(coalesce(url, 'unknown'), '/')[-1], '[^\p{L}\p{N}]+', '_', 'g')
    || '-' || coalesce(chunk_no, 0)
"""

VALID_HITS = """
SELECT *, (row_number() OVER (PARTITION BY qid ORDER BY distance, id))::INTEGER AS rank
FROM (SELECT DISTINCT * FROM search_hits WHERE isfinite(distance)) JOIN doc_chunks USING (id)
WHERE content IS NOT NULL
"""

TOP_HITS = f"FROM ({VALID_HITS}) WHERE rank <= 4"

JUDGED_PAIRS = """
SELECT qid, id, max(grade) AS grade FROM relevance_labels WHERE grade IS NOT NULL GROUP BY ALL
"""


def _json_value_sql(path: str, *kinds: str) -> str:
    return f"if(json_type(sound, '$.{path}') IN {[*kinds]}, sound ->> '$.{path}', NULL)"


PARSED_RESPONSES = f"""
WITH calls AS (
    SELECT DISTINCT *, if(try(json_type(body)) = 'OBJECT', body, NULL) AS sound FROM chat_replies
)
SELECT qid, attempt, received_at,
    if(http_status = 200, {_json_value_sql("choices[0].message.content", "VARCHAR")}, NULL) AS answer,
    CASE WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN sound IS NULL THEN 'bad_body'
        WHEN answer IS NULL THEN 'no_content'
        ELSE 'ok' END AS outcome,
    {_json_value_sql("choices[0].finish_reason", "VARCHAR")} AS finish_reason,
    {_json_value_sql("error.code", "VARCHAR")} AS error_code,
    {_json_value_sql("model", "VARCHAR")} AS model,
    {_json_value_sql("usage.prompt_tokens", "BIGINT", "UBIGINT")}::BIGINT AS prompt_tokens,
    {_json_value_sql("usage.completion_tokens", "BIGINT", "UBIGINT")}::BIGINT AS completion_tokens
FROM calls
"""
