"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from citeloom.queries import (
    answers,
    answers_sql,
    changes,
    changes_sql,
    chunks,
    chunks_sql,
    documents,
    documents_sql,
    indexing,
    indexing_sql,
    quality,
    quality_sql,
    search,
    search_sql,
)
from tests.support.comparing import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    documents.spread_documents: documents_sql.FILE_DIGESTS,
    documents.detect_format: documents_sql.FILE_FORMATS,
    documents.clean_sections: documents_sql.CLEANED_SECTIONS,
    documents.assemble_document: documents_sql.ASSEMBLED_DOCUMENTS,
    chunks.split_sentences: chunks_sql.SENTENCES,
    chunks.chunk_text: chunks_sql.WORD_CHUNKS,
    chunks.filter_url_like: chunks_sql.PDF_CHUNKS,
    chunks.preview: chunks_sql.FIRST_PDF_CHUNKS,
    changes.change_feed: changes_sql.STAGED_CHANGES,
    changes.net_chunk_changes: changes_sql.NET_CHANGES,
    changes.chunk_history: changes_sql.CHUNK_HISTORY,
    indexing.embed_text: indexing_sql.CHUNK_SLOTS,
    indexing.build_index: indexing_sql.INDEX_ENTRIES,
    indexing.sync_index: indexing_sql.SYNCED_ENTRIES,
    indexing.audit_index: indexing_sql.VECTOR_PROBLEMS,
    search.retrieve: search_sql.RETRIEVED_CHUNKS,
    search.retrieve_after_sync: search_sql.HITS_AFTER_SYNC_SQL,
    search.knn_exact: search_sql.NEAREST_VECTORS_SQL,
    search.knn_filtered: search_sql.NEAREST_PDF_VECTORS_SQL,
    search.knn_within_distance: search_sql.RANGE_SEARCH_SQL,
    search.top_documents: search_sql.NEAREST_DOCUMENTS_SQL,
    search.retrieve_diverse: search_sql.MMR_HITS_SQL,
    search.keyword_search: search_sql.KEYWORD_HITS_SQL,
    search.hybrid_search: search_sql.HYBRID_HITS_SQL,
    search.search_corpus: search_sql.PASSAGE_HITS_SQL,
    answers.top_hit: answers_sql.BEST_HITS,
    answers.source_labels: answers_sql.HIT_LABELS,
    answers.build_context: answers_sql.CONTEXTS,
    answers.widen_hits: answers_sql.WIDENED_HITS,
    answers.render_prompt: answers_sql.PROMPTS,
    answers.generate: answers_sql.ECHOED_QUESTIONS,
    answers.parse_output: answers_sql.RESPONSE_OUTCOMES,
    answers.check_citations: answers_sql.CITATION_VERDICTS,
    answers.rag_answer: answers_sql.TEST_ANSWERS,
    answers.resume_failed_answers: answers_sql.RESUMED_ANSWERS,
    quality.source_usage: quality_sql.SOURCE_USAGE,
    quality.stale_hits: quality_sql.STALE_HITS,
    quality.question_coverage: quality_sql.QUESTION_COVERAGE,
    quality.retrieval_hit_rate: quality_sql.HIT_RATES,
    quality.chunk_size_sweep: quality_sql.CHUNK_SETTING_SCORES,
    quality.graded_retrieval_quality: quality_sql.GRADED_QUALITY,
    quality.index_recall_curve: quality_sql.RECALL_CURVE,
    quality.tune_distance_threshold: quality_sql.BEST_THRESHOLD,
}

# These queries compute input statistics before building their plan, so empty input is an edge case.
METRIC_QUERIES = [
    search.hybrid_search,
    search.retrieve_after_sync,
    quality.stale_hits,
    quality.retrieval_hit_rate,
    quality.chunk_size_sweep,
    quality.index_recall_curve,
    quality.tune_distance_threshold,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", METRIC_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_data, query):
    assert_matches_sql(
        query(spark, empty_data), REFERENCE_SQL_BY_QUERY[query], empty_data
    )
