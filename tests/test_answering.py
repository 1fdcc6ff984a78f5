"""Tests for context building, prompts and model calls. All questions and responses are synthetic."""

import math
import re
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.errors import PythonException

from citeloom.functions.prompts import DEFAULT_TEMPLATE, fill_template
from citeloom.models.calls import Endpoint
from citeloom.models.chat import ServedChatModel
from citeloom.models.tokenizers import WordTokenizer
from citeloom.operators.hits import build_context, fit_to_budget, get_valid_hits
from citeloom.operators.replies import get_logged_answers
from citeloom.plans.answering import (
    Assistant,
    import_logged_answers,
    open_answer_table,
    make_logged_retriever,
)
from citeloom.plans.inference import embed_cached, generate_cached
from citeloom.queries import answers, changes, indexing, upkeep
from citeloom.queries.inputs import Dataset
from citeloom.sources.datasets import CHUNK_SCHEMA, SCHEMAS
from tests.support import brute_force
from tests.support.comparing import group_rows_by_key, collect_sorted_rows
from tests.support.datasets import (
    START_TIME,
    read_rows,
    make_response_body,
    write_dataset,
)
from tests.support.fakes import (
    NO_BACKOFF_RETRIES,
    CallLog,
    RecordingEmbedder,
    RecordingModel,
)


@pytest.fixture
def log(tmp_path):
    return CallLog(tmp_path / "calls")


def load_non_null_chunks(data_dir):
    rows = read_rows(data_dir, "doc_chunks")
    return {row["id"]: row for row in rows if row["content"] is not None}


def load_question_texts(data_dir):
    return {row["qid"]: row["question"] for row in read_rows(data_dir, "questions")}


@pytest.mark.parametrize(
    "template", ["{answer}", "{}", "{question!r}", "{context:>9}", "{"]
)
def test_fill_template_rejects_unsupported_placeholders(spark, template):
    with pytest.raises(ValueError):
        fill_template(template)


def test_fill_template_inserts_values_literally(spark):
    df = spark.createDataFrame(
        [("{question} %s $1", None)], "context string, question string"
    )
    prompt = df.select(fill_template("{{{context}}} 100% [{question}]")).first()[0]
    assert prompt == "{{question} %s $1} 100% []"


def test_context_is_truncated_at_first_hit_over_token_budget(spark, data_dir):
    chunks = load_non_null_chunks(data_dir)
    hits = {qid: set() for qid in load_question_texts(data_dir)}
    for qid, chunk_id, distance in map(dict.values, read_rows(data_dir, "search_hits")):
        if (
            qid in hits
            and chunk_id in chunks
            and distance is not None
            and math.isfinite(distance)
        ):
            hits[qid].add((distance, chunk_id))

    expected = []
    for qid in sorted(hits):
        ranked_chunks = [chunks[chunk_id] for _, chunk_id in sorted(hits[qid])]
        token_counts = (
            brute_force.count_pieces(chunk["content"]) for chunk in ranked_chunks
        )
        running_totals = [
            total for total in accumulate(token_counts, initial=0) if total <= 2000
        ]
        n_kept = len(running_totals) - 1
        context = brute_force.context(ranked_chunks[:n_kept])
        expected.append(
            (qid, context, n_kept, len(ranked_chunks) - n_kept, running_totals[-1])
        )
    assert (
        collect_sorted_rows(answers.fit_context_to_budget(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("n_unasked", [0, 40])
def test_fit_to_budget_handles_null_empty_duplicate_and_malformed_rows(
    spark, n_unasked
):
    rows = [
        (1, "a", 0, "one two"),
        (2, None, None, ""),
        (3, "c", 0, None),
        (5, "e", 0, "x " * 9),
    ]
    rows += [(4, "d", 1, "twice")] * 2 + [
        (chunk_id, "f", 0, "w") for chunk_id in range(10, 20 + n_unasked)
    ]
    # A synthetic chunk with invalid UTF-8 that no hit references.
    malformed_df = spark.sql("SELECT 6L, 'g', 0, string(X'FF')")
    chunks_df = spark.createDataFrame(
        [*rows, (None, "h", 0, "lost")], CHUNK_SCHEMA
    ).union(malformed_df)
    hit_rows = [
        (1, 1, 0.1),
        (1, 1, 0.1),
        (1, 2, 0.1),
        (1, 3, 0.0),
        (1, 5, 0.2),
        (1, 10, 0.3),
    ]
    hit_rows += [
        (2, 4, 0.5),
        (3, 1, None),
        (3, None, 0.1),
        (3, 99, 0.1),
        (4, 5, 0.1),
        (4, 2, 0.2),
    ]
    hit_rows += [(None, chunk_id, 0.1) for chunk_id in range(10, 20)]
    valid_hits_df = get_valid_hits(
        spark.createDataFrame(hit_rows, SCHEMAS["search_hits"]), chunks_df
    )
    questions_df = spark.createDataFrame(
        [(None,), (1,), (2,), (3,), (4,)], "qid bigint"
    )
    assert collect_sorted_rows(
        fit_to_budget(questions_df, valid_hits_df, chunks_df, WordTokenizer(), 4)
    ) == [
        (None, "", 0, 0, 0),
        (1, "[a-0] one two\n\n[unknown-0] ", 2, 2, 2),
        (2, "\n\n".join(["[d-1] twice"] * 8), 8, -6, 8),
        (3, "", 0, 0, 0),
        (4, "", 0, 2, 0),
    ]


def test_generate_returns_token_limited_reply_or_error_per_question(spark, data_dir):
    expected = []
    for qid, question in sorted(load_question_texts(data_dir).items()):
        words = brute_force.words(question or "")
        reply = (" ".join(words[:200]), "length" if len(words) > 200 else "stop")
        expected.append(
            (qid, *(reply if words else (None, None)), not words, not words)
        )
    replies = collect_sorted_rows(answers.generate(spark, data_dir))
    assert [(*row[:-1], row[-1] is not None) for row in replies] == expected


def test_generate_cached_reuses_replies_and_retries_only_failures(spark, log, tmp_path):
    def generate(model):
        return generate_cached(
            prompts_df, str(tmp_path / "replies"), model, 1, NO_BACKOFF_RETRIES
        )

    rows = [(1, "fine words"), (1, "fine words"), (2, "flaky")]
    prompts_df = spark.createDataFrame(rows, "qid bigint, prompt string")
    replies_df = generate(RecordingModel(log, fails_on="flaky"))
    assert collect_sorted_rows(replies_df) == [
        (1, "fine", "length", False, None),
        (2, None, None, True, "TimeoutError: no reply"),
    ]
    assert log.take() == ["fine words", "flaky", "flaky", "flaky"]
    assert collect_sorted_rows(generate(RecordingModel(log)), "qid", "content") == [
        (1, "fine"),
        (2, "flaky"),
    ]
    assert log.take() == ["flaky"]


def test_missing_api_token_fails_job_instead_of_each_row(spark, tmp_path):
    model = ServedChatModel(
        Endpoint("https://models.example/v1", "NO_SUCH_VARIABLE"), "small"
    )
    prompts_df = spark.createDataFrame([(1, "hello")], "qid bigint, prompt string")
    with pytest.raises(PythonException, match="NO_SUCH_VARIABLE is not set"):
        generate_cached(prompts_df, str(tmp_path), model)


def test_embed_cached_deduplicates_content_and_isolates_rejected_inputs(
    spark, log, tmp_path
):
    def embed_and_get_failed_ids(embedder):
        rows = collect_sorted_rows(
            embed_cached(
                chunks_df, str(tmp_path / "vectors"), embedder, NO_BACKOFF_RETRIES
            )
        )
        assert len(rows) == len(contents)
        assert all(
            bool(vector) != bool(error)
            for chunk_id, vector, error in rows
            if contents[chunk_id]
        )
        return [chunk_id for chunk_id, _, error in rows if error]

    contents = ["refused", None, *"abcdefghijkl", *"aaaa"]
    chunks_df = spark.createDataFrame(
        list(enumerate(contents)), "id bigint, content string"
    )
    assert embed_and_get_failed_ids(RecordingEmbedder(log, refuses="refused")) == [0]
    assert log.take() == list("abcdefghijkl")
    assert embed_and_get_failed_ids(RecordingEmbedder(log)) == []
    assert log.take() == ["refused"]
    with pytest.raises(ValueError, match="come from"):
        embed_and_get_failed_ids(RecordingEmbedder(log, name="other"))


def test_embedding_falls_back_to_hashed_vectors_without_served_embedder(
    spark, odd_data
):
    checksums = dict(
        collect_sorted_rows(
            indexing.embed_with_served_model(spark, odd_data), "id", "vector_check"
        )
    )
    expected = {
        row["id"]: np.arange(1, 257)
        @ abs(brute_force.hashed_vector(row["content"] or ""))
        or None
        for row in read_rows(odd_data, "doc_chunks")
    }
    assert checksums == pytest.approx(expected)


def test_resumed_run_calls_model_only_for_unanswered_questions(spark, log, tmp_path):
    rows = [(1, "logged"), (2, "refused"), (3, "flaky"), (3, "flaky")]
    questions_df = spark.createDataFrame(rows, "qid bigint, question string")
    response_rows = [
        (1, 1, START_TIME, 200, make_response_body("earlier")),
        (2, 1, START_TIME, 429, "{}"),
    ]
    responses_df = spark.createDataFrame(response_rows, SCHEMAS["chat_replies"])
    retriever = make_logged_retriever(
        spark.createDataFrame([(2, 7, 0.1)], SCHEMAS["search_hits"]),
        spark.createDataFrame([(7, "a.pdf", 3, "rule")], CHUNK_SCHEMA),
    )

    def resume(model):
        table = open_answer_table(spark, str(tmp_path / "answers"))
        import_logged_answers(table, questions_df, responses_df)
        assistant = Assistant(
            retriever, model, template="{question}{context}", retries=NO_BACKOFF_RETRIES
        )
        assistant.answer_into(table, questions_df)
        return collect_sorted_rows(table.read(), "qid", "answer", "origin")

    expected = [
        (1, "earlier", "logged"),
        (2, "refused[a_pdf-3] rule", "new"),
        (3, "flaky", "new"),
    ]
    assert resume(RecordingModel(log, fails_on="flaky")) == [
        *expected[:2],
        (3, None, "new"),
    ]
    assert log.take() == ["flaky"] * 3 + ["refused[a_pdf-3] rule"]
    assert (resume(RecordingModel(log)), log.take()) == (expected, ["flaky"])
    assert (resume(RecordingModel(log)), log.take()) == (expected, [])


def test_committed_answers_are_not_regenerated_after_interruption(spark, log, tmp_path):
    def retrieve_or_interrupt(questions, k):
        if table.state().version == 1 and not interruptions:
            interruptions.append(True)
            raise InterruptedError
        return spark.createDataFrame([], f"qid bigint, rank int, {CHUNK_SCHEMA}")

    table = open_answer_table(spark, str(tmp_path / "answers"))
    interruptions = []
    questions_df = spark.range(30).selectExpr("id AS qid", "string(id) AS question")
    assistant = Assistant(
        retrieve_or_interrupt,
        RecordingModel(log),
        template="{question}",
        answers_per_commit=20,
    )
    with pytest.raises(InterruptedError):
        assistant.answer_into(table, questions_df)
    assert 0 < assistant.answer_into(table, questions_df) < 30
    assert sorted(map(int, log.take())) == list(range(30))
    assert collect_sorted_rows(table.read(), "qid", "answer") == collect_sorted_rows(
        questions_df
    )


def test_rag_answer_indexed_uses_high_recall_hits(spark, data_dir):
    chunks = load_non_null_chunks(data_dir)
    questions = load_question_texts(data_dir)
    queries = brute_force.get_valid_vectors(read_rows(data_dir, "questions"), "qid")
    vectors = brute_force.get_valid_vectors(read_rows(data_dir, "chunk_vectors"), "id")
    vectors = {
        chunk_id: vector for chunk_id, vector in vectors.items() if chunk_id in chunks
    }

    result = collect_sorted_rows(answers.rag_answer_indexed(spark, data_dir))
    in_top_k = []
    assert [row[:2] for row in result] == sorted(questions.items())
    for qid, question, n_hits, hit_ids, sources, answer in result:
        hits = [chunks[int(chunk_id)] for chunk_id in hit_ids.split(",") if chunk_id]
        prompt = DEFAULT_TEMPLATE.format(
            context=brute_force.context(hits), question=question or ""
        )
        assert (
            n_hits == len({hit["id"] for hit in hits}) == (4 if qid in queries else 0)
        )
        assert sources == ",".join(map(brute_force.label, hits))
        assert answer == " ".join(brute_force.words(prompt)[:200])
        if hits:
            kth_distance = brute_force.rank_by_distance(queries[qid], vectors)[3][0]
            in_top_k += [
                brute_force.distance(queries[qid], vectors[h["id"]]) <= kth_distance
                for h in hits
            ]
    assert np.mean(in_top_k) >= 0.9


def test_answers_quote_and_cite_sources_without_served_model(spark, data_dir):
    result = answers.answer_with_served_model(spark, data_dir).collect()
    assert sorted(row.qid for row in result) == sorted(load_question_texts(data_dir))
    answer_lines = [
        (line, row.sources) for row in result for line in row.answer.split("\n")
    ]
    cited_lines = [
        (line, sources) for line, sources in answer_lines if line.startswith("- ")
    ]
    assert len(cited_lines) > len(result) / 2
    assert all(
        line[:-1].rpartition("[")[2] in sources.split(",")
        for line, sources in cited_lines
    )
    assert max(brute_force.count_pieces(row.answer) for row in result) <= 200


def test_reply_cache_key_includes_prompt_model_and_max_tokens(spark, log, tmp_path):
    def get_reply(prompt, max_tokens, model=RecordingModel(log)):
        prompts_df = spark.range(1).selectExpr("id AS qid", f"'{prompt}' AS prompt")
        return (
            generate_cached(prompts_df, str(tmp_path / "replies"), model, max_tokens)
            .first()
            .content
        )

    assert [get_reply("a b c", 2), get_reply("x y z", 2), get_reply("x y z", 9)] == [
        "a b",
        "x y",
        "x y z",
    ]
    get_reply("x y z", 9, RecordingModel(log, name="other"))
    assert len(log.take()) == 4


def test_refreshed_answers_match_synced_index(spark, data_dir, tmp_path):
    def collect_contexts(dataset_dir):
        dataset = Dataset(spark, dataset_dir)
        questions_df = dataset.table("test_questions").drop("embedding")
        contexts_df = build_context(
            questions_df, dataset.build_text_index().search(questions_df)
        )
        return collect_sorted_rows(contexts_df, "qid", "question", "context", "sources")

    current_df = changes.chunk_history(spark, data_dir).filter("to_version IS NULL")
    tables = {
        "doc_chunks": collect_sorted_rows(
            current_df, "id", "url", "chunk_no", "content"
        ),
        "test_questions": [
            tuple(row.values()) for row in read_rows(data_dir, "test_questions")
        ],
    }
    runs = map(collect_contexts, (data_dir, write_dataset(tmp_path, tables)))
    expected = []
    for (*_, old_context, old_sources), (qid, question, context, sources) in zip(*runs):
        prompt = DEFAULT_TEMPLATE.format(context=context, question=question or "")
        answer = " ".join(brute_force.words(prompt)[:200])
        origin = "kept" if context == old_context else "new"
        expected.append((qid, question, answer, sources, old_sources, origin))
    assert collect_sorted_rows(upkeep.refresh_answers(spark, data_dir)) == expected


def test_check_grounding_scores_each_line_against_retrieved_and_cited_hits(
    spark, data_dir
):
    def get_bigrams(text):
        return set(pairwise(re.findall(r"[^\W_]+", text.lower())))

    chunks = load_non_null_chunks(data_dir)
    hits_by_qid = group_rows_by_key(
        answers.source_labels(spark, data_dir), "qid", "rank"
    )
    logged_df = get_logged_answers(Dataset(spark, data_dir).responses())
    expected = []
    for qid, answer in collect_sorted_rows(logged_df, "qid", "answer"):
        for line_no, line in enumerate(answer.split("\n")):
            if bigrams := get_bigrams(re.sub(r"\[\w+-[0-9]+\]", " ", line)):
                hits = hits_by_qid.get(qid, [])
                overlaps = [
                    len(bigrams & get_bigrams(chunks[hit.id]["content"])) / len(bigrams)
                    for hit in hits
                ]
                cited_overlaps = [
                    overlap
                    for overlap, hit in zip(overlaps, hits)
                    if f"[{hit.label}]" in line
                ]
                max_overlap = max(overlaps, default=0)
                source_id = (
                    hits[overlaps.index(max_overlap)].id if max_overlap else None
                )
                expected.append(
                    (
                        qid,
                        line_no,
                        len(bigrams),
                        max_overlap,
                        source_id,
                        max(cited_overlaps, default=None),
                    )
                )
    assert collect_sorted_rows(answers.check_grounding(spark, data_dir)) == expected
