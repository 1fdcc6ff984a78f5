"""End-to-end tests from folder to answers: reruns, interruptions, worker crashes and the CLI."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from citeloom.cli import main
from citeloom.models.chat import EchoModel
from citeloom.models.embedders import HashingEmbedder
from citeloom.plans.knowledge_base import KnowledgeBase, Locations, answer_from_files
from citeloom.queries import chunks, upkeep
from citeloom.sources.files import scan_files
from citeloom.sources.storage import ManagedDirectory
from tests.support import brute_force
from tests.support.comparing import group_rows_by_key, collect_sorted_rows
from tests.support.datasets import read_rows
from tests.support.fakes import (
    CallLog,
    CrashingEmbedder,
    RecordingEmbedder,
    RecordingModel,
    RecordingParser,
    dying_parser,
)
from tests.support.files import make_text_pdf, write_files

# The policies are synthetic test data, and the last file is deliberately truncated.
LEAVE = "Leave is 25 days."
PAY = "Pay comes monthly."
BADGE = "Badges are blue."
FILES = {
    "leave.pdf": make_text_pdf(LEAVE),
    "copy of leave.pdf": make_text_pdf(LEAVE),
    "pay.pdf": make_text_pdf(PAY),
    "broken.pdf": make_text_pdf(BADGE)[:-9],
}
CHUNKS = [("copy of leave.pdf", LEAVE), ("leave.pdf", LEAVE), ("pay.pdf", PAY)]
SOURCES = [(1, "copy_of_leave_pdf-0,leave_pdf-0,pay_pdf-0"), (2, "")]


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "files", FILES)


@pytest.fixture
def locations(tmp_path):
    return Locations.under(str(tmp_path / "base"))


@pytest.fixture
def questions(spark):
    return spark.createDataFrame(
        [(1, "How much leave?"), (2, None)], "qid bigint, question string"
    )


def test_rerun_is_idempotent_and_makes_no_model_calls(
    folder, questions, locations, tmp_path
):
    def run_pipeline():
        answers_df = answer_from_files(
            folder, questions, locations, HashingEmbedder(), model
        )
        return collect_sorted_rows(answers_df), set(tmp_path.rglob("*.parquet"))

    model = RecordingModel(CallLog(tmp_path / "calls"))
    first_answers, parquet_files = run_pipeline()
    assert [(row[0], row[3]) for row in first_answers] == SOURCES
    assert first_answers[0][2].endswith(f"[pay_pdf-0] {PAY} Question: How much leave?")
    assert len(model.log.take()) == 2
    assert (run_pipeline(), model.log.take()) == ((first_answers, parquet_files), [])


def test_empty_knowledge_base_answers_without_sources(questions, locations, tmp_path):
    folder = write_files(tmp_path / "files", {})
    answers_df = answer_from_files(
        folder, questions, locations, HashingEmbedder(), EchoModel()
    )
    assert collect_sorted_rows(
        answers_df.dropna(subset="answer"), "qid", "sources"
    ) == [(1, ""), (2, "")]


def test_pipeline_resumes_after_interruption_at_each_stage(
    spark, folder, questions, locations, monkeypatch
):
    original_publish = ManagedDirectory.publish
    interrupted_stages = []

    def publish_and_interrupt(staging_dir, name):
        original_publish(staging_dir, name)
        if int(name.rpartition("-")[2]) > 0:
            interrupted_stages.append(
                staging_dir.location.partition("/base/")[2].partition("/")[0]
            )
            raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(ManagedDirectory, "publish", publish_and_interrupt)
    stages = ["raw", "failures", "chunks", "index", "answers"]
    for _ in stages:
        with pytest.raises(Exception, match="stopped on purpose"):
            answer_from_files(
                folder, questions, locations, HashingEmbedder(), EchoModel()
            )
    answers_df = answer_from_files(
        folder, questions, locations, HashingEmbedder(), EchoModel()
    )

    base = KnowledgeBase(spark, locations)
    assert interrupted_stages == stages
    assert collect_sorted_rows(answers_df, "qid", "sources") == SOURCES
    assert collect_sorted_rows(base.chunks.log(), "url", "content") == CHUNKS
    failures = collect_sorted_rows(base.failures.read(), "url", "error")
    assert failures == [("broken.pdf", "ValueError: the PDF is cut short")]


def test_worker_crashes_do_not_lose_or_duplicate_chunks(spark, folder, locations):
    base = KnowledgeBase(
        spark, locations, CrashingEmbedder(), parsers={"pdf": dying_parser}
    )
    entries_df = base.refresh(folder).entries()
    assert collect_sorted_rows(entries_df, "url", "content") == CHUNKS
    assert len(set(collect_sorted_rows(entries_df, "id"))) == len(CHUNKS)


def test_refresh_parses_and_embeds_only_new_files(spark, folder, locations, tmp_path):
    parse_log = CallLog(tmp_path / "parsed")
    embed_log = CallLog(tmp_path / "embedded")

    def refresh(base_locations):
        parsers = {"pdf": RecordingParser(parse_log)}
        base = KnowledgeBase(
            spark, base_locations, RecordingEmbedder(embed_log), parsers=parsers
        )
        return collect_sorted_rows(base.refresh(folder).entries())

    write_files(
        tmp_path / "files", {"copy of leave.pdf": make_text_pdf("An edited copy.")}
    )
    first_entries = refresh(locations)
    assert parse_log.take() == embed_log.take() == ["An edited copy.", LEAVE, PAY]
    write_files(
        tmp_path / "files",
        {"badge.pdf": make_text_pdf(BADGE), "pay.pdf": make_text_pdf("Unseen.")},
    )
    second_entries = refresh(locations)
    assert second_entries[:3] == first_entries and len(second_entries) == 4
    assert refresh(locations) == second_entries
    assert parse_log.take() == embed_log.take() == [BADGE]

    assert (
        refresh(replace(locations, checkpoint=str(tmp_path / "new checkpoint")))
        == second_entries
    )
    assert embed_log.take() == []


def test_changed_file_propagates_to_both_indexes_and_answers(
    spark, folder, locations, questions, tmp_path
):
    def get_top_source(n_probe):
        answers_df = base.answer(
            questions.filter("qid = 1"), EchoModel(), k=1, n_probe=n_probe
        )
        return answers_df.first().sources

    parse_log = CallLog(tmp_path / "parsed")
    base = KnowledgeBase(spark, locations, parsers={"pdf": RecordingParser(parse_log)})
    base.refresh(folder)
    unchanged_rows = collect_sorted_rows(
        base.chunks.chunks().filter("url <> 'pay.pdf'")
    )
    assert get_top_source(n_probe=8).endswith("leave_pdf-0")
    parse_log.take()

    changed_files = {
        "pay.pdf": make_text_pdf("How much leave?"),
        "leave.pdf": b"%PDF-damaged",
    }
    files_df = scan_files(spark, write_files(tmp_path / "files", changed_files))
    assert base.replace_changed_files(files_df) == 1
    assert parse_log.take() == ["How much leave?"]
    states = [table.state() for table in (base.raw, base.chunks, base.failures)]
    assert (base.replace_changed_files(files_df), parse_log.take()) == (0, [])
    assert [table.state() for table in (base.raw, base.chunks, base.failures)] == states
    assert (
        collect_sorted_rows(base.chunks.chunks().filter("url <> 'pay.pdf'"))
        == unchanged_rows
    )
    assert collect_sorted_rows(base.failures.read(), "url") == [
        ("broken.pdf",),
        ("leave.pdf",),
    ]

    base.compact()
    assert base.update_index().entries().count() == 3
    assert get_top_source(n_probe=None) == get_top_source(n_probe=8) == "pay_pdf-0"


def test_cli_refreshes_and_answers(spark, folder, questions, tmp_path, capsys):
    def run_cli(*args):
        main(["--root", str(tmp_path / "base"), *map(str, args)])
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="run refresh first"):
        run_cli("status")
    assert "unreadable file versions: 1\nchunks: 3\n" in run_cli("refresh", folder)
    output = run_cli("show", "chunks", "--like", "pay%")
    assert PAY in output and LEAVE not in output
    assert "broken.pdf" in run_cli("show", "raw", "--rows", 1)
    assert run_cli("ask", "When does pay come?").startswith(
        "- Pay comes monthly [pay_pdf-0]"
    )
    assert run_cli("ask", "Leave?", "--hits", 1).endswith(
        "Sources: copy_of_leave_pdf-0\n"
    )

    questions.write.parquet(str(tmp_path / "questions"))
    run_cli("answer", tmp_path / "questions", tmp_path / "answers")
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "answers")), "qid", "sources"
        )
        == SOURCES
    )
    assert run_cli("withdraw", "%leave.pdf") == "files withdrawn: 2\n"
    assert "|pay.pdf|\n+" in run_cli("sql", "SELECT min(url) AS url FROM chunks")


def test_cli_accepts_custom_parser(spark, folder, tmp_path, capsys):
    lenient_parser_spec = "pdf=citeloom.parsers.markup:text_lines"
    main(
        [
            "--root",
            str(tmp_path / "base"),
            "--parser",
            lenient_parser_spec,
            "refresh",
            folder,
        ]
    )
    assert "unreadable file versions: 0" in capsys.readouterr().out


def test_new_file_triggers_model_calls_only_for_changed_prompts(
    spark, folder, locations, tmp_path
):
    def refresh_and_answer(**kwargs):
        base.refresh(folder)
        return collect_sorted_rows(
            base.answer(questions_df, model, k=1, **kwargs), "qid", "origin", "answer"
        )

    rows = [(1, "When does pay come?"), (2, "Are badges blue?")]
    questions_df = spark.createDataFrame(rows, "qid bigint, question string")
    base = KnowledgeBase(spark, locations)
    model = RecordingModel(CallLog(tmp_path / "calls"))
    first_answers = refresh_and_answer()
    write_files(tmp_path / "files", {"badge.pdf": make_text_pdf(BADGE)})
    cached_row, new_row = refresh_and_answer()
    assert (
        cached_row == (1, "kept", first_answers[0][2])
        and new_row[1] == "new"
        and BADGE in new_row[2]
    )
    assert len(model.log.take()) == 3
    assert refresh_and_answer(max_tokens=2) == [
        (1, "new", "You help"),
        (2, "new", "You help"),
    ]


def test_interrupted_withdrawal_resumes_and_file_is_not_reingested(
    spark, folder, locations, tmp_path
):
    base = KnowledgeBase(spark, locations)
    remaining_entries = collect_sorted_rows(
        base.refresh(folder).entries().filter("url <> 'leave.pdf'")
    )
    base.chunks = None
    with pytest.raises(AttributeError):
        base.withdraw(col("path") == "leave.pdf")
    assert KnowledgeBase(spark, locations).withdraw(col("path") == "leave.pdf") == 0

    base = KnowledgeBase(
        spark, replace(locations, checkpoint=str(tmp_path / "new checkpoint"))
    )
    assert collect_sorted_rows(base.refresh(folder).entries()) == remaining_entries
    assert "leave.pdf" not in dict(
        collect_sorted_rows(base.inventory(), "path", "loaded")
    )


def test_deletes_chunks_and_index_entries_only_for_expired_files(spark, sample_data):
    chunks_by_url = group_rows_by_key(
        chunks.project_chunks(spark, sample_data), "url", "chunk_no"
    )
    expected = []
    for file in read_rows(sample_data, "raw_files"):
        contents = [row.content for row in chunks_by_url.get(file["path"], [])]
        is_expired = file["modification_time"].year < 2024
        n_entries = sum(
            brute_force.hashed_vector(content).any() for content in contents
        )
        counts = [(n, 0 if is_expired else n) for n in (len(contents), n_entries)]
        expected.append((file["path"], is_expired, *counts[0], *counts[1]))
    assert collect_sorted_rows(
        upkeep.delete_expired_documents(spark, sample_data)
    ) == sorted(expected)
