"""Jobs give the same results when tasks or whole runs break off. The failures are staged."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from citeloom.llm import queries, tasks
from citeloom.llm.language_model import NgramSettings, train_language_model
from citeloom.llm.token_files import read_token_files, write_token_files
from citeloom.sources.scratch import materialize
from citeloom.sources.task_files import resolve_uri
from tests.llm.corpora import make_documents_df, prose
from tests.support.comparing import collect_sorted_rows


def token_round_trip(docs, location):
    vocabulary = queries.training_vocabulary()
    write_token_files(docs, location, vocabulary, block_tokens=300, blocks_per_file=2)
    return read_token_files(docs.sparkSession, location)


def ngram_scores(docs, location):
    return train_language_model(docs, location, NgramSettings(shard_tokens=900)).score(
        docs
    )


@pytest.mark.parametrize(
    ("job", "writer", "n_results"),
    [(token_round_trip, "write_files", 2), (ngram_scores, "build_tries", 0)],
)
def test_a_task_that_is_lost_after_writing_some_files_changes_nothing(
    spark, tmp_path, monkeypatch, job, writer, n_results
):
    def map_and_break_off(rows, function, schema):
        def first_attempt_fails(batches):
            task = TaskContext.get()
            for number, batch in enumerate(function(batches)):
                if (
                    number == n_results
                    and task.partitionId() == task.attemptNumber() == 0
                ):
                    witness.touch()
                    raise OSError("the task is lost")
                yield batch

        is_writer = function.__name__ == writer
        return map_batches(rows, first_attempt_fails if is_writer else function, schema)

    map_batches = tasks.map_batches
    witness = tmp_path / "failed"
    docs = make_documents_df(spark, [prose(seed, seed) for seed in range(80)])
    expected = collect_sorted_rows(job(docs, str(tmp_path / "calm")))
    monkeypatch.setattr(tasks, "map_batches", map_and_break_off)
    assert collect_sorted_rows(job(docs, str(tmp_path / "troubled"))) == expected
    assert witness.exists()


def test_a_stopped_pipeline_repeats_only_its_unfinished_stages(
    spark, odd_corpus, tmp_path, monkeypatch
):
    def keep_low_ids(_spark, docs, _folder):
        working_tables.append(materialize(docs.filter("doc_id BETWEEN 1 AND 3")))
        return working_tables[-1]

    def stages(last_column):
        return [
            ("low", keep_low_ids),
            ("last", lambda _, docs, __: docs.selectExpr(last_column)),
        ]

    working_tables = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", stages("int(raise_error('stopped')) AS doc_id")
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, odd_corpus, str(tmp_path))
    assert [folder.name for folder in tmp_path.glob("[!_]*")] == ["low"]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages("doc_id"))
    finished = corpus_pipeline.run_pipeline(spark, odd_corpus, str(tmp_path))
    assert collect_sorted_rows(finished) == [(1,), (2,), (3,)]
    (working_table,) = working_tables
    file_system, path = resolve_uri(working_table.inputFiles()[0])
    assert not file_system.get_file_info(path).is_file
