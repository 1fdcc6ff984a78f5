"""Tests for keyed tables, catalog tables, the model store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error, when

from citeloom.sources import catalog, scratch, storage, tables, task_files
from citeloom.sources.model_store import load_model, save_model
from citeloom.sources.storage import ManagedDirectory, write_bytes
from citeloom.sources.tables import KeyedTable
from citeloom.streaming.drain import run_foreach_batch
from tests.support.comparing import collect_sorted_rows

SCHEMA = "id bigint, text string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path), SCHEMA, key=["id"], tracked=["id"])


def test_rows_and_metadata_persist_after_reopening(open_table, rows):
    assert open_table().read().isEmpty()
    assert open_table().append(rows((1, "a"), (7, None)), source="x") == 2
    assert open_table().append(rows((3, "c"))) == 1
    table = open_table()
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (3, "c", 2), (7, None, 1)]
    assert table.state().facts == {"source": "x"}
    assert table.state().highest == {"id": 7, "batch_no": 2}


def test_open_rejects_schema_mismatch(spark, open_table):
    with pytest.raises(ValueError, match="holds"):
        KeyedTable(spark, open_table().location, "id bigint", key=["id"])


@pytest.mark.parametrize("broadcast_bytes", [0, tables.MAX_BROADCAST_KEY_BYTES])
def test_reads_latest_row_per_key_before_and_after_compaction(
    open_table, rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEY_BYTES", broadcast_bytes)
    table = open_table()
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    table.merge(
        rows((1, "A"), (2, None), (4, "d")).withColumn("deleted", isnull("text"))
    )
    expected = [(1, "A", 2), (3, "c", 1), (4, "d", 2)]
    assert collect_sorted_rows(table.read()) == expected

    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    table.merge(rows((2, "B")))
    assert collect_sorted_rows(table.read(), "text") == [("A",), ("B",), ("c",), ("d",)]
    change_log = collect_sorted_rows(table.log(after=1), "id", "deleted")
    retained_tombstones = [(2, True)] if broadcast_bytes else []
    assert change_log == [(1, False), (2, False), *retained_tombstones, (4, False)]
    assert collect_sorted_rows(snapshot_df, "text") == [("a",), ("b",), ("c",)]


def test_failed_or_empty_write_leaves_table_unchanged(open_table, rows, tmp_path):
    table = open_table()
    table.append(rows((1, "a")))
    paths_before = set(tmp_path.rglob("*"))
    failing_col = when(col("id") == 3, raise_error("stopped")).otherwise(col("text"))
    with pytest.raises(PySparkException):
        table.merge(
            rows((1, "A"), (3, "c")).coalesce(1).withColumn("text", failing_col)
        )
    assert table.merge(rows()) == 0
    assert set(tmp_path.rglob("*")) == paths_before
    assert collect_sorted_rows(open_table().read()) == [(1, "a", 1)]


def test_read_ignores_uncommitted_staging_files(spark, open_table, rows):
    table = open_table()
    rows((9, "half")).write.parquet(ManagedDirectory(spark, table.location).location)
    open_table().append(rows((1, "a")))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)]


def test_only_one_of_two_writers_publishes(spark, tmp_path):
    first = ManagedDirectory(spark, str(tmp_path))
    second = ManagedDirectory(spark, str(tmp_path))
    write_bytes(spark, f"{first.location}/file", b"first")
    write_bytes(spark, f"{second.location}/file", b"second")
    first.publish("final")
    with pytest.raises(FileExistsError):
        second.publish("final")
    assert (tmp_path / "final" / "file").read_bytes() == b"first"


def test_load_model_returns_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "model"))
    for weight in range(11):
        save_model(spark, str(tmp_path / "model"), pa.table({"weight": [weight]}))
    assert load_model(spark, str(tmp_path / "model")).to_pydict() == {"weight": [10]}


def test_catalog_tables_preserve_rows_and_stream_exactly_once(spark, rows, tmp_path):
    for name in ("incoming", "copied"):
        assert catalog.create_table_if_not_exists(
            spark, name, SCHEMA, str(tmp_path / name)
        ).isEmpty()
    for new_rows in ([(1, "a")], [(2, "b")], []):
        rows(*new_rows).write.insertInto("incoming")
        stream = catalog.read_table_stream(spark, "incoming")
        catalog.write_stream_to_table(stream, "copied", str(tmp_path / "checkpoint"))
    existing_df = catalog.create_table_if_not_exists(
        spark, "copied", SCHEMA, str(tmp_path / "copied")
    )
    assert collect_sorted_rows(existing_df) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="holds"):
        catalog.create_table_if_not_exists(
            spark, "copied", "id bigint", str(tmp_path / "copied")
        )


def test_scratch_scope_uses_shared_storage_and_deletes_only_its_own_tables(
    spark, shared_folder
):
    def get_first_input_file(df):
        return Path(unquote(urlparse(df.inputFiles()[0]).path))

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        scoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert scoped_file.is_relative_to(shared_folder)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_location(
            SimpleNamespace(sparkContext=context, conf={}), "rows"
        )


def test_repeated_merges_limit_directory_count_and_stream_exactly_once(
    spark, open_table, monkeypatch, tmp_path_factory
):
    def run_stream():
        run_foreach_batch(
            table.read_stream(),
            checkpoint,
            lambda batch_df: streamed_rows.extend(batch_df.collect()),
        )

    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = open_table()
    checkpoint = str(tmp_path_factory.mktemp("progress"))
    streamed_rows = []
    table.append(spark.range(100))
    run_stream()
    initial_files = set(table.read().inputFiles())
    for i in range(7):
        table.merge(spark.range(i, i + 2).selectExpr("id", f"'{i}' AS text"))
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert initial_files < set(table.read().inputFiles())
    assert [row[1] for row in collect_sorted_rows(table.read())] == [
        *"01234566",
        *[None] * 92,
    ]
    run_stream()
    assert len(streamed_rows) == 100 + 7 * 2


def test_table_is_compacted_before_reads_require_shuffle(
    open_table, rows, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEY_BYTES", 40)
    table = open_table()
    table.append(rows((1, "a"), (2, "b")))
    table.merge(rows((1, "A"), (2, "B")))
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_sql_view_returns_current_rows_from_any_writer(spark, open_table, rows):
    def query_view():
        return collect_sorted_rows(
            spark.newSession().sql("SELECT id, text FROM notes WHERE text LIKE '%.pdf'")
        )

    open_table().name_as("notes")
    assert query_view() == []
    open_table().append(rows((1, "a.pdf"), (2, "b.pdf"), (3, "c.pdf")))
    open_table().merge(
        rows((1, "A.pdf"), (2, "b.pdf")).withColumn("deleted", col("id") == 2)
    )
    assert query_view() == [(1, "A.pdf"), (3, "c.pdf")]
    open_table().compact()
    spark.sql("DROP VIEW notes")
    open_table().name_as("notes")
    assert query_view() == [(1, "A.pdf"), (3, "c.pdf")]


def test_external_parquet_files_are_imported_or_rejected_but_never_ignored(
    spark, open_table, rows, tmp_path
):
    rows((1, "a")).write.mode("append").parquet(str(tmp_path))
    with pytest.raises(ValueError, match="holds"):
        KeyedTable(spark, str(tmp_path), "id bigint", key=["id"])
    open_table().append(rows((2, "b")))
    assert collect_sorted_rows(open_table().read()) == [(1, "a", 1), (2, "b", 2)]
    rows((3, "c")).write.mode("append").parquet(str(tmp_path))
    with pytest.raises(ValueError, match="another job"):
        open_table()


def test_directory_and_file_writes_are_atomic(spark, tmp_path):
    location = str(tmp_path / "my model")
    with pytest.raises(InterruptedError), storage.new_folder(
        spark, location
    ) as staging_dir:
        write_bytes(spark, f"{staging_dir}/half", b"")
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []

    with storage.new_folder(spark, location) as staging_dir:
        storage.make_dirs(spark, staging_dir)
    dir_uri = storage.as_uri(spark, location)
    with task_files.write_file(dir_uri, "part") as stream:
        stream.write(b"whole")
    with pytest.raises(InterruptedError), task_files.write_file(
        dir_uri, "part"
    ) as stream:
        stream.write(b"wh")
        raise InterruptedError
    assert task_files.open_file(dir_uri, "part").read() == b"whole"
    assert task_files.is_filesystem_available(
        dir_uri
    ) and not task_files.is_filesystem_available("unknown://host/x")
