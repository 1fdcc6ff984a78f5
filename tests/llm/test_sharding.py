"""Tests that shards are balanced in size and stratified by source."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from citeloom.llm import queries
from citeloom.llm.sharding import interleave, write_shards
from tests.llm.corpora import read_rows, write_corpus
from tests.support.comparing import group_rows_by_key, collect_sorted_rows


def assert_balanced(shards, n_shards):
    sizes = [len(shards.get(shard, [])) for shard in range(n_shards)]
    assert set(shards) <= set(range(n_shards)) and max(sizes) - min(sizes) <= 1
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )


def test_each_document_is_assigned_once_and_shards_are_stratified_by_source(
    spark, corpus
):
    rows = read_rows(corpus)
    shards = group_rows_by_key(
        queries.shard_assignments(spark, corpus), "shard", "slot"
    )
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert Counter(
        row[:4] for shard_rows in shards.values() for row in shard_rows
    ) == Counter(expected)
    assert_balanced(shards, 40)
    for source, size in Counter(row["source"] for row in rows).items():
        for shard_rows in shards.values():
            assert abs(sum(row.source == source for row in shard_rows) - size / 40) < 2


def test_skewed_sources_are_spread_evenly_regardless_of_partitioning(spark, tmp_path):
    def build_sharded_df(n_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        source_expr = (
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS source"
        )
        df = session.range(3001, numPartitions=n_partitions)
        df = df.selectExpr("id AS doc_id", source_expr, "-id AS row", "'x' AS slot")
        return interleave(df, 7, seed=seed)

    sharded_df = build_sharded_df(2, seed=0)
    shards = group_rows_by_key(sharded_df, "shard", "slot")
    assert_balanced(shards, 7)
    for rows in shards.values():
        source_counts = Counter(row.source for row in rows)
        assert [
            source_counts["hot"],
            source_counts[None],
            len(source_counts),
        ] == pytest.approx([143] * 3, abs=25)
        assert all(row.row == -row.doc_id for row in rows)
    assert (
        collect_sorted_rows(build_sharded_df(5, seed=0))
        == collect_sorted_rows(sharded_df)
        != collect_sorted_rows(build_sharded_df(2, seed=1))
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    (file,) = tmp_path.glob("shards/shard=3/*.parquet")
    assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == [
        row.doc_id for row in shards[3]
    ]


def test_fewer_rows_than_shards_leaves_some_shards_empty(spark):
    df = spark.range(3).selectExpr("0L AS doc_id", "'a' AS source")
    assert_balanced(group_rows_by_key(interleave(df, 40), "shard", "slot"), 40)


def test_documents_with_null_ids_are_spread_across_shards(spark, tmp_path):
    rows = [{"doc_id": i if i % 3 else None, "text": str(i)} for i in range(3000)]
    sharded_df = queries.shard_assignments(
        spark, write_corpus(tmp_path, {"documents": rows})
    )
    null_id_counts = Counter(
        collect_sorted_rows(sharded_df.filter("doc_id IS NULL"), "shard")
    )
    assert len(null_id_counts) == 40 and max(null_id_counts.values()) < 45
