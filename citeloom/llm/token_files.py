"""Write a tokenised corpus as entropy-coded binary files and read it back in parallel.

Directory layout:

===================  ===========================================================================
``frequencies.bin``  Token id frequencies, shared by all blocks (32 bits each)
``part-*.rans``      Blocks of whole documents, in ascending ``doc_id`` order across sorted files
``index``            Parquet table of each block's location, ``doc_id`` range and token offset
===================  ===========================================================================

Each block contains a header (magic bytes, body size, body CRC-32, document count, null ``doc_id``
count), the document ids and lengths (64 bits each), and the token ids encoded by
``kernels.rans``. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from citeloom.learning.sums import sum_over_rows
from citeloom.llm.kernels import rans
from citeloom.llm.kernels.arrays import from_binaries, to_binaries, to_offsets
from citeloom.llm.selection import select_texts
from citeloom.llm.tasks import (
    Columns,
    PerWorker,
    blocks,
    map_text_blocks,
    map_arrow_columns,
)
from citeloom.llm.tokens import TokenVocabulary, get_id_dtype
from citeloom.operators.ordering import running_totals
from citeloom.operators.relational import by_key
from citeloom.session import unless_set
from citeloom.sources import storage
from citeloom.sources.scratch import materialize, scratch_scope
from citeloom.sources.task_files import open_file, write_file

_BLOCK_MAGIC = b"rANS"
_BLOCK_HEADER = struct.Struct("<4sQIII")
_FREQUENCIES_FILE = "frequencies.bin"
_BLOCK_INDEX_SCHEMA = (
    "file string, offset bigint, n_bytes bigint, n_tokens bigint, "
    "first_doc_id bigint, last_doc_id bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SCRATCH_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def _encode_block(docs: pa.RecordBatch, freq_table: rans.FrequencyTable) -> bytes:
    token_ids, offsets = from_binaries(
        docs["ids"], get_id_dtype(len(freq_table.frequencies))
    )
    doc_index = np.array(
        [docs["doc_id"].fill_null(0).to_numpy(), np.diff(offsets)], "<i8"
    )
    body = doc_index.tobytes() + rans.encode(token_ids, freq_table)
    n_null_ids = docs["doc_id"].null_count
    return (
        _BLOCK_HEADER.pack(
            _BLOCK_MAGIC, len(body), zlib.crc32(body), len(docs), n_null_ids
        )
        + body
    )


def _decode_block(
    block: bytes,
    freq_table: rans.FrequencyTable,
    start: int,
    id_range: tuple[int, int] | None,
) -> Columns:
    magic, size, checksum, n_docs, n_null_ids = _BLOCK_HEADER.unpack_from(
        block.ljust(_BLOCK_HEADER.size)
    )
    body = block[_BLOCK_HEADER.size :]
    if (magic, size, checksum) != (_BLOCK_MAGIC, len(body), zlib.crc32(body)):
        raise rans.CorruptBlockError("a block of token ids doesn't match its checksum")
    doc_ids, lengths = doc_index = np.frombuffer(body, "<i8", 2 * n_docs).reshape(2, -1)

    first, end = 0, n_docs
    if id_range is not None:
        first = n_null_ids + np.searchsorted(doc_ids[n_null_ids:], id_range[0])
        end = max(
            first,
            n_null_ids + np.searchsorted(doc_ids[n_null_ids:], id_range[1], "right"),
        )
    offsets = to_offsets(lengths)[first : end + 1]
    token_ids = rans.decode(
        body[doc_index.nbytes :], freq_table, int(offsets[0]), int(offsets[-1])
    )
    return {
        "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)[first:end],
        "start": start + offsets[:-1],
        "n_tokens": lengths[first:end],
        "ids": to_binaries(
            token_ids.astype(get_id_dtype(len(freq_table.frequencies))),
            offsets - offsets[0],
        ),
    }


def _tokenize_documents(docs: DataFrame, vocabulary: TokenVocabulary) -> DataFrame:
    encoder = vocabulary.encoder(docs.sparkSession)

    def encode_texts(block: pa.RecordBatch) -> Columns:
        return {
            "doc_id": block["doc_id"],
            "ids": to_binaries(*encoder.get().encode(block["text"])),
        }

    tokenized_df = map_text_blocks(
        select_texts(docs), encode_texts, "doc_id bigint, ids binary"
    )
    with unless_set(docs.sparkSession, _SCRATCH_COMPRESSION_CONF):
        return materialize(tokenized_df.withColumn("tie", xxhash64("ids")))


def _build_frequency_table(
    tokenized_df: DataFrame, vocabulary_size: int
) -> rans.FrequencyTable:
    def add_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for block in blocks(batch["ids"]):
            token_ids, _ = from_binaries(
                batch["ids"][block], get_id_dtype(vocabulary_size)
            )
            counts += np.bincount(token_ids, minlength=vocabulary_size)

    counts = sum_over_rows(tokenized_df.select("ids"), (vocabulary_size,), add_counts)
    return rans.FrequencyTable.from_counts(counts)


def _write_blocks(
    sorted_df: DataFrame,
    freq_table: rans.FrequencyTable,
    dir_uri: str,
    block_bytes: int,
    blocks_per_file: int,
) -> DataFrame:
    """Write each partition's documents as encoded blocks and return one index row per block."""
    table_cache = PerWorker(
        sorted_df.sparkSession, rans.FrequencyTable, freq_table.frequencies
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_blocks = (
            batch[block]
            for batch in batches
            for block in blocks(batch["ids"], block_bytes)
        )
        for file_idx, file_blocks in groupby(
            enumerate(doc_blocks), lambda pair: pair[0] // blocks_per_file
        ):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_idx:05d}.rans"
            )
            with write_file(dir_uri, file_name) as stream:
                for _, docs in file_blocks:
                    offset, block = stream.tell(), _encode_block(
                        docs, table_cache.get()
                    )
                    stream.write(block)
                    yield {
                        "file": [file_name],
                        "offset": [offset],
                        "n_bytes": [len(block)],
                        "n_tokens": [docs["n_tokens"].sum()],
                        "first_doc_id": docs["doc_id"][:1],
                        "last_doc_id": docs["doc_id"][-1:],
                    }

    return map_arrow_columns(sorted_df, write_files, _BLOCK_INDEX_SCHEMA)


def write_token_files(
    docs: DataFrame,
    location: str,
    vocabulary: TokenVocabulary,
    block_tokens: int = 1 << 21,
    blocks_per_file: int = 128,
) -> None:
    """Tokenise ``text`` and write the token ids to a new directory in ascending ``doc_id`` order.

    Token frequencies are computed over the whole corpus. Tasks write files directly, so
    ``location`` must be on a file system that PyArrow can access from the executors. The directory
    becomes visible only after the write completes.

    A null or empty text is stored as just the end-of-document token. Documents are never split, so
    a very long one produces a block larger than ``block_tokens``. Duplicate rows are kept, and
    null ``doc_id`` values sort first. Other columns are ignored. Empty input produces a directory
    with no blocks.
    """
    spark = docs.sparkSession
    bytes_per_token = vocabulary.dtype.itemsize
    with storage.new_folder(spark, location) as staging_dir, scratch_scope():
        tokenized_df = _tokenize_documents(docs, vocabulary)
        freq_table = _build_frequency_table(tokenized_df, vocabulary.size)
        freq_bytes = freq_table.frequencies.astype("<u4").tobytes()
        storage.write_bytes(spark, f"{staging_dir}/{_FREQUENCIES_FILE}", freq_bytes)

        sort_keys = ["doc_id", "tie"]
        sorted_df = tokenized_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df = sorted_df.selectExpr(
            "doc_id", "ids", f"length(ids) DIV {bytes_per_token} AS n_tokens"
        )
        dir_uri = storage.as_uri(spark, staging_dir)
        blocks_df = _write_blocks(
            sorted_df,
            freq_table,
            dir_uri,
            block_tokens * bytes_per_token,
            blocks_per_file,
        )
        index_df = running_totals(
            materialize(blocks_df), ["file", "offset"], end="n_tokens"
        ).rows
        index_df = index_df.withColumn("start", col("end") - col("n_tokens")).drop(
            "end"
        )
        index_df.write.parquet(f"{staging_dir}/index")


def read_token_files(
    spark: SparkSession, location: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read the output of ``write_token_files``, optionally filtered to a ``doc_id`` range.

    Returns one row per document: ``doc_id``, ``start`` (the token count of all preceding
    documents), ``n_tokens`` and the packed ``ids``. Both bounds of ``between`` are inclusive.
    Blocks are distributed across tasks regardless of file boundaries, and a partial block is
    decoded from its nearest checkpoint. Corrupt data fails the job.
    """
    freq_bytes = storage.read_bytes(spark, f"{location}/{_FREQUENCIES_FILE}")
    table_cache = PerWorker(
        spark, rans.FrequencyTable, np.frombuffer(freq_bytes, "<u4")
    )
    dir_uri = storage.as_uri(spark, location)
    index_df = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start bigint").parquet(
        f"{location}/index"
    )
    if between is not None:
        min_id, max_id = map(lit, between)
        within_upper_bound = coalesce("first_doc_id", max_id) <= max_id
        index_df = index_df.filter(within_upper_bound & (col("last_doc_id") >= min_id))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(dir_uri, entry["file"]) as stream:
                block = stream.read_at(entry["n_bytes"], entry["offset"])
            yield _decode_block(block, table_cache.get(), entry["start"], between)

    return map_arrow_columns(
        by_key(index_df, "file", "offset"), read_blocks, _DOCUMENT_SCHEMA
    )
