"""What the jobs' Python tasks have in common: bounded blocks, and models loaded once."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from citeloom.functions.arrow import apply_to_batches, map_batches, release_memory
from citeloom.llm.kernels.arrays import run_offsets, to_offsets
from citeloom.session import ship_package

BLOCK_BYTES = 1 << 20
MAX_BLOCK_ROWS = 1 << 12

Columns = dict[str, Any]
Loaded = TypeVar("Loaded")

_worker_cache: dict[str, Any] = {}


def blocks(values: pa.Array, n_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cover strings with slices of about ``n_bytes``. A longer string is never cut."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    borders = run_offsets(
        to_offsets(sizes + n_bytes // MAX_BLOCK_ROWS + 1)[:-1] // n_bytes
    )
    return map(slice, borders[:-1].tolist(), borders[1:].tolist())


def map_arrow_columns(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields dicts of arrays, which are cast to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    typed.__name__ = function.__name__
    return map_batches(rows, typed, spark_schema)


def map_text_blocks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Turn each block of rows, which holds about ``n_bytes`` of ``text``, into other rows."""

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                function(batch[block]) for block in blocks(batch["text"], n_bytes)
            )

    by_block.__name__ = function.__name__
    return map_arrow_columns(rows, by_block, schema)


def text_struct_column(
    function: Callable[[pa.Array], Columns], fields: str, text: Column
) -> Column:
    """A struct of ``fields`` for each text, which ``function`` computes a block at a time."""
    spark_type = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(spark_type)

    def by_block(texts: pa.Array) -> pa.Array:
        described = [pa.record_batch(function(texts[block])) for block in blocks(texts)]
        structs = (batch.to_struct_array().cast(arrow_type) for batch in described)
        return pa.concat_arrays([pa.array([], arrow_type), *structs])

    by_block.__name__ = function.__name__
    return apply_to_batches(by_block, spark_type, text)


class PerWorker(Generic[Loaded]):
    """An object that each Python worker builds once, from parameters of a bounded size.

    A worker keeps only the latest such object, so the models of earlier jobs take no memory.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Loaded], *parameters: Any
    ):
        ship_package(spark)
        self._recipe = spark.sparkContext.broadcast((build, parameters))
        self._name = uuid.uuid4().hex

    def get(self) -> Loaded:
        """The object of this worker."""
        if self._name not in _worker_cache:
            _worker_cache.clear()
            gc.collect()
            release_memory()
            build, parameters = self._recipe.value
            _worker_cache[self._name] = build(*parameters)
        return _worker_cache[self._name]


def to_signed_int64(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's ``bigint`` holds them."""
    return hashes.view(np.int64)


def unsigned(hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Undo ``signed``."""
    return hashes.to_numpy().view(np.uint64)
