"""Product quantization (PQ) index (Jegou et al., 2011) with one byte per subvector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from citeloom.functions.arrow import apply_to_batches, to_matrix
from citeloom.functions.centres import closest
from citeloom.functions.vectors import distance
from citeloom.learning.centroids import load_block, save_block
from citeloom.learning.clustering import train_codebooks
from citeloom.operators.neighbours import DEFAULT_HITS, nearest
from citeloom.operators.relational import cached, selective_join, top_per_group
from citeloom.sources.tables import KeyedTable

_CODES_PER_SUBVECTOR = 256


def _code_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, f"{location}/codes", "id bigint, code binary", key=["id"])


def _pq_encode(codebooks: np.ndarray) -> Column:
    """Encode each subvector of ``embedding`` as the one-byte index of its nearest codeword."""
    codebooks_f32 = codebooks.astype(np.float32)

    def encode(vectors: pa.Array) -> pa.Array:
        subvectors = np.hsplit(to_matrix(vectors, np.float32), len(codebooks_f32))
        codes = np.column_stack(
            [closest(sub, codebook) for sub, codebook in zip(subvectors, codebooks_f32)]
        )
        return pa.array(map(bytes, codes.astype(np.uint8)), pa.binary())

    return apply_to_batches(encode, "binary", "embedding")


class CompressedIndex:
    """A fully built PQ index at ``location``. Stores ids, codes and codebooks, not full vectors."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = _code_table(spark, location)
        metadata = self.table.state().facts
        if "n_bytes" not in metadata:
            raise FileNotFoundError(f"there is no finished index at {location}")
        concatenated_codebooks = load_block(spark, f"{location}/codebooks")
        self.codebooks = np.stack(
            np.hsplit(concatenated_codebooks, metadata["n_bytes"])
        )

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        location: str,
        dimension: int,
        n_bytes: int = 32,
        n_passes: int = 1,
    ) -> CompressedIndex:
        """Compress valid vectors to ``n_bytes`` each, or open an already built index unchanged."""
        if dimension % n_bytes:
            raise ValueError(f"n_bytes must divide the dimension {dimension}")
        spark = vectors.sparkSession
        table = _code_table(spark, location)
        if "n_bytes" not in table.state().facts:
            with cached(vectors.select("id", "embedding")) as points:
                codebooks = train_codebooks(
                    points, dimension, n_bytes, _CODES_PER_SUBVECTOR, n_passes
                )
                save_block(spark, f"{location}/codebooks", np.hstack(codebooks))
                table.append(
                    points.select("id", _pq_encode(codebooks).alias("code")),
                    n_bytes=n_bytes,
                )
        return cls(spark, location)

    def search(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        k: int = DEFAULT_HITS,
        n_candidates: int = 100,
    ) -> DataFrame:
        """Retrieve ``n_candidates`` per query using PQ codes, then rerank by exact distance."""
        codebooks = self.codebooks

        def decode(encoded: pa.ChunkedArray) -> np.ndarray:
            codes = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8).reshape(
                len(encoded), -1
            )
            return codebooks[np.arange(len(codebooks)), codes].reshape(len(encoded), -1)

        queries = queries.select("qid", "embedding")
        codes = (
            self.table.read()
            .select("id", "code")
            .withColumnRenamed("code", "embedding")
        )
        candidates = nearest(queries, codes, n_candidates, decode=decode).select(
            "qid", "id"
        )
        rescored = (
            selective_join(candidates, vectors, "id")
            .join(queries.withColumnRenamed("embedding", "asked"), "qid")
            .select("qid", "id", distance("asked", "embedding").alias("distance"))
        )
        ranked = top_per_group(rescored, ["qid"], ["distance", "id"], k)
        return ranked.select("qid", "rank", "id", "distance")
