"""Persist model parameters as versioned Parquet files for reuse in later sessions.

Model size depends on hyperparameters, such as the number of clusters, and not on data volume.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from citeloom.sources import storage

_FILE_NAME = "parameters.parquet"


def save_model(spark: SparkSession, location: str, parameters: pa.Table) -> None:
    """Save a model's parameters as a new version under ``location``."""
    buffer = pa.BufferOutputStream()
    pq.write_table(parameters, buffer)
    version = (storage.get_max_sequence_number(spark, location, "version") or 0) + 1
    staging_dir = storage.ManagedDirectory(spark, location)
    storage.write_bytes(
        spark, f"{staging_dir.location}/{_FILE_NAME}", buffer.getvalue().to_pybytes()
    )
    staging_dir.publish(storage.format_sequence_name("version", version))


def load_model(spark: SparkSession, location: str) -> pa.Table:
    """Load the latest version of the parameters written by ``save_model``."""
    version = storage.get_max_sequence_number(spark, location, "version")
    if version is None:
        raise FileNotFoundError(f"no model is stored at {location}")
    model_path = (
        f"{location}/{storage.format_sequence_name('version', version)}/{_FILE_NAME}"
    )
    return pq.ParquetFile(pa.BufferReader(storage.read_bytes(spark, model_path))).read()
