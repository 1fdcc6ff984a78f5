"""Append-only catalog tables, accessible by name to SQL users and other streaming jobs.

Use a single writer per table: rows that a batch job adds to a streaming sink's directory are not
visible to readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeloom.sources import storage
from citeloom.sources.tables import UNLIMITED_FILE_AGE


def create_table_if_not_exists(
    spark: SparkSession, name: str, schema: str, location: str
) -> DataFrame:
    """Create a Parquet table at ``location`` if it doesn't exist, and return it as a DataFrame.

    Existing data is preserved. Raises ``ValueError`` if the table exists with a different schema.
    """
    expected_schema = StructType.fromDDL(schema)
    if not spark.catalog.tableExists(name):
        storage.make_dirs(spark, location)
        spark.catalog.createTable(
            name, storage.qualify_path(spark, location), "parquet", expected_schema
        )
    df = spark.table(name)
    if (actual_schema := df.schema.simpleString()) != expected_schema.simpleString():
        raise ValueError(
            f"the table {name} holds {actual_schema}, not {expected_schema.simpleString()}"
        )
    return df


def read_table_stream(spark: SparkSession, name: str) -> DataFrame:
    """Read a table as a stream: all existing rows first, then newly appended rows."""
    return spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE).table(name)


def write_stream_to_table(
    stream_df: DataFrame, name: str, checkpoint_location: str
) -> None:
    """Append all data that arrived since the last run to a table, exactly once, then stop.

    The checkpoint and the table must stay in sync: keep both or reset both.
    """
    writer = stream_df.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint_location
    )
    writer.trigger(availableNow=True).toTable(name).awaitTermination()
    stream_df.sparkSession.catalog.refreshTable(name)
