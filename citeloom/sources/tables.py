"""Append-only Parquet tables with atomic batch commits, so a failed job leaves them unchanged.

A table is a directory of numbered batches. Each batch is staged under a hidden name and committed
with a single rename, so the file system must support atomic directory renames, as streaming
checkpoints also require. Updates and deletes are batches too (merge-on-read): their cost is
proportional to the changed rows, and ``read`` returns the latest row for each key. Writers compact
batches incrementally, so a read lists few directories and never shuffles the rows. A table
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from citeloom.sources import storage
from citeloom.sources.scratch import observe_metrics

# A file stream ignores files older than maxFileAge, relative to the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

MAX_BROADCAST_KEY_BYTES = 64 << 20
MAX_PARTS = 16

_KEY_OVERHEAD_BYTES = 24
_STATE_FILE = "_state.json"
_PLAIN_PARQUET_GLOB = "{*.parquet,*=*}"
_LOG_FIELDS = [
    StructField("deleted", BooleanType()),
    StructField("batch_no", LongType()),
]

logger = logging.getLogger(__name__)


class TableSegment(NamedTuple):
    """A data directory written by one batch. If ``overrides`` is set, it may supersede older rows."""

    batch_no: int
    folder: str
    key_bytes: int
    overrides: bool


@dataclass(frozen=True)
class TableState:
    """Table metadata as of the latest batch.

    Attributes:
        columns: The declared schema.
        version: The latest batch number. Batch 0 only creates the table.
        parts: The segments that a reader must scan, oldest first.
        last_override: The latest batch that may have updated or deleted existing rows.
        highest: The high-water marks of ``batch_no`` and each tracked column.
        facts: Custom properties committed along with the rows, such as a model name.
        names: The SQL views registered for the table.
        n_adopted: The number of plain Parquet files or partitions present at table creation.
    """

    columns: str
    version: int = 0
    parts: list[TableSegment] = field(default_factory=list)
    last_override: int = 0
    highest: dict[str, int] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    names: list[str] = field(default_factory=list)
    n_adopted: int = 0


def _sum_override_key_bytes(parts: Sequence[TableSegment]) -> int:
    return sum(segment.key_bytes for segment in parts if segment.overrides)


class KeyedTable:
    """A keyed table at ``location``, created if it doesn't exist. Existing rows are preserved.

    A plain Parquet table at that location is imported as the first batch. ``tracked`` lists the
    integer columns for which the table records a high-water mark.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        tracked: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._tracked = ["batch_no", *tracked]
        self._log_schema = StructType([*self.schema.fields, *_LOG_FIELDS])

        n_plain_paths = storage.count_glob_matches(
            spark, f"{self.location}/{_PLAIN_PARQUET_GLOB}"
        )
        initial_state = TableState(self.schema.simpleString(), n_adopted=n_plain_paths)
        latest_version = storage.get_max_sequence_number(spark, self.location, "batch")
        self._state = (
            initial_state
            if latest_version is None
            else self._read_state(latest_version)
        )
        if latest_version is None and not (
            n_plain_paths and self.append(self._plain_rows())
        ):
            self._publish(storage.ManagedDirectory(spark, self.location), initial_state)
        if self._state.columns != initial_state.columns:
            raise ValueError(
                f"{location} holds {self._state.columns}, not {initial_state.columns}"
            )
        if n_plain_paths > self._state.n_adopted:
            raise ValueError(
                f"another job wrote Parquet files to {location}; append their rows"
            )

    def state(self) -> TableState:
        """Return the latest committed state, including commits by other writers."""
        while storage.exists(self.spark, self._folder(self._state.version + 1)):
            self._state = self._read_state(self._state.version + 1)
        return self._state

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``batch_no`` that wrote it."""
        return (
            self._newest_rows(self.state().parts).filter("NOT deleted").drop("deleted")
        )

    def log(self, after: int = 0) -> DataFrame:
        """Return the change log after the given batch, with ``batch_no`` and ``deleted`` columns.

        The latest row for each key is always retained. Superseded rows remain until compaction.
        """
        rows = self._scan(
            [segment for segment in self.state().parts if segment.batch_no > after]
        )
        return rows.filter(f"batch_no > {after}") if after else rows

    def read_stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a stream of every row ever written, with the same schema as ``log``."""
        reader = self.spark.readStream.schema(self._log_schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(f"{self.location}/batch-*")

    def append(self, rows: DataFrame, **facts: Any) -> int:
        """Append rows whose keys must not already be in the table, and return the row count.

        Missing columns are filled with nulls, and rows where ``deleted`` is true delete their key
        instead. ``facts`` are committed atomically with the rows. If there are no rows and no
        changes to ``facts``, nothing is committed.
        """
        return self._commit(rows, facts, replaces=False)

    def merge(self, rows: DataFrame, **facts: Any) -> int:
        """Upsert rows by key. Otherwise behaves like ``append``."""
        return self._commit(rows, facts, replaces=True)

    def compact(self) -> None:
        """Compact all segments into one, so that reads are a plain scan again.

        Tombstones are retained for change log readers. Old directories are retained for running
        queries and streams.
        """
        if len(self.state().parts) > 1:
            self._fold(0)

    def name_as(self, name: str) -> None:
        """Register a SQL view of the current rows, refreshed on every subsequent write.

        Call this again in each session if the catalog isn't persistent; no data is copied.
        """
        state = self.state()
        self._declare_view(name)
        if name not in state.names:
            new_state = replace(
                state, version=state.version + 1, names=[*state.names, name]
            )
            self._publish(
                storage.ManagedDirectory(self.spark, self.location), new_state
            )

    def _folder(self, batch_no: int) -> str:
        return f"{self.location}/{storage.format_sequence_name('batch', batch_no)}"

    def _read_state(self, batch_no: int) -> TableState:
        content = storage.read_bytes(
            self.spark, f"{self._folder(batch_no)}/{_STATE_FILE}"
        )
        state_dict = json.loads(content)
        return TableState(
            **state_dict
            | {"parts": [TableSegment(*segment) for segment in state_dict["parts"]]}
        )

    def _plain_rows(self) -> DataFrame:
        rows = self.spark.read.parquet(self.location)
        if not set(self.key) <= set(rows.columns) <= set(self.schema.names):
            actual_schema = rows.schema.simpleString()
            expected_schema = self.schema.simpleString()
            raise ValueError(
                f"{self.location} holds {actual_schema}, not {expected_schema}"
            )
        return rows

    def _scan(self, parts: Sequence[TableSegment]) -> DataFrame:
        reader = self.spark.read.schema(self._log_schema)
        if not parts:
            return reader.parquet(self._folder(self._state.version)).limit(0)
        return reader.parquet(
            *(f"{self.location}/{segment.folder}" for segment in parts)
        )

    def _newest_rows(self, parts: Sequence[TableSegment]) -> DataFrame:
        rows = self._scan(parts)
        override_segments = [segment for segment in parts if segment.overrides]
        if not override_segments:
            return rows
        latest_df = (
            self._scan(override_segments)
            .groupBy(*self.key)
            .agg(F.max("batch_no").alias("last"))
        )
        if _sum_override_key_bytes(parts) <= MAX_BROADCAST_KEY_BYTES:
            latest_df = broadcast(latest_df)
        key_conditions = [rows[column] == latest_df[column] for column in self.key]
        return rows.join(
            latest_df,
            [*key_conditions, rows["batch_no"] < latest_df["last"]],
            "left_anti",
        )

    def _declare_view(self, name: str) -> None:
        """Create or replace a SQL view equivalent to ``read``."""

        def build_scan_sql(parts: Sequence[TableSegment]) -> str:
            folders = ",".join(segment.folder for segment in parts)
            return f"parquet.`{storage.qualify_path(self.spark, self.location)}/{{{folders}}}`"

        parts = self._state.parts
        columns = ", ".join([*self.schema.names, "batch_no"])
        empty_relation = (
            f"(SELECT inline(CAST(NULL AS array<{self._log_schema.simpleString()}>)))"
        )
        hint = ""
        from_clause = f"{build_scan_sql(parts) if parts else empty_relation} old"
        if override_segments := [segment for segment in parts if segment.overrides]:
            hint = "/*+ BROADCAST(new) */" * (
                _sum_override_key_bytes(parts) <= MAX_BROADCAST_KEY_BYTES
            )
            from_clause += f" ANTI JOIN {build_scan_sql(override_segments)} new ON old.batch_no < new.batch_no"
            from_clause += "".join(
                f" AND old.{column} = new.{column}" for column in self.key
            )
        query = f"SELECT {hint} {columns} FROM {from_clause} WHERE NOT deleted"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def _commit(self, rows: DataFrame, facts: dict[str, Any], replaces: bool) -> int:
        old_state = self.state()
        is_deleted = col("deleted") if "deleted" in rows.columns else lit(False)
        batch_df = rows.withColumns(
            {"deleted": is_deleted, "batch_no": lit(old_state.version + 1)}
        )
        staging_dir = storage.ManagedDirectory(self.spark, self.location)
        try:
            metrics = self._write(batch_df.to(self._log_schema), staging_dir.location)
            new_state = replace(
                self._state_after(old_state, metrics, replaces),
                facts=old_state.facts | facts,
            )
            if metrics["n_rows"] or new_state.facts != old_state.facts:
                self._publish(staging_dir, new_state)
        finally:
            staging_dir.discard()
        logger.info("wrote %d rows to %s", metrics["n_rows"], self.location)
        self._keep_reads_cheap()
        return metrics["n_rows"]

    def _state_after(
        self, old_state: TableState, metrics: dict[str, Any], replaces: bool
    ) -> TableState:
        version = old_state.version + 1
        if not metrics["n_rows"]:
            return replace(old_state, version=version)
        high_water_marks = {
            column: max(metrics[column], old_state.highest.get(column, metrics[column]))
            for column in self._tracked
            if metrics[column] is not None
        }
        overrides = bool(old_state.parts and (replaces or metrics["n_deleted"]))
        folder = storage.format_sequence_name("batch", version)
        return replace(
            old_state,
            version=version,
            parts=[
                *old_state.parts,
                TableSegment(version, folder, metrics["key_bytes"], overrides),
            ],
            last_override=version if overrides else old_state.last_override,
            highest=old_state.highest | high_water_marks,
        )

    def _keep_reads_cheap(self) -> None:
        """Compact the newest segments if there are too many, or all if keys exceed the broadcast limit.

        An older segment is included only if the newer ones total at least half its size, which
        limits write amplification from small writes to a large table.
        """
        sizes = [segment.key_bytes for segment in self._state.parts]
        if len(sizes) > MAX_PARTS:
            start_index = len(sizes) - 2
            while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
                sizes[start_index:]
            ):
                start_index -= 1
            self._fold(start_index)
        if _sum_override_key_bytes(self._state.parts) > MAX_BROADCAST_KEY_BYTES:
            self._fold(0)

    def _fold(self, start_index: int) -> None:
        """Compact the segments from ``start_index`` onward into one directory hidden from streams."""
        old_state = self._state
        staging_dir = storage.ManagedDirectory(self.spark, self.location)
        version = old_state.version + 1
        input_segments = old_state.parts[start_index:]
        try:
            metrics = self._write(
                self._newest_rows(input_segments), f"{staging_dir.location}/_folded"
            )
            overrides = start_index > 0 and any(
                segment.overrides for segment in input_segments
            )
            folder = f"{storage.format_sequence_name('batch', version)}/_folded"
            segment = TableSegment(version, folder, metrics["key_bytes"], overrides)
            self._publish(
                staging_dir,
                replace(
                    old_state,
                    version=version,
                    parts=[*old_state.parts[:start_index], segment],
                ),
            )
        finally:
            staging_dir.discard()

    def _write(self, rows: DataFrame, location: str) -> dict[str, Any]:
        observed_df, observation = observe_metrics(
            rows,
            n_rows="count(*)",
            n_deleted="count_if(deleted)",
            key_bytes=f"sum(octet_length(concat_ws('', {', '.join(self.key)})) + {_KEY_OVERHEAD_BYTES})",
            **{column: f"max({column})" for column in self._tracked},
        )
        observed_df.write.parquet(location)
        return observation.get

    def _publish(
        self, staging_dir: storage.ManagedDirectory, state: TableState
    ) -> None:
        content = json.dumps(asdict(state), indent=2).encode()
        storage.write_bytes(
            self.spark, f"{staging_dir.location}/{_STATE_FILE}", content
        )
        staging_dir.publish(storage.format_sequence_name("batch", state.version))
        self._state, old_state = state, self._state
        for view_name in state.names if state.parts != old_state.parts else ():
            self._declare_view(view_name)
