"""Stream startup helpers and the aggregate and upsert sinks. Both sinks are idempotent under micro-batch replay."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.streaming import StreamingQuery

from callworthy.operators.ordering import get_first_per_group
from callworthy.runtime import default_settings, create_local_df, scratch_scope
from callworthy.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BATCHES_PER_SNAPSHOT = 16
# Defer compaction until the changes reach this fraction of the snapshot's rows, for at most MAX_PASSES intervals.
CHANGED_FRACTION = 0.5
MAX_PASSES = 16


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the named stream, or resume it from its checkpoint.

    The stream runs every ``trigger_interval`` (e.g. "30 seconds"), or until caught up if no interval is given.
    Unless the session overrides the provider, state is stored on disk in RocksDB so it can exceed executor memory.
    Scratch data is released at the end of each micro-batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    # A stream copies the session config at startup, so the provider only needs to be set during start().
    with default_settings(
        stream_df.sparkSession, {_STATE_STORE_PROVIDER_CONF: _ROCKSDB_PROVIDER}
    ):
        return writer.start(checkpointLocation=warehouse.path(f"checkpoints/{name}"))


def start_aggregate_stream(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    trigger_interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Materialise a streaming aggregate over calendar periods as a table, applying ``transform`` before each write.

    There is no watermark: state grows only with the number of periods, and late rows always update their own period.
    """
    if not warehouse.exists(name):
        warehouse.overwrite(name, transform(empty_like(aggregate_df)))

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        warehouse.overwrite(name, transform(batch_df))

    return start_stream(
        warehouse,
        name,
        aggregate_df,
        overwrite_table,
        trigger_interval,
        output_mode="complete",
    )


def empty_like(stream_df: DataFrame) -> DataFrame:
    return create_local_df(
        stream_df.sparkSession, [], stream_df.schema.toNullable().toDDL()
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` columns per ``key`` (nulls rank lowest).

    Each micro-batch writes only its own rows, so write cost is independent of table size. Readers merge these
    changes into the latest snapshot, and the result is periodically compacted into a new snapshot. Nothing
    is modified in place, so a crash or replay cannot lose a row or restore a stale one.
    Larger tables accumulate more changes before compaction.
    """

    warehouse: Warehouse
    name: str
    key: str
    version: Sequence[str]
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist. The keys in ``df`` must be unique."""
        if not self._finished("snapshot"):
            self._write("snapshot", 0, df)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        commit_id = batch_id + 1
        if not self.warehouse.receipt(self._part("changes", commit_id), self.name):
            self._write("changes", commit_id, self._newest(df))
        if self._needs_snapshot(commit_id):
            self._write("snapshot", commit_id, self.read())

    def read(self) -> DataFrame:
        """Return the current rows. Versions are compared only for keys that changed since the latest snapshot."""
        snapshot_df, changes_df = self._snapshot_and_changes()
        if changes_df is None:
            return snapshot_df
        changed_keys_df = changes_df.select(self.key)
        candidates_df = snapshot_df.join(changed_keys_df, self.key, "semi").unionByName(
            changes_df
        )
        merged_df = snapshot_df.join(changed_keys_df, self.key, "anti").unionByName(
            self._newest(candidates_df)
        )
        return merged_df.select(*snapshot_df.columns)

    def superseded(self) -> list[str]:
        """List directories replaced by the latest snapshot. A retention policy may expire them once readers finish."""
        *older_snapshot_ids, snapshot_id = self._finished("snapshot")
        parts = [self._part("snapshot", commit_id) for commit_id in older_snapshot_ids]
        parts += [
            self._part("changes", commit_id)
            for commit_id in self._finished("changes")
            if commit_id <= snapshot_id
        ]
        return [self.warehouse.path(part) for part in parts]

    def _needs_snapshot(self, commit_id: int) -> bool:
        n_intervals, remainder = divmod(
            commit_id - self._finished("snapshot")[-1], self.batches_per_snapshot
        )
        if n_intervals < 1 or remainder:
            return False
        snapshot_df, changes_df = self._snapshot_and_changes()
        return (
            n_intervals >= MAX_PASSES
            or changes_df.count() >= CHANGED_FRACTION * snapshot_df.count()
        )

    def _snapshot_and_changes(self) -> tuple[DataFrame, DataFrame | None]:
        snapshot_id = self._finished("snapshot")[-1]
        snapshot_df = self.warehouse.read(self._part("snapshot", snapshot_id))
        pending_parts = [
            self._part("changes", commit_id)
            for commit_id in self._finished("changes")
            if commit_id > snapshot_id
        ]
        if not pending_parts:
            return snapshot_df, None
        paths = [self.warehouse.path(part) for part in pending_parts]
        return snapshot_df, self.warehouse.spark.read.load(
            paths, self.warehouse.file_format, snapshot_df.schema
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_first_per_group(
            df, [self.key], [desc_nulls_last(name) for name in self.version]
        )

    def _part(self, kind: str, commit_id: int) -> str:
        return f"{self.name}/{kind}-{commit_id}"

    def _write(self, kind: str, commit_id: int, df: DataFrame) -> None:
        part = self._part(kind, commit_id)
        df.write.save(
            self.warehouse.path(part), self.warehouse.file_format, "overwrite"
        )
        self.warehouse.sign_off(part, self.name)

    def _finished(self, kind: str) -> list[int]:
        return sorted(
            int(path.rpartition("-")[2])
            for path in self.warehouse.signed_off(f"{self.name}/{kind}-*")
        )
