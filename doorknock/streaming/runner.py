"""Write a stream to stored tables, exactly once per micro-batch."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from doorknock.sources.stored import StoredTable
from doorknock.sources.tables import stream_table
from doorknock.workspace import SHUFFLE_PARTITIONS, get_fixed_partition_count

# State is never evicted, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and micro-batch size options for a streaming query.

    By default the query processes all available files and then stops, which suits scheduled runs. Setting
    ``every`` to a trigger interval, such as "1 minute", polls for new files until the query is stopped.
    ``max_files`` splits a backlog into micro-batches of that many files.
    """

    max_files: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read the input table as a streaming DataFrame."""
        return stream_table(spark, data_dir, table, self.max_files)

    def upsert(
        self, stream_df: DataFrame, folder: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into the table at ``folder`` and return the table when the query ends."""
        table = StoredTable(
            stream_df.sparkSession, folder, stream_df.schema, key_columns
        )
        self.run(stream_df, f"{folder}/progress", table.add)
        return table.read()

    def run(
        self,
        stream_df: DataFrame,
        checkpoint_dir: str,
        write_batch: Callable[[DataFrame, int], object],
        meanwhile: Callable[[], object] = lambda: None,
    ) -> None:
        """Call ``write_batch`` with each micro-batch's new and updated rows and its batch ID until the query ends.

        Offsets and state are saved in ``checkpoint_dir``. After a failure the last micro-batch is replayed
        with the same batch ID, which stored tables use to make their writes idempotent.

        A long-running query also calls ``meanwhile`` once per trigger interval, whether or not new data arrives,
        and never concurrently with ``write_batch``.
        """
        lock = threading.Lock()

        def write_batch_with_lock(batch_df: DataFrame, batch_id: int) -> None:
            with lock:
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch_with_lock)
            .trigger(**trigger)
        )
        conf = stream_df.sparkSession.conf
        defaults = {
            **_STATE_STORE_CONF,
            SHUFFLE_PARTITIONS: str(get_fixed_partition_count(stream_df.sparkSession)),
        }
        missing_conf = {
            name: value
            for name, value in defaults.items()
            if conf.get(name, None) is None
        }
        # The query copies the session config on start, so the defaults can be unset right afterwards.
        try:
            for name, value in missing_conf.items():
                conf.set(name, value)
            query = writer.start(checkpointLocation=checkpoint_dir)
        finally:
            for name in missing_conf:
                conf.unset(name)
        try:
            while (
                query.awaitTermination(self._interval_s(stream_df.sparkSession))
                is False
            ):
                with lock:
                    meanwhile()
        finally:
            query.stop()

    def _interval_s(self, spark: SparkSession) -> int | None:
        if not self.every:
            return None
        return max(
            spark.sql(
                f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL '{self.every}')"
            ).first()[0],
            1,
        )
