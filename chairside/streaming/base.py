"""Shared components for streaming jobs: a checkpoint and output directory, and idempotent sinks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from chairside.layouts import BIGINT
from chairside.session import session_settings
from chairside.sources.tables import StoredTable

# For jobs with per-patient state, which grows too large for the executor heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A streaming job that stores its checkpoint and output under `path` and resumes from there on restart.

    With `available_now`, it processes all available data and then stops, which suits scheduled runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, available_now: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self.available_now = available_now

    def _run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
        spark_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query. Spark replays interrupted batches, so `write_batch` must be idempotent."""
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        with session_settings(self.spark, spark_conf or {}):
            return writer.start(checkpointLocation=f"{self.path}/checkpoint")


class ChangeLog:
    """A merge-on-read table with one row per key, stored as a log of per-batch changes.

    Each batch writes only its changed rows. The log is compacted once it exceeds `compact_after` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 50,
    ) -> None:
        self.key = list(key)
        self.values = [name for name in schema.names if name not in key]
        self.compact_after = compact_after
        self.changes = StoredTable(
            spark, path, StructType([*schema, StructField("batch_id", BIGINT)])
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Replaying the same batch does not change the result."""
        self.changes.append(updates_df.withColumn("batch_id", F.lit(batch_id)))
        if len(self.changes.versions.live()) > self.compact_after:
            self.changes.replace(self._latest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("batch_id")

    def _latest(self) -> DataFrame:
        latest_values = [F.max_by(name, "batch_id").alias(name) for name in self.values]
        return (
            self.changes.read()
            .groupBy(*self.key)
            .agg(*latest_values, F.max("batch_id").alias("batch_id"))
        )
