"""Shared components for the streaming jobs.

No job uses a watermark, so reviews and their duplicates are handled correctly however late they
arrive. Deduplication state is kept off-heap in RocksDB unless the session sets another state store.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.sources.scratch import materialize, scratch_scope
from starcast.sources.versions import KeyedTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that can be stopped at any time and restarted from the same ``folder``.

    ``trigger`` holds keyword arguments for ``DataStreamWriter.trigger``. By default each run
    processes all available data and then stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._trigger = trigger or {"availableNow": True}

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the streaming queries, resuming from the checkpoint if one exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Materialize each micro-batch for ``handler``, so repeated reads do not rerun stateful operators."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(materialize(batch_df, "micro-batch", self.spark), batch_id)

        return self._launch(stream.writeStream.foreachBatch(process_batch), "main")

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).trigger(**self._trigger)
        # A query copies the session config on start, so the defaults can be unset afterwards.
        with _start_lock:
            missing_keys = [
                key
                for key in _STATE_STORE_DEFAULTS
                if self.spark.conf.get(key, None) is None
            ]
            for key in missing_keys:
                self.spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
            try:
                return writer.start()
            finally:
                for key in missing_keys:
                    self.spark.conf.unset(key)


class RunningTotals:
    """A table of running sums by key. Each micro-batch is applied exactly once, even if it is replayed."""

    def __init__(self, spark: SparkSession, folder: str, *key: str):
        self._key = key
        self._table = KeyedTable(spark, folder, key)

    def seed(self, totals_df: DataFrame) -> None:
        """Write the initial totals, unless the table already exists."""
        if not self._table.exists():
            self._table.replace(totals_df.withColumn("batch_id", expr("-1L")))

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add increments to the totals by key. A total stays null until it receives a non-null increment."""
        df = increments_df.withColumn("batch_id", expr("-1L"))
        if self._table.exists():
            df = df.unionByName(
                self._table.matching(increments_df), allowMissingColumns=True
            )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (*self._key, "batch_id")
        )
        totals_df = df.groupBy(*self._key).agg(
            *sum_exprs, F.max("batch_id").alias("batch_id")
        )
        self._table.upsert(
            totals_df.filter(f"batch_id < {batch_id}").withColumn(
                "batch_id", expr(f"{batch_id}L")
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")
