"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formbook.runtime import overriding

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write each micro-batch under ``target``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process ``stream_df`` every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with overriding(stream_df.sparkSession, self.settings()):
            return writer.start()

    def settings(self) -> dict[str, str]:
        """Return session config overrides that apply only to this query."""
        return {}

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent: Spark may replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Available once the first batch has completed."""


def disk_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return config for state that may exceed memory: RocksDB, unless a provider is already set."""
    return {_STATE_STORE: spark.conf.get(_STATE_STORE, _ROCKSDB)}
