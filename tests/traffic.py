"""Collect input, shuffle, spill and output metrics for a computation from Spark's event log."""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def collect_with_bytes_transferred(
    spark: SparkSession, log_dir: Path, build_df: Callable[[], DataFrame]
) -> tuple[pa.Table, int]:
    """Return the rows of ``build_df()`` and the total bytes shuffled, spilled and written.

    The event log is written to ``log_dir``, which must not already exist.
    """
    result, task_metrics = _collect_with_task_metrics(spark, log_dir, build_df)
    return result, sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in task_metrics
    )


def collect_with_rows_read(
    spark: SparkSession, log_dir: Path, build_df: Callable[[], DataFrame]
) -> tuple[pa.Table, int]:
    """Like :func:`collect_with_bytes_transferred`, but count the rows read from files."""
    result, task_metrics = _collect_with_task_metrics(spark, log_dir, build_df)
    return result, sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )


def _collect_with_task_metrics(
    spark: SparkSession, log_dir: Path, build_df: Callable[[], DataFrame]
) -> tuple[pa.Table, list[dict]]:
    log_dir.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf()
    for setting in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{setting}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        result = build_df().toArrow()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()

    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return result, [
        metrics for event in events if (metrics := event.get("Task Metrics"))
    ]
