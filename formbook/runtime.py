"""Spark session setup, tuning settings and checkpointing of intermediate results."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from formbook.sources.folders import Location, OwnFolder

BROADCAST_BYTES = "spark.formbook.broadcastBytes"
MIN_SLICE_ROWS = "spark.formbook.minSliceRows"
TABLE_BUCKETS = "spark.formbook.tableBuckets"
_RUN_FOLDER = "spark.formbook.runFolder"

# Thread-local, unlike a session setting, so concurrent reports keep their checkpoints isolated.
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_shipped_app_ids: set[str] = set()
_checkpoint_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def open_session(app_name: str, hive: bool = False) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "20000"))


def table_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets per partition for new keyed tables."""
    return int(spark.conf.get(TABLE_BUCKETS, "4"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_slices(spark: SparkSession) -> int:
    """Return the maximum slices per table: several per task, so hashing balances the load."""
    return min(8 * shuffle_partitions(spark), 2**16)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name that setting, as every executor has to reach the folder. Only a
    single-machine session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="formbook-"))
    return sc.getCheckpointDir()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without an install."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parent
    zip_buffer = io.BytesIO()
    # A package running from an archive has already been distributed by spark-submit.
    if package.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        target = (
            Location(spark, shared_folder(spark)) / f"formbook-{uuid.uuid4().hex}.zip"
        )
        target.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(target.path)
    _shipped_app_ids.add(sc.applicationId)


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return _new_folder(spark, prefix).path


def _new_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    parent_dir = (
        _step_folder.get() or spark.conf.get(_RUN_FOLDER, None) or shared_folder(spark)
    )
    return Location(spark, parent_dir).new_subfolder(prefix)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on successful exit. Save results before exiting."""
    with (
        Location(spark, shared_folder(spark)).temporary_subfolder("run") as run_dir,
        overriding(spark, {_RUN_FOLDER: run_dir.path}),
    ):
        yield


def saved(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet in shared storage, so the data survives executor loss.

    Downstream queries benefit from column pruning and accurate size statistics.
    """
    checkpoint_dir = _new_folder(rows.sparkSession, "pinned")
    checkpoint_df = saved(rows, checkpoint_dir.path)
    _checkpoint_folders[checkpoint_df] = checkpoint_dir
    return checkpoint_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files of any ``dfs`` created by :func:`pin` in this run.

    Released DataFrames can no longer be read.
    """
    for df in dfs:
        if checkpoint_dir := _checkpoint_folders.pop(df, None):
            checkpoint_dir.remove()


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate Parquet checkpoints."""
    steps_dir = _new_folder(spark, "steps")
    context = copy_context()
    context.run(_step_folder.set, steps_dir.path)
    result_df = pin(context.run(compute))
    steps_dir.remove()
    return result_df


def checkpointed(rows: DataFrame) -> DataFrame:
    """Create a native Spark checkpoint, faster than :func:`pin` when all columns are read."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store_with_metrics(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame] = pin, **metrics: str
) -> tuple[DataFrame, dict]:
    """Return ``store(rows)`` and the aggregate ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_exprs = [expr(metric).alias(name) for name, metric in metrics.items()]
    stored_df = store(rows.observe(observation, *metric_exprs))
    return stored_df, observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` as Parquet and count them in the same pass."""
    checkpoint_df, metrics = store_with_metrics(rows, total="count(*)")
    return checkpoint_df, metrics["total"]
