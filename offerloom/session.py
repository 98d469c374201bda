"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 type has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
ARROW_BATCH_BYTES = 4 * 2**20

_temporary_steps: ContextVar[list[str] | None] = ContextVar(
    "temporary_steps", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = (
        SparkSession.builder.appName("offerloom")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the call site of every column operation would slow each micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Streaming and iterative jobs reuse more plans than the default 100-entry codegen cache can hold.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, SQL_DEFAULTS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python tasks to ``ARROW_BATCH_BYTES``, unless a limit is already set.

    A task holds one batch while it reads the next, and Spark's default is 64 MiB. Spark reads the
    setting at execution time, so it is left set on the session. Rows are never split across batches.
    """
    _apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)}
    )


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, rows_per_task: int = 25_000) -> int:
    """Estimate the partition count for ``rows`` in an iterative job. Idle tasks add overhead to every iteration."""
    return min(rows.count() // rows_per_task + 1, shuffle_partitions(rows.sparkSession))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="offerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/offerloom/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_reliably`, but write Parquet for column pruning and accurate size statistics."""
    folder = new_folder_path(rows.sparkSession, "step")
    if (temp_folders := _temporary_steps.get()) is not None:
        temp_folders.append(folder)
    return written_to(rows, folder)


def written_to(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder``, which must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created in this block on the current thread.

    Any results needed afterwards must be written elsewhere before the block exits.
    """
    temp_folders = []
    token = _temporary_steps.set(temp_folders)
    try:
        yield
    finally:
        _temporary_steps.reset(token)
        for folder in temp_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with fewer partitions than cores ahead of an expensive transformation.

    Streams and inputs that already have enough partitions are returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame for a log entry or report. It is built in the JVM, without a Python task."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising an error rather than truncating if ``max_rows`` is exceeded."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}, found more")
    return collected
