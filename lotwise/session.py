"""Session helpers: where to cut lineage, and how to build a local session."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own; on a
    cluster the setting is required, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster session"
            )
        configured = tempfile.mkdtemp(prefix="lotwise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared checkpoint folder, for one use."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, cutting its lineage.

    Cheaper than a checkpoint for wide rows: columns are compressed, and later
    reads take only the columns they need.
    """
    return _written_to(df, work_folder(df.sparkSession, purpose))


def _written_to(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives :func:`written` for tables that are read inside the block only.

    Their folders, new ones of this block, are deleted at its end.  Results
    that are read later must be written by other means before that.
    """
    paths: list[str] = []

    def write(df: DataFrame, purpose: str) -> DataFrame:
        paths.append(work_folder(spark, purpose))
        return _written_to(df, paths[-1])

    try:
        yield write
    finally:
        context = spark.sparkContext
        for path in paths:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where later steps read one result several times and must all see
    the same rows, for example a chunk assignment derived from a range
    partitioning.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: otherwise the checkpoint write computes the plan again.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def pin(df: DataFrame) -> DataFrame:
    """Keep ``df`` (memory, spilling to disk) so later reads see the same rows.

    Cheaper than a checkpoint where the lineage is short.  A lost block is
    rebuilt from the same physical plan, so values derived from a range
    partitioning, such as ``spark_partition_id()``, come out unchanged.
    """
    pinned = df.persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned


def local_session(cores: int = 8, app: str = "lotwise") -> SparkSession:
    """A local session with the settings this library is tested under."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
