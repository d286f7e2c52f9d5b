"""Publishing results: session views and durable snapshots.

A *view* is a name in the session catalog over a lazy plan.  A *snapshot* is
a Parquet copy written under the cluster's shared folder (the one named by
``spark.checkpoint.dir``) and read back, so later queries start from stored
rows instead of recomputing the lineage, and lost executors only cost a
re-read.  Each snapshot goes to a fresh sub-folder; nothing is overwritten,
and only :func:`drop_snapshot` deletes one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Folders that this process chose and wrote, by application and view name.
_written: dict[tuple[str, str], str] = {}


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder for snapshots and staging tables, or None when the session names none.

    Taken from the session: the SparkContext checkpoint directory, else the
    ``spark.checkpoint.dir`` setting.  There is deliberately no local folder
    fallback: on a cluster it would be invisible to the executors.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder.rstrip("/") if folder else None


def new_location(spark: SparkSession, name: str) -> str | None:
    """A fresh, unused folder below the shared folder for table ``name`` (None without a shared folder)."""
    root = shared_dir(spark)
    return f"{root}/ledgerlens/{name}/{uuid.uuid4().hex}" if root else None


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each statement when it ends, not only when its DataFrame is collected as garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def publish(
    df: DataFrame,
    name: str,
    snapshot: bool = False,
    path: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Expose ``df`` under the session view ``name`` and return the published DataFrame.

    With ``snapshot=False`` the view is a lazy plan, so readers always see the
    current inputs.  With ``snapshot=True`` (or an explicit ``path``) the rows
    are written once as Parquet (to ``path``, which must not exist yet, or to a
    fresh folder under the shared folder) and the view reads that copy.  In a
    session without a shared folder a snapshot is kept in executor memory and
    disk instead (recomputed from its lineage if an executor is lost).
    """
    spark = df.sparkSession
    if snapshot or path is not None:
        target = path or new_location(spark, name)
        if target is None:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            df.count()
            df.createOrReplaceTempView(name)
            return df
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _shuffles_freed(spark):
            writer.parquet(target)
        if path is None:
            _written[spark.sparkContext.applicationId, name] = target
        df = spark.read.parquet(target)
    df.createOrReplaceTempView(name)
    return df


def drop_snapshot(spark: SparkSession, name: str) -> None:
    """Drop the view ``name``, if there is one, and free the storage of its snapshot.

    Files are deleted only if this run of the program chose their folder and
    wrote them; DataFrames that still read them stop working.
    """
    spark.catalog.dropTempView(name)
    folder = _written.pop((spark.sparkContext.applicationId, name), None)
    if folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a staging table and return it read back from storage."""
    return publish(df, name, snapshot=True, path=path)
