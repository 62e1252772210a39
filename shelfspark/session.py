"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
(HDFS, S3, ...) on a cluster; it is read from the session and never invented
here, so a missing setting is an error rather than a silent local path.
"""

from __future__ import annotations

import gc
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed partitions at run time; timestamps are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A job stores what it reads again, so shuffle files can go as soon as the step that wrote them ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings listed in ``RECOMMENDED_CONF``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash.

    Looks at the SparkContext's checkpoint directory first (set by
    ``spark.checkpoint.dir`` or ``setCheckpointDir``) and then at the conf.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or keep state"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the work folder for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that it names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def lasting_path(spark: SparkSession, name: str) -> str:
    """A path that later runs find again: below the folder that ``spark.checkpoint.dir`` names.

    Checkpoints themselves go to a new folder there for each application.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir") or work_dir(spark)
    return f"{folder.rstrip('/')}/shelfspark/{name}"


def checkpoint(df):
    """Cut the lineage of ``df`` by storing it in the shared work folder.

    The files survive the loss of executors, unlike cached or locally
    checkpointed blocks. They are compressed columns, which take a fraction
    of the space of Spark's own checkpoints. Rows keep no order.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffle_files(spark: SparkSession, every: float = 10.0) -> Iterator[None]:
    """Have Spark delete the shuffle files that long model fits no longer need, every so many seconds.

    It deletes them once its driver's JVM finds them unreferenced. A driver with little to do seldom looks, and
    ``spark.cleaner.periodicGC.interval`` cannot be changed in a running session.
    """
    done, jvm = threading.Event(), spark.sparkContext._jvm

    def look() -> None:
        while not done.wait(every):
            jvm.System.gc()

    looking = threading.Thread(target=look, daemon=True)
    looking.start()
    try:
        yield
    finally:
        done.set()
        looking.join()
        gc.collect()  # Python may still refer to the fitted model
        for _ in range(2):  # cached rows go first, then the files that they came from
            jvm.System.gc()
            time.sleep(0.5)


def spread(df):
    """``df`` over at least the default parallelism, for costly per-row work before any shuffle.

    A source held in few files or row groups scans as few partitions, and
    every step up to the first shuffle then runs in that many tasks. Only
    then is a round-robin repartition added; a source already split into
    many partitions is returned as it is, with no extra shuffle. Meant for
    scans: on a plan with a shuffle, adaptive execution would run the
    shuffle stages just to report the partition count.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
