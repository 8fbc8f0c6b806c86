"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (partition coalescing,
# skew-join splitting), Arrow batches for the few pandas steps, and a state store that spills.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen predictions, running counts) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "featurelab") -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_WIDE = threading.RLock()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run actions on rows of many columns without whole-stage code generation.

    Over some eighty columns a stage becomes one method that is too long for the JVM to compile, and its
    bytecode is then interpreted for every row. Step by step, the same plan takes a third of the time.
    """
    name = "spark.sql.codegen.wholeStage"
    with _WIDE:
        before = spark.conf.get(name)
        spark.conf.set(name, "false")
        try:
            yield
        finally:
            spark.conf.set(name, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """This application's folder under the shared ``spark.checkpoint.dir``.

    Checkpoints, stream progress and tables the jobs write live here, so they survive the loss
    of an executor. On a local master with no folder configured a fresh temporary folder is
    used; on a cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            if not _is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
            configured = tempfile.mkdtemp(prefix="featurelab-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, owner: str) -> str:
    """Where a job keeps ``name`` between runs: the same place in every application.

    It lies in ``spark.checkpoint.dir`` itself; ``owner`` says whose it is, for example the source
    table's origin. Without that setting a local session keeps it until the session ends.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or work_dir(spark).rsplit("/", 1)[0]
    return f"{base.rstrip('/')}/featurelab/{name}/{owner}"
