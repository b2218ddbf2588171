"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Applications that have been handed the package.
_SHIPPED: set[str] = set()

# Settings the jobs need for correct results: instants are read and written
# in UTC, maps parsed from JSON keep the last value of a repeated key, and
# adaptive execution re-plans joins and coalesces or splits partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streams take a whole backlog at once; their state may exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to a running session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs that cut lineage or stage files write below it.  It must be set by
    whoever starts the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); on a cluster it has to be a shared
    file system that outlives any executor.
    A session in local mode without one (a single machine, as in tests) uses
    a folder in its warehouse directory.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/forgelake-checkpoints")
        else:
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
        found = sc.getCheckpointDir()
    return found


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a job's first write, so later steps read exactly the rows
    computed, even when an executor is lost and tasks are re-run.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    The first call of an application zips the package and hands it to
    ``addPyFile``, which distributes it; later calls do nothing.  Every job
    that runs this package's Python on executors calls it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="forgelake-package-"), "forgelake.zip")
    with zipfile.ZipFile(archive, "w") as zipped:
        for path in sorted(package.rglob("*.py")):
            zipped.write(path, path.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
