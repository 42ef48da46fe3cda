"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splitting protects the joins keyed by user,
# where one crawler may hold a large share of all lines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete the checkpoint files it wrote once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    On a cluster, leave ``master`` unset so spark-submit decides. ``shuffle_partitions``
    should be sized so one shuffle partition is roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a shared, durable folder there; it is used for reliable
    ``checkpoint()`` calls and streaming progress. Only a local session without the
    setting gets a fresh private folder, so tests and single-machine runs work too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new sub-folder path of the checkpoint folder, for written intermediate tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a DataFrame reading it.

    Used where one intermediate feeds two branches of a plan: the branches then read the
    written result instead of recomputing it, and the lineage is cut, so a lost executor
    costs a re-read rather than a recomputation from the raw input.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
