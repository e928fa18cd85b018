"""Session set-up and the shared work folder.

Jobs that write tables (quarantine, result exports, stream sinks, merged
tables) put them under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by every executor, unlike a local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "shelfwise"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs expect.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones. On a cluster pass the
    cluster's master and a shuffle partition count sized to the data.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local fallback would lose
    data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set yet."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/{_WORK_SUBDIR}/rdd")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), _WORK_SUBDIR, *parts])


def stable_key(*values: str) -> str:
    """A short stable name for a set of inputs, so reruns find the tables they appended to."""
    digest = hashlib.sha1("\x1f".join(values).encode("utf-8")).hexdigest()
    return digest[:16]


def fresh_key() -> str:
    """A unique folder name for one run."""
    return uuid.uuid4().hex[:16]


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions usable in Python workers.

    Grouped pandas functions defined here are pickled by value, so executors
    need only pandas and NumPy, not an installed copy of this package.
    """
    from pyspark import cloudpickle

    import shelfwise

    cloudpickle.register_pickle_by_value(shelfwise)
