"""Session helpers: building a session and locating shared working folders.

Jobs that store tables, lakes or streaming progress need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and only filled in when
it is unset (for example in a bare local session), in which case a folder under
the session's warehouse directory is used.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "fareline",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE stays on so that joins against small runtime results turn into
    broadcasts and skewed shuffle partitions are split.  Checkpoint files are
    removed by Spark once nothing refers to them.  The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one; otherwise sets one below the warehouse directory.  The
    context's checkpoint folder is aligned with the setting so that
    ``DataFrame.checkpoint`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = _context_checkpoint_dir(spark)
    if not root:
        root = context_dir
    if not root and not spark.conf.get("spark.master", "local").split("[")[0] == "local":
        raise ValueError("spark.checkpoint.dir is not set; on a cluster it must name a shared folder")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_fareline_checkpoints"
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) manage checkpoints server-side.
        return None


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work root."""
    return f"{work_root(spark)}/fareline/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one stored input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
