"""Spark session settings the analyses rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every analysis assumes: UTC so that epoch and date conversions are
# stable, ANSI arithmetic so that overflow fails loudly instead of wrapping,
# and adaptive execution so joins and skewed shuffles are re-planned at run time
# from measured sizes (small sides become broadcasts only once measured).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the analyses need to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the analysis defaults applied.

    ``checkpoint_dir`` names the shared folder for checkpoints and stored
    job output; on a cluster it must be on shared storage.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables or cut lineage write below it. On a cluster the
    folder must be set and on shared storage; only a local-mode session
    without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A local-mode session runs on one machine, so a fresh folder of its
        # own is as shared as storage gets; clusters must name one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or pass explicit output paths)")
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for one job's stored output below the shared folder.

    With ``source`` (the input location) the folder is specific to that
    input, so state kept by incremental jobs never mixes two inputs.
    """
    if source is not None:
        name = f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return os.path.join(shared_dir(spark), "marketlens", name)

