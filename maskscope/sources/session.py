"""Session helpers: the shared scratch folder and a session builder for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write intermediate tables or streaming checkpoints put them under
    this folder, so they survive the loss of an executor. It is read from the
    session (``spark.checkpoint.dir`` or the context's checkpoint folder). Only
    a local-mode session without one (a development run or a test) gets a fresh
    folder of its own; on a cluster a missing setting is an error, since a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="maskscope-run-")
        spark.sparkContext.setCheckpointDir(folder)
        return (spark.sparkContext.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError(
        "No checkpoint folder is set: set spark.checkpoint.dir to a folder shared by the cluster"
    )


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/maskscope/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the scratch root if the context has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch_root(spark)}/maskscope/checkpoints")


def local_session(cores: int = 8, app: str = "maskscope") -> SparkSession:
    """A local session for development and tests (UI off, AQE on, small shuffles)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a small intermediate result under the scratch root and read it back.

    Used where a job reads one derived table in several branches: Spark does
    not share a scan between branches whose aggregates differ after column
    pruning, so the large input would be read once per branch. The stored
    copy is read instead, and its lineage no longer reaches the input.
    """
    path = new_run_folder(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
