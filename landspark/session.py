"""Spark session and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


SCAN_TASKS = "spark.landspark.scanTasks"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app: str = "landspark",
    driver_memory: str = "16g",
    scan_tasks: int | None = None,
) -> SparkSession:
    """A session with AQE on, UTC timestamps and the web UI off.

    The number of shuffle partitions is the deployment's unless given. ``scan_tasks``
    deals every table that is read over so many tasks, for small files on one machine.

    ``hugeMethodLimit`` is set to the JVM's own limit for compiling a method
    (8000 bytes of bytecode): the geometry expressions can generate stage
    methods above it, which the JVM would then only interpret; above the
    limit Spark runs that stage with per-expression compiled code instead.
    """
    counts = {"spark.sql.shuffle.partitions": shuffle_partitions, SCAN_TASKS: scan_tasks}
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config(map={k: str(n) for k, n in counts.items() if n})
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, which the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state need a folder that every executor
    can reach, and only the deployment can name one, so this raises where none is
    set. A local session has one machine: there a new temporary folder serves.
    """
    sc, folder = spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="landspark-"))
    return folder or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for reuse by several later stages, and cut its lineage.

    The rows go to the shared checkpoint folder: a lost executor costs a re-read,
    not a recomputation, and later plans stay small.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
