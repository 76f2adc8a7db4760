"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from tripvane import __version__

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tripvane",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster the master, memory and checkpoint folder come from
    spark-submit; this helper is for local runs and tests.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same for every application.

    Jobs write intermediate tables, stream checkpoints and lineage cuts here,
    so they must live on storage every executor can reach. Spark itself adds a
    folder of its own per application below it for reliable checkpoints; the
    jobs use the configured folder, so that a restarted application finds
    what an earlier one wrote. When the setting is absent and Spark runs in
    local mode (tests, a laptop), a fresh local folder is created and
    registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not context.getCheckpointDir():
        if not root and not context.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder (HDFS, S3, ...)")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="tripvane-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def job_folder(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A stable output folder for ``job`` under the shared work folder.

    The folder depends on the job, the input folder and the library version
    only, so a rerun of the same job on the same input replaces (or, for a
    stream, resumes) its own earlier output, and a stream never resumes a
    checkpoint written by another version.
    """
    tag = "default"
    if data_dir:
        data_dir = str(data_dir)
        tag = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(data_dir)
                         if "://" not in data_dir else data_dir).hex[:12]
    return f"{checkpoint_root(spark)}/tripvane-{__version__}/{job}/{tag}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared work folder for one run."""
    return f"{checkpoint_root(spark)}/tripvane-{__version__}/{job}/run-{uuid.uuid4().hex[:12]}"
