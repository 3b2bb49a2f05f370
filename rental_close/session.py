"""Session settings and shared folders used by the jobs.

The jobs only rely on a handful of runtime settings. ``configure`` applies them to
an existing session (a job never builds its own session on a cluster), and
``work_dir`` resolves the shared folder in which checkpoints, staged tables and
job outputs live.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

#: Runtime settings every job needs. Complaint text may repeat a category; the
#: last value wins, as with a JSON parser that builds a dictionary.
RUNTIME_CONF = {
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Tables bucketed by property join on property and month without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

#: Sizes that hold unless the session sets its own. The feeds' columns compress so well that a
#: task with Spark's 128 MB of files would sort about six million records. Tasks that write a
#: stored table sort what they were dealt, which is several times larger in memory.
DEFAULT_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

OUTPUT_CONF = "spark.rental_close.outputDir"
WORK_CONF = "spark.rental_close.workDir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to ``spark`` and return it."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "rental_close",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build a session for local runs and tests: UI off, AQE on, few partitions."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` as named by the cluster. Only a local session
    without that setting gets a fresh private folder, which is then recorded in
    the session so every later job of the run shares it.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(WORK_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="rental-close-")
        spark.conf.set(WORK_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def output_root(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` over the inputs at ``source``.

    ``spark.rental_close.outputDir`` wins when set; otherwise the folder sits in
    the shared work folder. The path depends only on the job and its inputs, so a
    rerun replaces the output of an earlier run instead of adding to it.
    """
    base = spark.conf.get(OUTPUT_CONF, None) or os.path.join(work_dir(spark), "rental_close")
    named = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(named.encode()).hexdigest()[:12]
    return os.path.join(base, job, tag)
