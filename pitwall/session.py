"""Session helpers: a local session for running the jobs by hand, and the shared
scratch location for intermediate tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(app: str = "pitwall", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, adaptive execution)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a location every executor can reach.  Only when it
    is unset on a local master does this create a private temporary folder and register
    it as the checkpoint folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    folder = tempfile.mkdtemp(prefix="pitwall-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def fingerprint(spark: SparkSession, paths) -> str:
    """A short digest of the paths, sizes and modification times of input files.

    Intermediate tables derived from inputs are kept under this digest, so they are
    rebuilt when an input changes and reused while none does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for path in sorted(paths):
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        h.update(path.encode())
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            h.update(f":{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}".encode())
    return h.hexdigest()[:16]
