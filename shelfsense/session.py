"""Spark session settings and shared storage locations."""

from __future__ import annotations

import functools
import hashlib
import os
import pathlib
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# shuffles at run time (broadcasts only sides whose measured size is under
# the threshold, splits skewed partitions, coalesces small ones).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfsense",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, leave ``master`` as None so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep intermediate tables there, so every executor
    can read what another one wrote.  When the setting is missing, a fresh
    folder is created only in local mode (one machine); on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or getattr(sc, "_shelfsense_root", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shelfsense-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    # setCheckpointDir makes a subfolder of its own; the root stays the same for later calls
    sc._shelfsense_root = root
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shelfsense/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """A stable folder for ``job`` (over input ``source``) under the shared folder.

    Reruns of the same job on the same input find what an earlier, stopped
    run saved there (tables, fitted models, boosting checkpoints) and resume
    or overwrite it.  The folder also depends on the input's files, so new or
    changed data never meets results of the old.
    """
    state = input_version(spark, source) if source else ""
    tag = uuid.uuid5(uuid.NAMESPACE_URL, f"{source}|{state}|{code_version()}").hex[:12]
    return f"{shared_dir(spark)}/shelfsense/{job}/{tag}"


def input_version(spark: SparkSession, source: str) -> str:
    """A digest of the path, size and modification time of every file under ``source``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return ""
    files, seen = fs.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """A digest of this package's source, so saved tables of older code are not reused."""
    digest = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parent
    for p in sorted(root.rglob("*.py")):
        digest.update(p.relative_to(root).as_posix().encode())
        digest.update(p.read_bytes())
    return digest.hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run pandas code inside tasks pickle functions of this package.
    A zip of it is written to a temporary file of the driver, and
    ``addPyFile`` serves that file to the executors, so the shared folder may
    be on any file system.
    """
    sc = spark.sparkContext
    if getattr(sc, "_shelfsense_shipped", False):
        return
    root = pathlib.Path(__file__).resolve().parent
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="shelfsense-code-")), "shelfsense.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for p in root.rglob("*.py"):
            zf.write(p, p.relative_to(root.parent).as_posix())
    sc.addPyFile(target)
    sc._shelfsense_shipped = True


__all__ = ["build_session", "shared_dir", "run_dir", "job_dir", "path_exists",
           "ship_package", "input_version", "DEFAULT_CONF"]
