"""Where a job may write its intermediate tables.

Jobs that cut lineage or stage files write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session (tests, a laptop) without that setting
gets a fresh private folder, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a private one only for local sessions."""
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return str(root).rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its "
            "checkpoints and staged tables"
        )
    root = tempfile.mkdtemp(prefix="windfleet-")
    spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for streams started inside; the session has its own again afterwards.

    * A shuffle has a partition for each core, if the session has more: a stateful stream can't merge
      small ones, and every micro-batch writes files for each, of its result and of its state.
    * Generated methods stay small enough for the JVM to compile; decoding messages in one large
      method is about twice as slow.
    """
    cores = max(8, spark.sparkContext.defaultParallelism)
    most = {"spark.sql.shuffle.partitions": cores, "spark.sql.codegen.hugeMethodLimit": 8000}
    before = {name: spark.conf.get(name) for name in most}
    for name, value in most.items():
        spark.conf.set(name, str(min(int(before[name]), value)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file, such as a marker."""
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, modification time in ms) of the visible files directly inside ``folder``."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getModificationTime())))
    return out


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders inside ``parent`` that a Spark write job has completed, sorted."""
    hpath, fs = _fs(spark, f"{parent}/*/_SUCCESS")
    return sorted(st.getPath().getParent().getName() for st in fs.globStatus(hpath) or [])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they made themselves."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    hpath, fs = _fs(spark, path)
    fs.setTimes(hpath, int(millis), -1)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session (once per session).

    Jobs that run Python inside tasks (``mapInPandas``) need the package on executors. On
    a cluster it is installed with the job's environment; a local session started from
    another folder gets a zip of the package added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_windfleet_shipped", False):
        return
    if not spark.conf.get("spark.master", "").startswith("local"):
        return
    import os
    import zipfile

    import windfleet

    pkg = os.path.dirname(os.path.abspath(windfleet.__file__))
    base = os.path.dirname(pkg)
    target = tempfile.mkdtemp(prefix="windfleet-pkg-")
    zpath = os.path.join(target, "windfleet.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        for dirpath, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(zpath)
    sc._windfleet_shipped = True
