"""Session construction and the shared work folder used for checkpoints.

Jobs that write intermediate tables, stream checkpoints or round-trip files
need a folder every executor can reach.  On a cluster that folder is named by
``spark.checkpoint.dir``; only a local session may fall back to a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tessera",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with UTC time, AQE on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a private temporary folder, which is then
    also registered as the checkpoint folder; a cluster session without one is
    an error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under :func:`shared_root`."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


#: Tables written by :func:`stored` in this process.
_STORED: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under :func:`shared_root` and read it back.

    Its rows are then computed once, however often they are used; the plan
    starts anew from the files, and a lost executor costs only the running
    stage.  :func:`drop_stored` removes the tables when their readers are done.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _STORED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stored(spark: SparkSession, since: int = 0) -> None:
    """Delete the tables that :func:`stored` wrote in this process, but for the first ``since``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while len(_STORED) > since:
        path = jvm.org.apache.hadoop.fs.Path(_STORED.pop())
        path.getFileSystem(conf).delete(path, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Python UDFs, ``mapInPandas`` functions and the replay source refer to
    functions of this package by module name, so the workers must be able
    to import it.  A local session gets the package zipped once per process
    and added with ``addPyFile``; on a cluster the package is expected to be
    installed on the executors (or passed with ``--py-files``), so nothing
    is staged in a machine-local folder there.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-pkg-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(root, n)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
