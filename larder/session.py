"""Session set-up, shared scratch storage and small file-system helpers.

Jobs that cut lineage (exact global ranks, staged merges, streaming
checkpoints) write into the folder named by ``spark.checkpoint.dir``. On a
cluster that folder must be shared storage; only a local-mode session without
the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "larder", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local-mode session gets a fresh temporary folder; any other master must
    configure it, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)")
    folder = tempfile.mkdtemp(prefix="larder-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/larder-{label}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop-compatible file system."""
    try:
        fs, hpath = _hadoop_path(spark, path)
        return bool(fs.exists(hpath))
    except Exception:
        return os.path.exists(path)


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of a file, or of each file in a folder, in name order."""
    fs, hpath = _hadoop_path(spark, path)
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath))


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file or folder to a name that must be free; False if it isn't."""
    fs, hpath = _hadoop_path(spark, source)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(target.getParent())
    return not fs.exists(target) and bool(fs.rename(hpath, target))


def save_once(df, path: str) -> None:
    """Write ``df`` as Parquet under a draft name, then move it to ``path``; a copy that is there already stands."""
    if not path_exists(df.sparkSession, path):
        draft = scratch_path(df.sparkSession, "draft")
        df.write.parquet(draft)
        rename_path(df.sparkSession, draft, path)


def checkpointed(df):
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a path this library created itself in the same run."""
    try:
        fs, hpath = _hadoop_path(spark, path)
        fs.delete(hpath, True)
    except Exception:
        import shutil
        shutil.rmtree(path, ignore_errors=True)


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small file atomically enough for a completion marker."""
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(content.encode("utf-8")))
    out.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Text of a small control file (markers, layouts), or None when absent."""
    if not path_exists(spark, path):
        return None
    try:
        fs, hpath = _hadoop_path(spark, path)
        stream = fs.open(hpath)
        try:
            return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
    except Exception:
        with open(path, encoding="utf-8") as fh:
            return fh.read()



_SHIPPED_APPS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python inside tasks (pandas UDFs, ``mapInArrow``,
    ``mapInPandas``) call this; it zips the installed package and adds it
    with ``addPyFile``, the same as ``--py-files`` at submit time.
    """
    import zipfile
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED_APPS:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="larder-pyfiles-"), "larder.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED_APPS.add(app)


#: Tasks for each core where Python does the work, so that cores that finish early take over from slow ones.
TASKS_PER_CORE = 3
#: Spark reads larger files in pieces of about this size.
SPLIT_BYTES = 128 * 1024 ** 2


def _file_bytes(spark: SparkSession, files: list[str]) -> int:
    """Total length of files named as ``DataFrame.inputFiles`` names them."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in files]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def spread_for_python(df):
    """Deal the rows of a small input evenly to a few tasks for each core.

    Python-heavy operators (tensors, archives, text metrics, model calls)
    cost far more per row than reading does. Spark packs small files together
    by their bytes, so a handful of them would leave cores idle. The files'
    number and size tell that without planning or running anything. With fewer
    files than cores, rows are always dealt out. Otherwise large inputs, which
    are read in many pieces, and folders of many files are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = TASKS_PER_CORE * cores
    files = df.inputFiles()
    if len(files) < cores or (len(files) < 8 * cores and _file_bytes(df.sparkSession, files) < tasks * SPLIT_BYTES):
        return df.repartition(tasks)
    return df
