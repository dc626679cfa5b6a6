"""Spark session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# skew-join splitting, partition coalescing), UTC session time, and
# dynamic partition overwrite so that rewriting a day replaces that day only.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "demandlab",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their result tables, models and checkpoints below it, so every
    executor and every later session sees the same files. A session without the setting is an error:
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if not root and own:
        root = own.rstrip("/").rpartition("/")[0]  # Spark names a new folder below it for each session
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), *[p.strip("/") for p in parts]])


def _file_system(spark: SparkSession, path: str):
    """The file system that serves ``path`` (HDFS, S3, local) and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave the sign that everything below the folder ``path`` was written."""
    files, target = _file_system(spark, path + "/_COMPLETE")
    files.create(target).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path + "/_COMPLETE")


def content_version(spark: SparkSession, path: str) -> str:
    """A text that changes when the file or folder ``path`` is replaced or gains files."""
    files, target = _file_system(spark, path)
    content = files.getContentSummary(target)
    return f"{content.getLength()}-{content.getFileCount()}-{files.getFileStatus(target).getModificationTime()}"


def is_file(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target) and files.getFileStatus(target).isFile()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a working folder that the caller has made itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)
