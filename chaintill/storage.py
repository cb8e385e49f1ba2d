"""Utilities for any Hadoop file system, and scratch space in the shared checkpoint directory.

PySpark has no file system API, so this module calls Hadoop's through the JVM gateway.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path. `getattr` avoids a classpath search for each dot."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def has_name_like(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Check if any entry matches a glob, without the per-entry JVM calls of `list_names`."""
    fs, hadoop_path = _resolve_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path, glob_filter)) > 0


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _resolve_path_without_checksums(spark: SparkSession, path: str):
    """Like `_resolve_path`, but bypass local checksum files, which make renames non-atomic."""
    fs, hadoop_path = _resolve_path(spark, path)
    if (uri := fs.getUri()).getScheme() == "file":
        fs = getattr(spark._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
        fs.initialize(uri, spark._jsc.hadoopConfiguration())
    return fs, hadoop_path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file without starting a Spark job."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    folder, _, name = path.rpartition("/")
    _, temp_path = _resolve_path(spark, f"{folder}/.{name}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        _rename_with_overwrite(spark, temp_path, hadoop_path)


def _rename_with_overwrite(spark: SparkSession, draft, note) -> None:
    """Rename over an existing file. HDFS and object stores require an explicit OVERWRITE option."""
    context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
        note.getFileSystem(spark._jsc.hadoopConfiguration()).getUri(),
        spark._jsc.hadoopConfiguration(),
    )
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context.rename(draft, note, options)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text`, or return an empty string if it doesn't exist."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which all executors must share.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="chaintill-"))
    return sc.getCheckpointDir()


class ManagedFolder:
    """A directory created and owned by this instance. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files, self._location = _resolve_path(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(path)
        self._files.mkdirs(self._location)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def move_to(self, path: str) -> None:
        move(self.spark, self.path, path)
        self.path, (_, self._location) = path, _resolve_path(self.spark, path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


class Scratch(ManagedFolder):
    """A private temporary directory under the shared checkpoint directory.

    Tables are compressed with `codec`, which defaults to the session's. The directory is deleted
    when its `with` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str, codec: str | None = None):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
        )
        self.codec = codec
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet to truncate its lineage. The result survives executor loss.

        Unlike `checkpoint()`, the copy is columnar and has size statistics for join planning.
        """
        path = self / uuid.uuid4().hex
        df.write.parquet(path, compression=self.codec)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like `keep`, but also return the row `count` and `metrics` observed during the write."""
        observation = Observation()
        exprs = [
            expr.alias(name) for name, expr in {"count": count("*"), **metrics}.items()
        ]
        return self.keep(df.observe(observation, *exprs)), observation.get

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory within this directory."""
        move(self.spark, self / source, self / target)
