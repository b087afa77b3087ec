"""Path utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """List the direct children of `directory` in one call. Return an empty list if it is absent."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    children = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Join the paths in the JVM to fetch them in a single Py4J call.
    joined_paths = to_scala_seq(spark, children).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create `directory` and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_scala_seq(spark: SparkSession, array):
    """Wrap a Java array as a Scala sequence without transferring its elements out of the JVM."""
    return _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(array)


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
