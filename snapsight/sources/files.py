"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any file or folder matches the path or glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether the location exists and is a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. Fails if the file already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for the location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
