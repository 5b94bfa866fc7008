"""File system helpers that work on any Hadoop file system Spark is configured for."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a ``pyarrow.fs`` URI, for tasks that access files directly."""
    file_system, hadoop_path = _resolve_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staging folder to ``target``, which must not already exist."""
    file_system, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} was written by another job")
    if not file_system.rename(_resolve_path(spark, draft)[1], target_path):
        raise OSError(f"Could not rename {draft} to {target}")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path if ``path`` is on a mounted file system, otherwise None."""
    file_system, hadoop_path = _resolve_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None
