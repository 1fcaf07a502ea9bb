"""File system operations not provided by Spark's readers and writers.

These use the Hadoop FileSystem API, so paths can refer to any storage the cluster can access.
"""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the last Spark write to ``directory`` was committed."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if ``directory`` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def count_entries(spark: SparkSession, directory: str) -> int:
    """Return the number of entries in ``directory``, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def remove_marker(spark: SparkSession, path: str) -> None:
    """Remove a marker file that this run created with :func:`touch`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, False)
