"""Path utilities backed by the Hadoop file systems configured in the Spark session."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve ``path`` to its scheme, authority and absolute path as Spark does. ``%`` is treated literally."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not (hadoop_path.toUri().getScheme() and hadoop_path.toUri().getAuthority()):
        hadoop_path = _get_filesystem_and_path(spark, path)[0].makeQualified(
            hadoop_path
        )
    uri = hadoop_path.toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()
