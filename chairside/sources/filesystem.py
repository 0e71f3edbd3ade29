"""File and directory operations that DataFrame readers and writers lack, for any file system Spark supports."""

import re

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters in `path`. Spark's readers treat every path as a glob pattern; its writers do not."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path for `path`, or None if it is not on a locally mounted file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory; fail if the destination already exists."""
    filesystem, target = _resolve_hadoop_path(spark, new_path)
    if filesystem.exists(target) or not filesystem.rename(
        _resolve_hadoop_path(spark, path)[1], target
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file; fail if the destination already exists."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_file = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy
    copy_file(
        *_resolve_hadoop_path(spark, path),
        *_resolve_hadoop_path(spark, new_path),
        False,
        False,
        hadoop_conf,
    )


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; fail if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def parquet_columns(spark: SparkSession, uri: str) -> set[str]:
    """Return the top-level column names of a single Parquet file."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    read_footer = _get_java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    schema = (
        read_footer(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    return {schema.getFieldName(position) for position in range(schema.getFieldCount())}
