"""Small storage helpers over the Hadoop file system Spark is configured with."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a directory."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (recursively)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, none when it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small UTF-8 file in one step; False, and no change, when ``path`` exists already.

    The text is written beside it first and then renamed, so that readers see all of it or nothing.
    """
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    target, beside = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    fs = target.getFileSystem(context._jsc.hadoopConfiguration())
    stream = fs.create(beside, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    files = hadoop.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    never_overwrite = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(beside), fs.makeQualified(target), never_overwrite)
        return True
    except Py4JJavaError:
        fs.delete(beside, False)
        if fs.exists(target):
            return False
        raise
