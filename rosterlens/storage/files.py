"""Filesystem access to shared storage, via Hadoop on the driver and Arrow in Python workers."""

import re

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_hadoop_filesystem(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop filesystem that Spark uses for a path, with the cluster's credentials."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    return (
        get_hadoop_filesystem(spark, path)
        .makeQualified(hadoop_path(spark, path))
        .toString()
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    return (
        get_hadoop_filesystem(spark, folder)
        .getContentSummary(hadoop_path(spark, folder))
        .getLength()
    )


def get_arrow_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a directory qualified by ``qualify_path``."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
