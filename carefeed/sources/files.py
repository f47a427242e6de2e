"""Files as Spark sees them: on local disk, HDFS or an object store alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its own type.

    A path without a scheme belongs to the cluster's default file system.
    """
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a path that cannot be looked up is an error."""
    fs, p = file_system(spark, path)
    return fs.exists(p)
