"""Files and folders on whatever storage Spark writes to, by Hadoop's file system interface."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import checkpoint_root


@dataclass(frozen=True)
class File:
    path: str
    modified_ms: int


def _open(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def list_files(spark: SparkSession, folder: str) -> list[File]:
    """Every file below a folder, at any depth; none if the folder doesn't exist."""
    system, at = _open(spark, folder)
    if not system.exists(at):
        return []
    found, files = [], system.listFiles(at, True)
    while files.hasNext():
        status = files.next()
        found.append(File(status.getPath().toString(), status.getModificationTime()))
    return found


def remove(spark: SparkSession, path: str) -> bool:
    """Delete a file, or a folder with all it holds; False if it is gone already."""
    system, at = _open(spark, path)
    return system.delete(at, True)


def stored(df: DataFrame) -> DataFrame:
    """The rows written below the shared checkpoint folder and read back.

    Like a checkpoint this cuts lineage, but Spark then also knows the true size. Use it in long loops:
    joined checkpoints multiply their estimated sizes in every step.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
