"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, beside Spark's checkpoints."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back, so that later steps never compute it again.

    A lost executor then costs the tasks it ran, not the steps before them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(files: DataFrame, path: str) -> DataFrame:
    """Deal a table of file names so that each task gets one file.

    The number of tasks is given, as Spark would merge such small partitions into one.
    """
    return files.repartitionByRange(max(files.count(), 1), path)
