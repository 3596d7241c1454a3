"""Intermediate tables written once under the cluster's shared folder.

A result that several jobs read, or that ends a long lineage, is written as
Parquet under ``spark.checkpoint.dir``. A lost executor then costs a reread and
no rerun. Tables are deleted when they are discarded, or else when the
session's JVM ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankflow.sinks.day_tables import shared_folder

def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder of its own and returns the table read from it."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder, files = _folder(spark, path)
    files.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        folder, files = _folder(table.sparkSession, table._stored_at)
        files.delete(folder, True)


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())
