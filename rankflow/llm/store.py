"""Written intermediate tables.

An intermediate result that several jobs read, or that ends a long lineage,
is written once as Parquet under the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs a reread and no rerun.
The folder is deleted when the session's JVM ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankflow.sinks.day_tables import shared_folder


def new_path(spark: SparkSession, kind: str) -> str:
    """A path of its own in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Has a folder just written under a ``new_path`` deleted when the session's JVM ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder of its own and returns the table read from it."""
    spark = df.sparkSession
    path = new_path(spark, "stored")
    df.write.parquet(path)
    delete_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)
