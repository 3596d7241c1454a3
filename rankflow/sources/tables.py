"""The six raw inputs of the ranking jobs, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rankflow import schemas


def input_path(input_dir: str, name: str) -> str:
    """Location of one input table under a folder of Parquet tables."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One raw input read as Parquet with its declared schema (no inference)."""
    schema = (schemas.INPUTS | schemas.OTHER_INPUTS)[name]
    return spark.read.schema(schema).parquet(input_path(input_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one run. Any of them may be a streaming DataFrame."""

    impressions: DataFrame
    order_lines: DataFrame
    preferences: DataFrame
    title_dim: DataFrame
    goods_dim: DataFrame
    spu_map: DataFrame


def read_inputs(spark: SparkSession, input_dir: str) -> Inputs:
    """All six raw inputs from a folder holding ``<name>.parquet`` tables."""
    return Inputs(**{name: read_input(spark, input_dir, name) for name in schemas.INPUTS})


def stream_input(spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw input read as a stream of the Parquet files that land in its folder.

    A table stored as a folder ``<name>.parquet`` is watched itself; else the
    input folder is watched for files named ``<name>*.parquet``. Each new file
    is read once, with the declared schema.
    """
    reader = spark.readStream.schema(schemas.INPUTS[name])
    table = spark._jvm.org.apache.hadoop.fs.Path(input_path(input_dir, name))
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    folder = files.exists(table) and files.getFileStatus(table).isDirectory()
    reader = reader if folder else reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(input_path(input_dir, name) if folder else input_dir.rstrip("/"))
