"""Day-partitioned Parquet tables that are safe to rerun.

A table is created once, partitioned by ``imp_date`` and registered in the
session catalog over a folder. Writing replaces whole days: the days a
result holds are overwritten, every day the caller names but the result
lacks is emptied, and every other day is left as it was. Writing the same
result twice leaves the same table.

The tables use dynamic partition overwrite as a table option, so a write
never depends on, or changes, the session's overwrite mode.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankflow import schemas

PARTITION = "imp_date"

# Emptying a day uses a temporary folder that all such writes to a table share
# and delete when they end, so only one may run at a time.
_EMPTYING = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Every executor and the driver must see it, so it is read from the
    session rather than chosen here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return folder.rstrip("/")


@dataclass(frozen=True)
class TableStore:
    """A catalog database and the shared folder its tables live in."""

    database: str
    root: str

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def open(self, spark: SparkSession) -> TableStore:
        """Creates the database if it is missing."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        return self


def fresh_store(spark: SparkSession, prefix: str = "rankflow") -> TableStore:
    """A new, empty store in a new folder under the shared folder."""
    tag = f"{prefix}_{uuid.uuid4().hex[:12]}"
    return TableStore(tag, f"{shared_folder(spark)}/{tag}").open(spark)


def _ddl_columns(table: str) -> str:
    schema, _ = schemas.STORED[table]
    parts = []
    for f in schema.fields:
        comment = f.metadata.get("comment", "").replace("'", "\\'")
        parts.append(f"`{f.name}` {f.dataType.simpleString().upper()} COMMENT '{comment}'")
    return ",\n  ".join(parts)


def create_day_table(spark: SparkSession, store: TableStore, table: str) -> str:
    """Creates a stored ranking table unless it exists; returns its qualified name.

    Day folders already present at the location are adopted as partitions,
    so a table re-registered over earlier output reads that output.
    """
    name = store.name(table)
    if spark.catalog.tableExists(f"{store.database}.{table}"):
        return name
    _, comment = schemas.STORED[table]
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} (
  {_ddl_columns(table)}
)
USING parquet
OPTIONS (partitionOverwriteMode 'dynamic')
PARTITIONED BY ({PARTITION})
LOCATION '{store.location(table)}'
COMMENT '{comment}'"""
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as err:  # a new folder has nothing to adopt yet
        if "FileNotFound" not in str(err) and "does not exist" not in str(err):
            raise
    return name


def _data_columns(table: str) -> list[str]:
    schema, _ = schemas.STORED[table]
    return [f.name for f in schema.fields if f.name != PARTITION]


def clear_day(spark: SparkSession, store: TableStore, table: str, day: int) -> None:
    """Leaves one day's partition of a table present and empty."""
    name = create_day_table(spark, store, table)
    schema, _ = schemas.STORED[table]
    nulls = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString().upper()}) AS `{f.name}`"
        for f in schema.fields
        if f.name != PARTITION
    )
    with _EMPTYING:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION} = {int(day)}) SELECT {nulls} WHERE 1 = 0")


def replace_days(
    spark: SparkSession, result: DataFrame, store: TableStore, table: str, days: Iterable[int]
) -> list[int]:
    """Makes the named days of a table hold exactly ``result``'s rows of those days.

    Rows of other days in ``result`` are not written. Days without rows are
    emptied. Returns the days that received rows.

    The days written are observed during the write itself, so the result is
    computed once. Each task's rows are sorted by day and group before the
    write, which keeps each day's files compact and ordered.
    """
    days = sorted({int(d) for d in days})
    if not days:
        return []
    name = create_day_table(spark, store, table)
    cols = _data_columns(table) + [PARTITION]
    rows = result.where(F.col(PARTITION).isin(days)).select(*[F.col(c) for c in cols])
    seen = Observation(f"days_{uuid.uuid4().hex[:8]}")
    order = [PARTITION] + [c for c in ("cid_title", "prefer_type", "prefer_name", "rank_num") if c in cols]
    (
        rows.observe(seen, F.collect_set(PARTITION).alias("days"))
        .sortWithinPartitions(*order)
        .write.insertInto(name, overwrite=True)
    )
    written = sorted(int(d) for d in (seen.get.get("days") or []))
    for day in sorted(set(days) - set(written)):
        clear_day(spark, store, table, day)
    return written


def read_day_table(
    spark: SparkSession, store: TableStore, table: str, first_day: int | None = None, last_day: int | None = None
) -> DataFrame:
    """A stored table by name, imp_date first and as a long, optionally cut to a day range."""
    df = spark.table(f"{store.database}.{table}")
    if first_day is not None:
        df = df.where(F.col(PARTITION) >= F.lit(int(first_day)))
    if last_day is not None:
        df = df.where(F.col(PARTITION) <= F.lit(int(last_day)))
    cols = schemas.result_columns(table)
    return df.select(F.col(PARTITION).cast("long").alias(PARTITION), *cols[1:])
