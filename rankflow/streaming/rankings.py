"""Streaming maintenance of the daily rankings, their collection and distances.

Each micro-batch of new input rows is pre-aggregated (impressions per day,
content id and listing; paid order lines per day, content id and title;
preference rows as they are) and written to a delta table partitioned by
day and batch id. The days the batch touched are then recomputed from all
deltas of those days, and their partitions replaced in the stored ranking
tables. Nothing else is rewritten.

Exactly once: Structured Streaming replays a failed batch with the same id
and the same input files; the batch's delta partitions are overwritten
rather than appended, and the day rankings are recomputed from the deltas,
so a replay leaves the tables as one run would. The checkpoint lives in
the store's shared folder, so a restarted query resumes where it stopped.

A row belongs to the day of the hour it reached the log, so late events
simply update the day they landed in, however late they are.

A day's deltas are merged once there are more than ``MOST_DELTAS``. A merged
partition takes a negative batch id that tells up to which batch it reaches;
readers ignore what it replaces. Only finished batches are merged, which are never
replayed, and a partition appears whole or not at all, so a stop at any moment
neither loses nor doubles rows. Replaced files stay in place, unread.

``catalog_stream`` also reads the catalog tables as streams. It remembers on which
days each listing title was offered or sold. When a family-map entry arrives, it
recomputes these days; a snapshot affects its own day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.functions.keys import CLOSING_HOUR, hour_to_day
from rankflow.operators.filters import impression_events, paid_same_day, ranked_preferences
from rankflow.plans import compare, rankings
from rankflow.plans.batch import consecutive_runs
from rankflow.sinks.day_tables import TableStore, create_day_table, read_day_table, replace_days
from rankflow.sources.tables import Inputs

IMPRESSION_DELTAS = "placement_deltas"
ORDER_DELTAS = "sales_deltas"
PREFERENCE_DELTAS = "preference_deltas"
TITLE_DELTAS = "title_deltas"
GOODS_DELTAS = "goods_deltas"
MAP_DELTAS = "map_deltas"
TITLE_DAYS = "title_days"

#: Columns of each delta table besides the day and batch, and those that merging adds up.
DELTA_COLUMNS = {
    IMPRESSION_DELTAS: ("cid string, goods_id string, pos_sum long, slots long", ("pos_sum", "slots")),
    ORDER_DELTAS: ("cid string, product_title string, units long", ("units",)),
    PREFERENCE_DELTAS: ("prefer_type string, prefer_name string, spu string, grade double", ()),
    TITLE_DELTAS: ("imp_hour long, cid string, b_title string", ()),
    GOODS_DELTAS: ("goods_id string, title string", ()),
    MAP_DELTAS: ("spu_title string, product_title string", ()),
    TITLE_DAYS: ("product_title string", ()),
}

#: Delta partitions of one day that a batch reads at most, besides its own.
MOST_DELTAS = 16

#: The day under which undated rows are kept.
UNDATED = 0


@dataclass(frozen=True)
class Dimensions:
    """The static lookups the streamed facts are joined to."""

    title_dim: DataFrame
    goods_dim: DataFrame
    spu_map: DataFrame


@dataclass
class RankingStream:
    """A running maintenance stream and the store it keeps current."""

    query: StreamingQuery
    store: TableStore

    def finish(self) -> None:
        """Processes everything available, then stops."""
        self.query.processAllAvailable()
        self.query.stop()


# ------------------------------------------------------------ the deltas


def _live_deltas(spark: SparkSession, store: TableStore, name: str, day: int) -> list[int]:
    """Batch ids of a day's partitions that count: the furthest merged one, and those after it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store.location(name)}/imp_date={day}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    ids = sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))
    merged = ids[:1] if ids and ids[0] < 0 else []
    reached = -merged[0] - 1 if merged else -1
    return merged + [i for i in ids if i > reached]


def _read_deltas(spark: SparkSession, store: TableStore, name: str, days: list[int], before: int | None = None) -> DataFrame:
    """All deltas of the given days, from every batch so far or those ``before`` one."""
    schema = f"{DELTA_COLUMNS[name][0]}, imp_date long, batch_id long"
    root = store.location(name)
    paths = [
        f"{root}/imp_date={day}/batch_id={i}" for day in days for i in _live_deltas(spark, store, name, day) if before is None or i < before
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def _put_deltas(rows: DataFrame, store: TableStore, name: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("imp_date", "batch_id").parquet(store.location(name))


def _merge_deltas(spark: SparkSession, store: TableStore, name: str, days: list[int], batch_id: int) -> None:
    """Merges the finished batches of days that have too many; ``batch_id`` is the running one."""
    full = [d for d in days if len([i for i in _live_deltas(spark, store, name, d) if i < batch_id]) > MOST_DELTAS]
    if not full:
        return
    rows, sums = _read_deltas(spark, store, name, full, before=batch_id).drop("batch_id"), DELTA_COLUMNS[name][1]
    if sums:
        rows = rows.groupBy(*(c for c in rows.columns if c not in sums)).agg(*(F.sum(c).alias(c) for c in sums))
    _put_deltas(rows.withColumn("batch_id", F.lit(-int(batch_id)).cast("long")), store, name)


def _write_deltas(spark: SparkSession, rows: DataFrame, store: TableStore, name: str, batch_id: int) -> list[int]:
    """Replaces this batch's delta partitions; returns the days it holds."""
    seen = Observation(f"{name}_{batch_id}")
    stamped = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    _put_deltas(stamped.observe(seen, F.collect_set("imp_date").alias("days")), store, name)
    days = sorted(int(d) for d in (seen.get.get("days") or []))
    _merge_deltas(spark, store, name, days, batch_id)
    return days


def _write_impressions(spark, batch: DataFrame, batch_id: int, store: TableStore) -> list[int]:
    partials = rankings.card_partials(batch).select("cid", "goods_id", "pos_sum", "slots", "imp_date")
    return _write_deltas(spark, partials, store, IMPRESSION_DELTAS, batch_id)


def _write_orders(spark, batch: DataFrame, batch_id: int, store: TableStore) -> list[int]:
    partials = rankings.sales_partials(batch).select("cid", "product_title", "units", "imp_date")
    return _write_deltas(spark, partials, store, ORDER_DELTAS, batch_id)


def _rank_placement(spark, store: TableStore, dims: Dimensions, days: list[int]) -> None:
    partials = _read_deltas(spark, store, IMPRESSION_DELTAS, days)
    merged = partials.groupBy("imp_date", "cid", "goods_id").agg(F.sum("pos_sum").alias("pos_sum"), F.sum("slots").alias("slots"))
    ranking = rankings.placement_from_partials(merged, dims.title_dim, dims.goods_dim, dims.spu_map, days[0], days[-1], many_tasks=True)
    replace_days(spark, ranking, store, "placement_rank", days)


def _rank_sales(spark, store: TableStore, dims: Dimensions, days: list[int]) -> None:
    partials = _read_deltas(spark, store, ORDER_DELTAS, days)
    merged = partials.groupBy("imp_date", "cid", "product_title").agg(F.sum("units").alias("units"))
    ranking = rankings.sales_from_partials(merged, dims.title_dim, dims.spu_map, days[0], days[-1], many_tasks=True)
    replace_days(spark, ranking, store, "sales_rank", days)


def _update_placement(spark, batch: DataFrame, batch_id: int, store: TableStore, dims: Dimensions) -> list[int]:
    days = _write_impressions(spark, batch, batch_id, store)
    if days:
        _rank_placement(spark, store, dims, days)
    return days


def _update_sales(spark, batch: DataFrame, batch_id: int, store: TableStore, dims: Dimensions) -> list[int]:
    days = _write_orders(spark, batch, batch_id, store)
    if days:
        _rank_sales(spark, store, dims, days)
    return days


def _update_preference(spark, batch: DataFrame, batch_id: int, store: TableStore) -> list[int]:
    rows = rankings.ranked_preference_rows(batch).select("prefer_type", "prefer_name", "spu", "grade", "imp_date")
    days = _write_deltas(spark, rows, store, PREFERENCE_DELTAS, batch_id)
    if days:
        all_rows = _read_deltas(spark, store, PREFERENCE_DELTAS, days).drop("batch_id")
        replace_days(spark, rankings.preference_from_rows(all_rows, many_tasks=True), store, "preference_rank", days)
    return days


def _update_comparison(spark: SparkSession, store: TableStore, days: list[int], distances: bool = True) -> None:
    """Rebuilds the collection and, if wanted, footrule distances of the given days from the stored rankings."""
    if not days:
        return
    a, b = days[0], days[-1]
    tables = ("placement_rank", "sales_rank", "preference_rank")
    for t in tables:
        create_day_table(spark, store, t)  # a ranking nothing has streamed into yet reads as empty
    stored = [read_day_table(spark, store, t, a, b) for t in tables]
    collection = compare.rank_collection(*stored, a, b)
    replace_days(spark, collection, store, "rank_collection", days)
    if not distances:
        return
    aligned = compare.rank_alignment(read_day_table(spark, store, "rank_collection", a, b), a, b)
    replace_days(spark, compare.footrule_distance(aligned), store, "footrule_distance", days)


# ----------------------------------------------------------- the streams


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], store: TableStore, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .queryName(f"{store.database}_{name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def placement_stream(
    spark: SparkSession, impressions: DataFrame, dims: Dimensions, store: TableStore, available_now: bool = False
) -> RankingStream:
    """Keeps ``placement_rank`` current while impressions stream in."""
    cards = impression_events(impressions).select("imp_hour", "goods_id", "item_idx", "udf_kv", "ei", "pgid", "eid")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _update_placement(spark, batch, batch_id, store, dims)

    return RankingStream(_start(cards, handle, store, "placement", available_now), store)


def sales_stream(
    spark: SparkSession, order_lines: DataFrame, dims: Dimensions, store: TableStore, available_now: bool = False
) -> RankingStream:
    """Keeps ``sales_rank`` current while paid order lines stream in."""
    paid = paid_same_day(order_lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _update_sales(spark, batch, batch_id, store, dims)

    return RankingStream(_start(paid, handle, store, "sales", available_now), store)


_ENVELOPE = [
    ("kind", "string"),
    ("imp_hour", "long"),
    ("imp_date", "long"),
    ("goods_id", "string"),
    ("item_idx", "string"),
    ("udf_kv", "string"),
    ("ei", "string"),
    ("pgid", "string"),
    ("eid", "string"),
    ("cid", "string"),
    ("product_title", "string"),
    ("product_num", "long"),
    ("order_pay_time", "string"),
    ("is_order_pay_today", "int"),
    ("prefer_type", "string"),
    ("prefer_name", "string"),
    ("spu", "string"),
    ("grade", "double"),
    ("b_title", "string"),
    ("title", "string"),
    ("spu_title", "string"),
]


def _envelope(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for name, dtype in _ENVELOPE:
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def footrule_stream(
    spark: SparkSession,
    impressions: DataFrame,
    order_lines: DataFrame,
    preferences: DataFrame,
    dims: Dimensions,
    store: TableStore,
    available_now: bool = False,
) -> RankingStream:
    """Keeps the three rankings, their collection and footrule distances current.

    The three inputs are merged into one stream, so each micro-batch updates
    the rankings and then the comparison of exactly the days it touched,
    one batch after another.
    """
    merged = (
        _envelope(impression_events(impressions), "impressions")
        .unionByName(_envelope(paid_same_day(order_lines), "order_lines"))
        .unionByName(_envelope(ranked_preferences(preferences), "preferences"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            days = set(_update_placement(spark, batch.where(F.col("kind") == "impressions"), batch_id, store, dims))
            days |= set(_update_sales(spark, batch.where(F.col("kind") == "order_lines"), batch_id, store, dims))
            days |= set(_update_preference(spark, batch.where(F.col("kind") == "preferences"), batch_id, store))
            for run in consecutive_runs(days):
                _update_comparison(spark, store, run)
        finally:
            batch.unpersist()

    return RankingStream(_start(merged, handle, store, "footrule", available_now), store)


def _days_with(spark: SparkSession, store: TableStore, name: str, days: set[int]) -> list[int]:
    return sorted(d for d in days if _live_deltas(spark, store, name, d))


def _stored_days(spark: SparkSession, store: TableStore, name: str) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(store.location(name))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.removeprefix("imp_date=")) for n in names if n.startswith("imp_date=") and n[9:].isdigit())


def _write_catalog(spark: SparkSession, batch: DataFrame, batch_id: int, store: TableStore) -> set[int]:
    """Stores a batch's catalog rows; returns the days whose titles or families they may change."""
    def of(kind: str) -> DataFrame:
        return batch.where(F.col("kind") == kind)

    closing = of("title_dim").where(F.col("imp_hour") % 100 == CLOSING_HOUR)
    closing = closing.select("imp_hour", "cid", "b_title", hour_to_day("imp_hour").alias("imp_date"))
    days = set(_write_deltas(spark, closing, store, TITLE_DELTAS, batch_id))
    goods = of("goods_dim").where("title is not null").select("goods_id", "title", "imp_date")
    days |= set(_write_deltas(spark, goods, store, GOODS_DELTAS, batch_id))

    sold = of("order_lines").select("product_title", "imp_date")
    offered = goods.select(F.col("title").alias("product_title"), "imp_date")
    _write_deltas(spark, offered.union(sold).distinct(), store, TITLE_DAYS, batch_id)
    entries = of("spu_map").select("spu_title", "product_title", F.lit(UNDATED).cast("long").alias("imp_date"))
    if _write_deltas(spark, entries, store, MAP_DELTAS, batch_id):
        used = _read_deltas(spark, store, TITLE_DAYS, _stored_days(spark, store, TITLE_DAYS))
        touched = used.join(entries.select("product_title"), "product_title", "left_semi").select("imp_date").distinct()
        days |= {int(r.imp_date) for r in touched.collect()}  # at most the days of the calendar
    return days


def catalog_stream(spark: SparkSession, inputs: Inputs, store: TableStore, available_now: bool = False) -> RankingStream:
    """Keeps the rankings and their collection right while facts and catalog tables all stream in.

    ``inputs`` are six streams. Nothing is assumed about what arrives first: once
    all rows have arrived, the tables equal the batch rankings of the complete inputs.
    """
    merged = _envelope(impression_events(inputs.impressions), "impressions")
    for rows, kind in (
        (paid_same_day(inputs.order_lines), "order_lines"),
        (ranked_preferences(inputs.preferences), "preferences"),
        (inputs.title_dim, "title_dim"),
        (inputs.goods_dim, "goods_dim"),
        (inputs.spu_map, "spu_map"),
    ):
        merged = merged.unionByName(_envelope(rows, kind))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            changed = _write_catalog(spark, batch, batch_id, store)
            shown = set(_write_impressions(spark, batch.where(F.col("kind") == "impressions"), batch_id, store))
            sold = set(_write_orders(spark, batch.where(F.col("kind") == "order_lines"), batch_id, store))
            graded = set(_update_preference(spark, batch.where(F.col("kind") == "preferences"), batch_id, store))
            spu_map = _read_deltas(spark, store, MAP_DELTAS, [UNDATED])
            for name, days, rank in (
                (IMPRESSION_DELTAS, shown | changed, _rank_placement),
                (ORDER_DELTAS, sold | changed, _rank_sales),
            ):
                for run in consecutive_runs(_days_with(spark, store, name, days)):
                    titles, goods = (_read_deltas(spark, store, n, run) for n in (TITLE_DELTAS, GOODS_DELTAS))
                    rank(spark, store, Dimensions(titles, goods, spu_map), run)
                    graded |= set(run)
            for run in consecutive_runs(graded):
                _update_comparison(spark, store, run, distances=False)
        finally:
            batch.unpersist()

    return RankingStream(_start(merged, handle, store, "catalog", available_now), store)
