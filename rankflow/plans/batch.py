"""The stored daily batch: publish a day, backfill a range, refresh late days.

A day is published in two steps: the three rankings are computed from the
raw inputs and stored, then the collection is built from the stored
rankings and stored. Each write replaces whole days only, so every step can
be rerun. A backfill records each finished step in a progress table in the
same store, so a stopped run resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.plans import compare, rankings
from rankflow.sinks.day_tables import TableStore, create_day_table, read_day_table, replace_days
from rankflow.sources.tables import Inputs

RANKINGS = ("placement_rank", "sales_rank", "preference_rank")
COLLECTION = "rank_collection"
PROGRESS = "backfill_progress"

#: Runs of days that a backfill works on at the same time.
RUNS_TOGETHER = 3


def day_range(first_day: int, last_day: int) -> list[int]:
    """Every calendar day of an inclusive ``yyyyMMdd`` range."""
    import datetime as dt

    a = dt.datetime.strptime(str(first_day), "%Y%m%d").date()
    b = dt.datetime.strptime(str(last_day), "%Y%m%d").date()
    return [int((a + dt.timedelta(days=k)).strftime("%Y%m%d")) for k in range((b - a).days + 1)]


def compute_ranking(inputs: Inputs, table: str, first_day: int, last_day: int) -> DataFrame:
    """One of the three rankings for a day range, from the raw inputs."""
    if table == "placement_rank":
        return rankings.placement_rank(
            inputs.impressions, inputs.title_dim, inputs.goods_dim, inputs.spu_map, first_day, last_day, many_tasks=True
        )
    if table == "sales_rank":
        return rankings.sales_rank(inputs.order_lines, inputs.title_dim, inputs.spu_map, first_day, last_day, many_tasks=True)
    if table == "preference_rank":
        return rankings.preference_rank(inputs.preferences, first_day, last_day, many_tasks=True)
    raise ValueError(f"not a ranking: {table}")


def consecutive_runs(days: Iterable[int]) -> list[list[int]]:
    """Consecutive calendar days grouped into runs, so each run is one range scan."""
    out: list[list[int]] = []
    all_days = sorted(set(days))
    for d in all_days:
        if out and day_range(out[-1][-1], d)[1:] == [d]:
            out[-1].append(d)
        else:
            out.append([d])
    return out


def store_rankings(spark: SparkSession, inputs: Inputs, store: TableStore, table: str, days: Iterable[int]) -> list[int]:
    """Computes a ranking for the given days and stores it, day by day replaced."""
    written: list[int] = []
    for run in consecutive_runs(days):
        result = compute_ranking(inputs, table, run[0], run[-1])
        written += replace_days(spark, result, store, table, run)
    return written


def store_collection(spark: SparkSession, store: TableStore, days: Iterable[int]) -> list[int]:
    """Builds the collection from the stored rankings of the given days and stores it."""
    written: list[int] = []
    for run in consecutive_runs(days):
        a, b = run[0], run[-1]
        stored = [read_day_table(spark, store, t, a, b) for t in RANKINGS]
        result = compare.rank_collection(*stored, a, b)
        written += replace_days(spark, result, store, COLLECTION, run)
    return written


def store_tables(spark: SparkSession, inputs: Inputs, store: TableStore, days: dict[str, list[int]]) -> None:
    """Stores the days named for each ranking, then those named for the collection.

    The three rankings read different inputs and write different tables, so
    their jobs are submitted together and share the cluster; the collection
    starts only after all three are stored.
    """
    with ThreadPoolExecutor(max_workers=len(RANKINGS)) as pool:
        stored = [pool.submit(store_rankings, spark, inputs, store, table, days[table]) for table in RANKINGS]
        for done in stored:
            done.result()
    store_collection(spark, store, days[COLLECTION])


def publish_days(spark: SparkSession, inputs: Inputs, store: TableStore, days: Iterable[int]) -> None:
    """Stores the three rankings of the days, then the collection built from them."""
    days = sorted(set(int(d) for d in days))
    store_tables(spark, inputs, store, {table: days for table in (*RANKINGS, COLLECTION)})


def publish_day(spark: SparkSession, inputs: Inputs, store: TableStore, day: int) -> DataFrame:
    """The daily batch for one day; returns that day of the stored collection."""
    publish_days(spark, inputs, store, [day])
    return read_day_table(spark, store, COLLECTION, day, day)


# ------------------------------------------------------------------ backfill

_PROGRESS_SCHEMA = T.StructType(
    [T.StructField("imp_date", T.LongType(), False), T.StructField("finished_at", T.TimestampType(), False)]
)


def _progress_name(store: TableStore) -> str:
    return store.name(PROGRESS)


def finished_days(spark: SparkSession, store: TableStore) -> set[int]:
    """Days a backfill into this store has completed; bounded by the calendar."""
    name = _progress_name(store)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (imp_date BIGINT, finished_at TIMESTAMP) USING parquet "
        f"LOCATION '{store.location(PROGRESS)}'"
    )
    spark.sql(f"REFRESH TABLE {name}")
    return {int(r[0]) for r in spark.table(f"{store.database}.{PROGRESS}").select("imp_date").distinct().collect()}


def _mark_finished(spark: SparkSession, store: TableStore, days: list[int]) -> None:
    rows = spark.createDataFrame([(int(d),) for d in days], "imp_date long").withColumn(
        "finished_at", F.current_timestamp()
    )
    rows.write.insertInto(f"{store.database}.{PROGRESS}")


def backfill_days(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    first_day: int,
    last_day: int,
    days_per_run: int = 10,
    stop_after_runs: int | None = None,
) -> DataFrame:
    """Runs the daily batch for every day of a range, resuming after a stop.

    Days are processed in runs of ``days_per_run`` consecutive days, each
    computed in one plan and stored like ``publish_days``. A run reads only the
    files that hold its days, often too few to occupy a cluster, so up to
    RUNS_TOGETHER runs share it. A run is recorded as finished only after its
    collection is stored; a restarted backfill skips finished days and redoes
    interrupted runs, which overwrites the same days with the same rows.
    ``stop_after_runs`` ends the call early, as a stop would. Returns the stored
    collection of the range.
    """
    done = finished_days(spark, store)
    todo = [d for d in day_range(first_day, last_day) if d not in done]
    runs = [todo[k : k + days_per_run] for k in range(0, len(todo), days_per_run)]
    for table in (*RANKINGS, COLLECTION):
        create_day_table(spark, store, table)
    progress = Lock()

    def publish(run: list[int]) -> None:
        publish_days(spark, inputs, store, run)
        with progress:
            _mark_finished(spark, store, run)

    with ThreadPoolExecutor(max_workers=RUNS_TOGETHER) as pool:
        list(pool.map(publish, runs[:stop_after_runs]))  # a failed run cancels those not yet started
    return read_day_table(spark, store, COLLECTION, first_day, last_day)


# -------------------------------------------------------------- late input


@dataclass(frozen=True)
class ChangedInputs:
    """Input partitions that received late rows since the tables were built."""

    impressions_hours: tuple[int, ...] = ()
    order_lines_days: tuple[int, ...] = ()
    preferences_days: tuple[int, ...] = ()
    goods_dim_days: tuple[int, ...] = ()
    title_dim_hours: tuple[int, ...] = ()
    spu_map_changed: bool = False
    stored_days: tuple[int, ...] = field(default=())


def affected_days(changes: ChangedInputs) -> dict[str, list[int]]:
    """Which stored day partitions each change invalidates.

    Impressions and listing snapshots of a day affect its placement; order
    lines affect sales; preferences affect preference; a closing-hour title
    snapshot affects placement and sales of its day (other hours are never
    read); a changed map affects every stored placement and sales day. Any
    affected ranking day affects that collection day.
    """
    closing = {h // 100 for h in changes.title_dim_hours if h % 100 == 23}
    placement = {h // 100 for h in changes.impressions_hours} | set(changes.goods_dim_days) | closing
    sales = set(changes.order_lines_days) | closing
    if changes.spu_map_changed:
        placement |= set(changes.stored_days)
        sales |= set(changes.stored_days)
    preference = set(changes.preferences_days)
    stored = set(changes.stored_days)
    if stored:
        placement, sales, preference = placement & stored, sales & stored, preference & stored
    out = {"placement_rank": sorted(placement), "sales_rank": sorted(sales), "preference_rank": sorted(preference)}
    out[COLLECTION] = sorted(placement | sales | preference)
    return out


def late_day_refresh(spark: SparkSession, inputs: Inputs, store: TableStore, changes: ChangedInputs) -> DataFrame:
    """Recomputes exactly the stored partitions that late input affects.

    A changed family map affects every stored day; unless ``changes`` names
    them, they are taken from the tables. Returns one row per rewritten
    partition: (table_name, imp_date).
    """
    if changes.spu_map_changed and not changes.stored_days:
        tables = [t for t in (*RANKINGS, COLLECTION) if spark.catalog.tableExists(f"{store.database}.{t}")]
        changes = replace(changes, stored_days=tuple({d for t in tables for d in stored_days(spark, store, t)}))
    plan = affected_days(changes)
    store_tables(spark, inputs, store, plan)
    rows = [(t, int(d)) for t in (*RANKINGS, COLLECTION) for d in plan[t]]
    return spark.createDataFrame(rows, "table_name string, imp_date long")


def stored_days(spark: SparkSession, store: TableStore, table: str = COLLECTION) -> list[int]:
    """Day partitions present in a stored table, from the catalog."""
    parts = spark.sql(f"SHOW PARTITIONS {store.name(table)}").collect()
    return sorted(int(r[0].split("=", 1)[1]) for r in parts)


def title_footrule_report(
    spark: SparkSession, store: TableStore, first_day: int, last_day: int, title: str
) -> DataFrame:
    """Daily footrule distances of one title over a range, from the stored collection."""
    collection = read_day_table(spark, store, COLLECTION, first_day, last_day)
    return compare.footrule_distance(compare.rank_alignment(collection, first_day, last_day, title))
