"""The three daily rankings of product families (SPUs).

- ``placement_rank``: per show title, by the impression-weighted mean
  position the goods list showed the family at, lowest first.
- ``sales_rank``: per show title, by units paid that day, highest first.
- ``preference_rank``: per show or franchise, by recommender grade,
  highest first.

``first_day``/``last_day`` bound an inclusive range of ``yyyyMMdd`` days; a
single day is ``(d, d)`` and ``None`` leaves an end open. Every day in the
range is computed in one plan: the day is part of every join and group key.

Facts are aggregated per (day, content id, listing) before any lookup. The
hot listings and the hit show's content id then arrive at the joins as a
handful of rows each instead of a third of the log, and the lookups'
fan-out (repeated snapshot or map rows) multiplies those partial sums
exactly as it would multiply the raw rows.

``many_tasks`` ranks groups too large for one task (see ``operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow import schemas
from rankflow.functions.keys import hour_to_day
from rankflow.functions.parsing import content_id, one_based_position
from rankflow.operators.aggregates import DAY_TITLE, GROUP, weighted_position
from rankflow.operators.filters import impression_events, paid_same_day, ranked_preferences
from rankflow.operators.lookups import with_listing_title, with_show_title, with_spu
from rankflow.operators.ranking import rank_ascending, rank_descending, sized, sum_before
from rankflow.sources.scans import closing_snapshot, date_range, hour_range


# ---------------------------------------------------------------- placement


def card_impressions(impressions: DataFrame, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Goods-list card impressions with their day and content id.

    Columns: imp_date, imp_hour, goods_id, item_idx, cid. A row belongs to
    the day of the hour it reached the log.
    """
    cards = impression_events(hour_range(impressions, first_day, last_day))
    return cards.select(
        hour_to_day("imp_hour").alias("imp_date"),
        "imp_hour",
        "goods_id",
        "item_idx",
        content_id("udf_kv").alias("cid"),
    )


def titled_cards(impressions: DataFrame, goods_dim: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Card impressions with the listing title of their day's snapshot; untitled ones dropped."""
    cards = card_impressions(impressions, first_day, last_day)
    return with_listing_title(cards, date_range(goods_dim, first_day, last_day)).select(
        "imp_date", "imp_hour", "goods_id", "item_idx", "cid", "title"
    )


def mapped_cards(impressions, goods_dim, spu_map, first_day=None, last_day=None) -> DataFrame:
    """Titled card impressions with their product family from the raw map.

    Repeated map entries fan out; a title without an entry keeps one row with
    a NULL ``spu_title`` and ranks under the title itself.
    """
    rows = with_spu(titled_cards(impressions, goods_dim, first_day, last_day), spu_map, "title")
    return rows.select("imp_date", "goods_id", "item_idx", "cid", "title", "spu_title", "spu")


def placement_rows(impressions, title_dim, goods_dim, spu_map, first_day=None, last_day=None) -> DataFrame:
    """Row-level placement input: one row per joined card impression.

    Columns: imp_date, cid_title, spu, item_idx, pos.
    """
    rows = mapped_cards(impressions, goods_dim, spu_map, first_day, last_day)
    rows = with_show_title(rows, closing_snapshot(title_dim, first_day, last_day))
    return rows.select("imp_date", "cid_title", "spu", "item_idx", one_based_position("item_idx").alias("pos"))


def card_partials(impressions: DataFrame, first_day=None, last_day=None, by_position: bool = False) -> DataFrame:
    """Card impressions pre-aggregated per (day, content id, listing[, position]).

    Columns: imp_date, cid, goods_id, [pos,] pos_sum, slots: the total parsed
    position and the number of non-NULL slot values (unparseable ones
    included). The aggregate combines on the map side, so a hot listing or
    content id leaves each task as one row per key.
    """
    cards = card_impressions(impressions, first_day, last_day).withColumn("pos", one_based_position("item_idx"))
    keys = ["imp_date", "cid", "goods_id"] + (["pos"] if by_position else [])
    return cards.groupBy(*keys).agg(F.sum("pos").alias("pos_sum"), F.count("item_idx").alias("slots"))


def measures_from_partials(
    partials: DataFrame, title_dim, goods_dim, spu_map, first_day=None, last_day=None, by_position: bool = False
) -> DataFrame:
    """Pre-aggregated card impressions looked up to (imp_date, cid_title, spu).

    Each lookup copy multiplies the partial sums exactly as it would the
    raw rows, so summing the result per group equals the row-level join.
    """
    rows = with_listing_title(partials, date_range(goods_dim, first_day, last_day))
    rows = with_show_title(rows, closing_snapshot(title_dim, first_day, last_day))
    rows = with_spu(rows, spu_map, "title")
    return rows.select("imp_date", "cid_title", "spu", *(["pos"] if by_position else []), "pos_sum", "slots")


def placement_measures(
    impressions, title_dim, goods_dim, spu_map, first_day=None, last_day=None, by_position: bool = False
) -> DataFrame:
    """Placement input per (day, content id, listing[, position]) with titles and families.

    Columns: imp_date, cid_title, spu, [pos,] pos_sum, slots.
    """
    partials = card_partials(impressions, first_day, last_day, by_position)
    return measures_from_partials(partials, title_dim, goods_dim, spu_map, first_day, last_day, by_position)


def placement_from_partials(
    partials: DataFrame, title_dim, goods_dim, spu_map, first_day=None, last_day=None, many_tasks: bool = False
) -> DataFrame:
    """The placement ranking from pre-aggregated card impressions (see ``card_partials``)."""
    m = measures_from_partials(partials, title_dim, goods_dim, spu_map, first_day, last_day)
    scored = m.groupBy(*GROUP).agg(weighted_position().alias("new_item_idx"))
    scored, split = sized(scored, many_tasks)
    ranked = rank_ascending(scored, DAY_TITLE, "new_item_idx", split=split)
    return ranked.select(*schemas.result_columns("placement_rank"))


def weighted_positions(impressions, title_dim, goods_dim, spu_map, first_day=None, last_day=None) -> DataFrame:
    """Per (imp_date, cid_title, spu): ``new_item_idx`` = total position / counted slots.

    One division of integer totals, so positions {1, 7, 7} give exactly 5.0.
    NULL for the NULL-title group and for groups where no slot parsed.
    """
    m = placement_measures(impressions, title_dim, goods_dim, spu_map, first_day, last_day)
    return m.groupBy(*GROUP).agg(weighted_position().alias("new_item_idx"))


def placement_rank(
    impressions, title_dim, goods_dim, spu_map, first_day=None, last_day=None, many_tasks: bool = False
) -> DataFrame:
    """Daily SPU rank per show title by mean display position, lowest first.

    NULL scores (the NULL-title group) rank first; ties break on spu.
    """
    partials = card_partials(impressions, first_day, last_day)
    return placement_from_partials(partials, title_dim, goods_dim, spu_map, first_day, last_day, many_tasks)


# -------------------------------------------------------------------- sales


def paid_lines(order_lines: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Order lines of the range that count as paid on the day they landed."""
    return paid_same_day(date_range(order_lines, first_day, last_day))


def sales_partials(order_lines: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Paid lines pre-aggregated per (imp_date, cid, product_title): ``units``."""
    return (
        paid_lines(order_lines, first_day, last_day)
        .groupBy("imp_date", "cid", "product_title")
        .agg(F.sum("product_num").alias("units"))
    )


def units_from_partials(partials: DataFrame, title_dim, spu_map, first_day=None, last_day=None) -> DataFrame:
    """Per (imp_date, cid_title, spu) unit totals from pre-aggregated paid lines."""
    rows = with_show_title(partials, closing_snapshot(title_dim, first_day, last_day))
    rows = with_spu(rows, spu_map, "product_title", distinct_map=True).where(F.col("spu").isNotNull())
    return rows.groupBy(*GROUP).agg(F.sum("units").alias("tot_product_num"))


def units_sold(order_lines, title_dim, spu_map, first_day=None, last_day=None) -> DataFrame:
    """Per (imp_date, cid_title, spu): ``tot_product_num`` = units of the paid lines.

    Titles come from the closing snapshot, families from the de-duplicated
    map (a title under two families counts fully for each), falling back to
    the listing title. NULL titles form their own group with a real total.
    """
    partials = sales_partials(order_lines, first_day, last_day)
    return units_from_partials(partials, title_dim, spu_map, first_day, last_day)


def sales_from_partials(
    partials: DataFrame, title_dim, spu_map, first_day=None, last_day=None, many_tasks: bool = False
) -> DataFrame:
    """The sales ranking from pre-aggregated paid lines (see ``sales_partials``)."""
    totals = units_from_partials(partials, title_dim, spu_map, first_day, last_day)
    totals, split = sized(totals, many_tasks)
    ranked = rank_descending(totals, DAY_TITLE, "tot_product_num", split=split)
    return ranked.select(*schemas.result_columns("sales_rank"))


def sales_rank(order_lines, title_dim, spu_map, first_day=None, last_day=None, many_tasks: bool = False) -> DataFrame:
    """Daily SPU rank per show title by units paid that day, highest first; ties on spu."""
    partials = sales_partials(order_lines, first_day, last_day)
    return sales_from_partials(partials, title_dim, spu_map, first_day, last_day, many_tasks)


# --------------------------------------------------------------- preference

PREFERENCE_GROUP = ("imp_date", "prefer_type", "prefer_name")


def ranked_preference_rows(preferences: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Preference rows of the ranked types in the range, in ranking columns."""
    return ranked_preferences(date_range(preferences, first_day, last_day)).select(
        "imp_date", "prefer_type", "prefer_name", "spu", "grade"
    )


# Most copies of one preference row expanded by a single output row.
COPY_CHUNK = 100_000


def preference_from_rows(rows: DataFrame, many_tasks: bool = False) -> DataFrame:
    """Ranks preference rows per (imp_date, prefer_type, prefer_name) by grade.

    Rows equal in every output column are interchangeable, so they are
    counted first and ranked as one key: the window then orders distinct
    (grade, spu) keys, not raw rows, and a key's copies take the next
    ``copies`` rank numbers. Copies are expanded in chunks of at most
    COPY_CHUNK, so no array grows with the number of copies.
    """
    keys = [*PREFERENCE_GROUP, "spu", "grade"]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    order = [F.col("grade").desc_nulls_last(), F.col("spu").asc_nulls_first()]
    counted, split = sized(counted, many_tasks)
    placed = sum_before(counted, PREFERENCE_GROUP, order, F.col("copies"), "before", split)
    chunk = F.lit(COPY_CHUNK).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / chunk).cast("long"))
    first = F.col("before") + F.col("chunk") * chunk + 1
    last = F.least(F.col("before") + F.col("copies"), F.col("before") + (F.col("chunk") + 1) * chunk)
    ranked = placed.withColumn("chunk", F.explode(chunks)).withColumn("rank_num", F.explode(F.sequence(first, last)))
    return ranked.select(*schemas.result_columns("preference_rank"))


def preference_rank(preferences: DataFrame, first_day=None, last_day=None, many_tasks: bool = False) -> DataFrame:
    """Daily SPU rank per (prefer_type, prefer_name) by grade, highest first.

    Rows are not aggregated: an SPU listed twice gets two ranks. Ties break
    on spu (NULLs first); rows equal in every column are interchangeable.
    """
    return preference_from_rows(ranked_preference_rows(preferences, first_day, last_day), many_tasks)
