"""What the three rankings say together, over time and against what shoppers do.

- ``consensus_order``: one proposed order per title from the three rankings.
- ``model_drift``: how far a recommender version on trial moves the ranking.
- ``rank_history``: every family's three ranks on each day, present or not.
- ``footrule_by_title``: one distance per title and pair of rankings for a range.
- ``funnel``: views, clicks, units and revenue of each family.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranks import footrule_normalizer
from rankflow.operators.aggregates import DAY_TITLE, GROUP, rank_displacement
from rankflow.operators.filters import CARD_EVENT, impression_events, ranked_preferences
from rankflow.operators.lookups import with_listing_title, with_show_title, with_spu
from rankflow.operators.ranking import rank_within, sized
from rankflow.plans.rankings import PREFERENCE_GROUP, paid_lines
from rankflow.functions.keys import hour_to_day
from rankflow.functions.parsing import content_id
from rankflow.sources.scans import closing_snapshot

CARD_CLICK = "clck"


def consensus_order(aligned: DataFrame, many_tasks: bool = False) -> DataFrame:
    """One product order per day and title: by the median of the three aligned ranks.

    Median rank aggregation keeps an item near where most rankings have it, and a
    single outlier moves nothing. Equal medians stand by the sum of the ranks, then
    by placement. A family with several rows keeps its first. ``new_rank`` counts
    1, 2, 3, ... without gaps.
    """
    total = F.col("r1") + F.col("r2") + F.col("r3")
    median = total - F.greatest("r1", "r2", "r3") - F.least("r1", "r2", "r3")
    first = F.min(F.struct(median.alias("median_rank"), total.alias("total"), "r1")).alias("first")
    best, split = sized(aligned.groupBy(*GROUP).agg(first).select(*GROUP, "first.*"), many_tasks)
    ordered = rank_within(best, DAY_TITLE, [F.col("median_rank"), F.col("total"), F.col("r1")], "new_rank", split)
    return ordered.select(*GROUP, "median_rank", "new_rank")


def _best_grades(preferences: DataFrame, *more: str) -> DataFrame:
    """The grade that ranks each named family: its highest."""
    rows = ranked_preferences(preferences).where("prefer_name is not null and spu is not null")
    return rows.groupBy(*PREFERENCE_GROUP, *more, "spu").agg(F.max("grade").alias("grade"))


def model_drift(preferences: DataFrame, trials: DataFrame) -> DataFrame:
    """How far each version on trial moves the preference ranking of each show or franchise.

    Families in both rankings are numbered 1..n in each, by grade and then name, as
    the rankings order them; ``footrule`` is the distance of the two numberings: 0 for the
    same order, 1 for the reverse, NULL below two common families. Names that only
    one of the rankings holds have rows too.
    """
    trial = _best_grades(trials, "model_ver").withColumnRenamed("grade", "trial_grade").withColumn("tried", F.lit(True))
    versions = trial.select("imp_date", "model_ver").distinct()
    live = _best_grades(preferences).withColumnRenamed("grade", "live_grade").withColumn("live", F.lit(True))
    keys = ["imp_date", "model_ver", "prefer_type", "prefer_name"]
    both = live.join(versions, "imp_date").join(trial, [*keys, "spu"], "full")
    both = both.withColumn("common", F.col("live").isNotNull() & F.col("tried").isNotNull())
    for side in ("live", "trial"):
        order = [F.col(f"{side}_grade").desc_nulls_last(), F.col("spu")]
        both = rank_within(both, [*keys, "common"], order, f"{side}_place")
    moved = F.when(F.col("common"), F.abs(F.col("live_place") - F.col("trial_place")))
    counted = both.groupBy(*keys).agg(
        F.count_if("common").alias("common_spus"),
        F.count_if(F.col("live").isNull()).alias("new_spus"),
        F.count_if(F.col("tried").isNull()).alias("dropped_spus"),
        F.sum(moved).alias("moved"),
    )
    footrule = F.try_divide(F.col("moved"), footrule_normalizer("common_spus")).cast("double")
    return counted.select(*keys, "common_spus", "new_spus", "dropped_spus", footrule.alias("footrule"))


def rank_history(placement: DataFrame, sales: DataFrame, preference: DataFrame, days: Sequence[int]) -> DataFrame:
    """The three ranks of every family on each of ``days``, NULL where it was not ranked.

    A family has rows if any ranking holds it under a title on any of the days. A
    name that the preference ranking lists repeatedly keeps its best rank.
    """
    ranks = ("r1_operation", "r2_product_num", "r3_recommendation")
    rows = None
    for source, title, rank in ((placement, "cid_title", ranks[0]), (sales, "cid_title", ranks[1]), (preference, "prefer_name", ranks[2])):
        columns = [F.col("rank_num").alias(r) if r == rank else F.lit(None).cast("long").alias(r) for r in ranks]
        part = source.select("imp_date", F.col(title).alias("cid_title"), "spu", *columns)
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("imp_date").isin(list(days)) & F.col("cid_title").isNotNull() & F.col("spu").isNotNull())
    daily = rows.groupBy(*GROUP).agg(*(F.min(r).alias(r) for r in ranks))
    held = F.map_from_entries(F.collect_list(F.struct("imp_date", F.struct(*ranks)))).alias("held")  # one entry a day at most
    filled = daily.groupBy("cid_title", "spu").agg(held).withColumn("imp_date", F.explode(F.array(*(F.lit(d).cast("long") for d in days))))
    that_day = F.try_element_at("held", F.col("imp_date"))
    return filled.select("cid_title", "spu", "imp_date", *(that_day[r].alias(r) for r in ranks))


def footrule_by_title(aligned: DataFrame) -> DataFrame:
    """One distance per title and pair of rankings: the daily ones, weighted by the day's items.

    Days with a single item have no distance and no weight; a title with no other
    days has NULL distances and zero ``days`` and ``items``.
    """
    daily = rank_displacement(aligned, DAY_TITLE).withColumn("largest", footrule_normalizer("n"))
    usable = F.col("largest") > 0
    items = F.sum(F.when(usable, F.col("n")))

    def mean(total: str):
        return F.try_divide(F.sum(F.when(usable, F.col("n") * F.col(total) / F.col("largest"))), items).cast("double")

    return daily.groupBy("cid_title").agg(
        F.count_if(usable).alias("days"),
        F.coalesce(items, F.lit(0)).cast("long").alias("items"),
        mean("d12").alias("r1_r2"),
        mean("d23").alias("r2_r3"),
        mean("d13").alias("r1_r3"),
    )


def funnel(impressions: DataFrame, order_lines: DataFrame, title_dim: DataFrame, goods_dim: DataFrame, spu_map: DataFrame) -> DataFrame:
    """Views, clicks, units and revenue per day, title and family.

    Titles and families are found as in the rankings, but an event or order line
    counts once for each title and family it leads to, however often the
    lookups repeat an entry. Repeated order lines count once. Events are counted per
    content id and listing before the lookups.
    """
    snapshot = closing_snapshot(title_dim).select("imp_date", "cid", "b_title").distinct()
    cards = impression_events(impressions).unionAll(impression_events(impressions, ei=CARD_CLICK))
    seen = cards.groupBy(hour_to_day("imp_hour").alias("imp_date"), content_id().alias("cid"), "goods_id").agg(
        F.count_if(F.col("ei") == CARD_EVENT).alias("views"), F.count_if(F.col("ei") == CARD_CLICK).alias("clicks")
    )
    seen = with_listing_title(seen, goods_dim.select("imp_date", "goods_id", "title").distinct())
    seen = with_spu(with_show_title(seen, snapshot), spu_map, "title", distinct_map=True)
    seen = seen.select("cid", "goods_id", *GROUP, "views", "clicks").distinct()

    units = F.coalesce("product_num", F.lit(0))
    paid = paid_lines(order_lines).dropDuplicates(["order_id"]).groupBy("imp_date", "cid", "product_title")
    # decimals add up to the same revenue in any order
    sold = paid.agg(F.sum(units).alias("units"), F.sum((units * F.col("unit_price")).cast("decimal(28,6)")).alias("revenue"))
    sold = with_spu(with_show_title(sold, snapshot), spu_map, "product_title", distinct_map=True).where("spu is not null")
    sold = sold.select("cid", "product_title", *GROUP, "units", "revenue").distinct()

    every = seen.unionByName(sold, allowMissingColumns=True).groupBy(*GROUP)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("views", "clicks", "units")]
    return every.agg(*counts, F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
