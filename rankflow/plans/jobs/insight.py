"""Jobs that compare the rankings with each other, over time and with what shoppers do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.plans import insight
from rankflow.plans.batch import day_range
from rankflow.plans.jobs import DEFAULT_RUN
from rankflow.plans.jobs.rankings import month_rankings, rank_alignment
from rankflow.plans.quality import store_events
from rankflow.sinks.day_tables import fresh_store
from rankflow.sources.tables import read_input, read_inputs


def consensus(spark: SparkSession, input_dir: str) -> DataFrame:
    """One proposed product order per day and title of the month."""
    return insight.consensus_order(rank_alignment(spark, input_dir), many_tasks=True)


def trial_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far each recommender version on trial moves the rankings, every day."""
    return insight.model_drift(read_input(spark, input_dir, "preferences"), read_input(spark, input_dir, "preference_trials"))


def family_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three ranks of every product family on each day of the month."""
    days = day_range(DEFAULT_RUN.first_day, DEFAULT_RUN.last_day)
    return insight.rank_history(*month_rankings(read_inputs(spark, input_dir)), days)


def month_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    """One footrule distance per title and pair of rankings for the month."""
    return insight.footrule_by_title(rank_alignment(spark, input_dir))


def family_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Views, clicks, units and revenue of each product family, every day."""
    i = read_inputs(spark, input_dir)
    return insight.funnel(i.impressions, i.order_lines, i.title_dim, i.goods_dim, i.spu_map)


def unique_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stores the keyed impression log without client retries and reads it back."""
    return store_events(read_input(spark, input_dir, "keyed_impressions"), fresh_store(spark))
