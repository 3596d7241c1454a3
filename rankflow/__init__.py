"""rankflow: daily product-family rankings and their comparison, on Spark.

From an impression log, paid order lines and recommender grades, rankflow
ranks the product families (SPUs) of a shop three ways per day and show
title, stores the rankings as day-partitioned tables that are safe to
rerun, merges and aligns them, and measures how far they disagree with the
normalised Spearman footrule distance.
"""

from rankflow.plans.compare import footrule_distance, rank_alignment, rank_collection
from rankflow.plans.rankings import placement_rank, preference_rank, sales_rank
from rankflow.sources.tables import Inputs, read_inputs

__all__ = [
    "Inputs",
    "footrule_distance",
    "placement_rank",
    "preference_rank",
    "rank_alignment",
    "rank_collection",
    "read_inputs",
    "sales_rank",
]
