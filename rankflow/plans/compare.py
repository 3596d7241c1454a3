"""Putting the three rankings side by side and measuring how far apart they are.

- ``rank_collection``: placement, sales and preference rank of each day,
  title and SPU on one row, keeping items missing from any ranking.
- ``rank_alignment``: the shown-or-sold rows re-ranked so the three ranks
  can be compared position by position.
- ``footrule_distance``: normalised Spearman footrule between each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranks import footrule_normalizer
from rankflow.operators.aggregates import DAY_TITLE, rank_displacement
from rankflow.operators.filters import any_rank
from rankflow.operators.merge import align, anchored_merge, full_merge
from rankflow.sources.scans import date_range

COLLECTION_COLUMNS = ["imp_date", "cid_title", "spu", "r1_operation", "r2_product_num", "r3_recommendation"]


def rank_collection(
    placement: DataFrame,
    sales: DataFrame,
    preference: DataFrame,
    first_day: int | None = None,
    last_day: int | None = None,
    keep_type: bool = False,
) -> DataFrame:
    """The three ranks of each day, title and SPU side by side.

    Placement full-joins sales on (imp_date, cid_title, spu); that result
    full-joins preference on the placement side's keys only, with
    ``prefer_name`` as the title. Keys are the first non-NULL of the three.
    So an SPU sold and recommended but not placed gives two rows, a name
    under both preference types gives two rows, and NULL titles never merge.
    No column set is unique.

    Each input is cut to the day range before the joins. The day is a key of
    both joins, so this equals filtering the merged keys afterwards, while
    the scans read only the range.
    """
    a = date_range(placement, first_day, last_day)
    b = date_range(sales, first_day, last_day)
    c = date_range(preference, first_day, last_day)
    out = anchored_merge(full_merge(a, b), c, keep_type=keep_type)
    return out.select(*COLLECTION_COLUMNS, *(["prefer_type"] if keep_type else []))


def shown_or_sold(collection: DataFrame, first_day=None, last_day=None, title: str | None = None) -> DataFrame:
    """Collection rows with a title and a placement or sales rank, in range."""
    rows = any_rank(date_range(collection, first_day, last_day)).where(F.col("cid_title").isNotNull())
    if title is not None:
        rows = rows.where(F.col("cid_title") == F.lit(title))
    return rows


def rank_alignment(
    collection: DataFrame, first_day=None, last_day=None, title: str | None = None, many_tasks: bool = False
) -> DataFrame:
    """Aligned ranks r1, r2, r3 per (imp_date, cid_title) over items shown or sold.

    ``title=None`` aligns every non-NULL title at once; the windows are per
    title, so this equals aligning each title on its own. ``many_tasks`` ranks
    titles too large for one task (see ``operators.ranking``).
    """
    return align(shown_or_sold(collection, first_day, last_day, title), many_tasks)


def footrule_distance(aligned: DataFrame) -> DataFrame:
    """Normalised Spearman footrule of (r1, r2), (r2, r3) and (r1, r3) per day and title.

    Each is the total absolute rank difference over ``floor(n * n / 2)``, the
    largest possible for n items: 0 when the rankings agree and 1 for a
    reversed permutation. r2 and r3 need not be permutations, so values
    above 1 occur and are kept. NULL for a single-item group.
    """
    d = rank_displacement(aligned, DAY_TITLE)
    norm = footrule_normalizer("n")
    return d.select(
        "imp_date",
        "cid_title",
        F.try_divide(F.col("d12"), norm).cast("double").alias("r1_r2"),
        F.try_divide(F.col("d23"), norm).cast("double").alias("r2_r3"),
        F.try_divide(F.col("d13"), norm).cast("double").alias("r1_r3"),
    )
