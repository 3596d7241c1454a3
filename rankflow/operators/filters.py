"""Row filters of the ranking jobs. Literal comparisons, so they push down."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.parsing import pay_day

# The goods-list product-card impression: event kind, page and element ids.
CARD_EVENT = "imp"
GOODS_LIST_PAGE = "page_goods_list_h5"
CARD_ELEMENT = "goods_card"

# The preference types the rankings use: show titles and franchises.
RANKED_PREFERENCE_TYPES = ("video_interest", "ip_interest")


def impression_events(
    log: DataFrame, ei: str = CARD_EVENT, pgid: str = GOODS_LIST_PAGE, eid: str = CARD_ELEMENT
) -> DataFrame:
    """Product-card impressions on the goods list page; exact text matches."""
    return log.where((F.col("ei") == ei) & (F.col("pgid") == pgid) & (F.col("eid") == eid))


def paid_same_day(order_lines: DataFrame) -> DataFrame:
    """Lines flagged as paid today whose strictly valid pay time is dated imp_date."""
    return order_lines.where(
        (F.col("is_order_pay_today") == F.lit(1)) & (pay_day("order_pay_time") == F.col("imp_date"))
    )


def in_list(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose column is one of the values, compared exactly; NULL fails."""
    return df.where(F.col(column).isin(list(values)))


def ranked_preferences(preferences: DataFrame) -> DataFrame:
    """Preference rows of the two types the rankings use."""
    return in_list(preferences, "prefer_type", RANKED_PREFERENCE_TYPES)


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows with a non-NULL column; empty text passes."""
    return df.where(F.col(column).isNotNull())


def any_rank(collection: DataFrame, columns: tuple[str, str] = ("r1_operation", "r2_product_num")) -> DataFrame:
    """Collection rows with at least one of the given ranks: items shown or sold."""
    a, b = columns
    return collection.where(F.col(a).isNotNull() | F.col(b).isNotNull())


def coalesced_key(df: DataFrame, day_columns: list[str], day: int) -> DataFrame:
    """Rows whose first non-NULL day among ``day_columns`` equals ``day``."""
    return df.where(F.coalesce(*[F.col(c) for c in day_columns]) == F.lit(int(day)))
