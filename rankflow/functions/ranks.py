"""Expressions used when ranking and comparing rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spu_or_title(spu_title: Column | str, title: Column | str) -> Column:
    """The product family if the map has one, else the listing title."""
    a = F.col(spu_title) if isinstance(spu_title, str) else spu_title
    b = F.col(title) if isinstance(title, str) else title
    return F.coalesce(a, b)


def impute_rank(rank: Column | str, fill: Column) -> Column:
    """A missing rank replaced by ``fill``."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.coalesce(r, fill)


def footrule_normalizer(n: Column | str) -> Column:
    """Largest Spearman footrule distance between two orderings of n items.

    ``floor(n * n / 2)`` (Diaconis and Graham, 1977); 0 for a single item,
    which makes the normalised distance NULL.
    """
    c = F.col(n) if isinstance(n, str) else n
    return F.floor(c * c / F.lit(2)).cast("long")
