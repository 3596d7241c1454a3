"""Checks of the raw logs: each row gets the list of reasons it cannot be
used fully, in a fixed order; an empty list means the row is clean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.parsing import CID_PATH, is_json, one_based_position, pay_day, valid_pay_time


def _reasons(*checks: tuple[str, Column]) -> Column:
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_compact(F.array(*flagged))


def impression_reasons(log: DataFrame) -> DataFrame:
    """The log with ``reasons``: why the placement ranking cannot use a row fully.

    In order: ``udf_kv_invalid`` (NULL or not JSON), ``cid_missing`` (JSON
    without a non-null ``$.cur_pg.cid``), ``item_idx_invalid`` (a slot text
    that does not parse to a position; NULL is fine), ``goods_id_null``.
    """
    udf_kv = F.col("udf_kv")
    invalid_json = ~is_json(udf_kv)
    return log.withColumn(
        "reasons",
        _reasons(
            ("udf_kv_invalid", invalid_json),
            ("cid_missing", ~invalid_json & F.get_json_object(udf_kv, CID_PATH).isNull()),
            ("item_idx_invalid", F.col("item_idx").isNotNull() & one_based_position("item_idx").isNull()),
            ("goods_id_null", F.col("goods_id").isNull()),
        ),
    )


def order_line_reasons(lines: DataFrame) -> DataFrame:
    """Order lines with ``reasons``: why a line is suspicious.

    In order: ``pay_time_invalid``, ``title_null``, ``units_invalid``
    (NULL or below 1), ``flag_invalid`` (not 0 or 1), ``flag_mismatch`` (a
    valid flag that disagrees with a valid pay time's day).
    """
    flag = F.col("is_order_pay_today")
    time_ok = valid_pay_time("order_pay_time")
    flag_ok = flag.isNotNull() & flag.isin(0, 1)
    same_day = pay_day("order_pay_time") == F.col("imp_date")
    mismatch = time_ok & flag_ok & (((flag == 1) & ~same_day) | ((flag == 0) & same_day))
    return lines.withColumn(
        "reasons",
        _reasons(
            ("pay_time_invalid", ~time_ok),
            ("title_null", F.col("product_title").isNull()),
            ("units_invalid", F.col("product_num").isNull() | (F.col("product_num") < 1)),
            ("flag_invalid", ~flag_ok),
            ("flag_mismatch", mismatch),
        ),
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Rows with at least one reason."""
    return checked.where(F.size("reasons") > 0)


def clean(checked: DataFrame) -> DataFrame:
    """Rows without a reason, in their original columns."""
    return checked.where(F.size("reasons") == 0).drop("reasons")
