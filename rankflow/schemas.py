"""Declared schemas of the raw inputs and of the stored ranking tables.

Inputs are read with these schemas instead of being inferred, so a file whose
types drift fails loudly at the scan rather than somewhere inside a join.
Day keys are ``yyyyMMdd`` longs and hour keys ``yyyyMMddHH`` longs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType, str]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, dtype, True, {"comment": comment}) for name, dtype, comment in fields]
    )


IMPRESSIONS = _struct(
    ("imp_hour", _L, "hour the event reached the log, yyyyMMddHH"),
    ("goods_id", _S, "listing id shown"),
    ("item_idx", _S, "0-based slot of the card in the list, as text"),
    ("udf_kv", _S, "JSON context; $.cur_pg.cid is the content id of the page"),
    ("ei", _S, "event kind"),
    ("pgid", _S, "page id"),
    ("eid", _S, "element id"),
    ("guid", _S, "device id"),
    ("event_ts", T.TimestampNTZType(), "client time of the event, no zone"),
)

ORDER_LINES = _struct(
    ("order_id", _L, "order line id; a repeated id repeats the whole row"),
    ("imp_date", _L, "day partition the line landed in, yyyyMMdd"),
    ("cid", _S, "content id the buyer came from"),
    ("goods_id", _S, "listing bought"),
    ("product_title", _S, "listing title as the order system saw it"),
    ("product_num", _L, "units"),
    ("unit_price", _D, "price per unit"),
    ("order_pay_time", _S, "pay time, yyyy-MM-dd HH:mm:ss"),
    ("is_order_pay_today", _I, "1 if the line counts as paid on imp_date"),
)

PREFERENCES = _struct(
    ("imp_date", _L, "day, yyyyMMdd"),
    ("prefer_type", _S, "kind of name the grade is for"),
    ("prefer_name", _S, "show, franchise or star name"),
    ("spu", _S, "product family"),
    ("grade", _D, "recommender preference score"),
    ("model_ver", _S, "recommender version"),
)

TITLE_DIM = _struct(
    ("imp_hour", _L, "snapshot hour, yyyyMMddHH"),
    ("cid", _S, "content id"),
    ("b_title", _S, "show title"),
)

GOODS_DIM = _struct(
    ("imp_date", _L, "snapshot day, yyyyMMdd"),
    ("goods_id", _S, "listing id"),
    ("title", _S, "listing title that day"),
    ("shop_id", _L, "seller"),
)

SPU_MAP = _struct(
    ("spu_title", _S, "product family (SPU) name"),
    ("product_title", _S, "exact listing title it covers"),
)

KEYED_IMPRESSIONS = T.StructType(
    [T.StructField("event_id", _L, True, {"comment": "id the client gives an event; retries repeat it"}), *IMPRESSIONS]
)

INPUTS: dict[str, T.StructType] = {
    "impressions": IMPRESSIONS,
    "order_lines": ORDER_LINES,
    "preferences": PREFERENCES,
    "title_dim": TITLE_DIM,
    "goods_dim": GOODS_DIM,
    "spu_map": SPU_MAP,
}

# Tables that only some jobs read.
OTHER_INPUTS: dict[str, T.StructType] = {
    "preference_trials": PREFERENCES,
    "keyed_impressions": KEYED_IMPRESSIONS,
}

# Stored outputs. imp_date is the partition column and comes last on disk,
# the order Spark keeps for partitioned tables.
PLACEMENT_RANK = _struct(
    ("cid_title", _S, "show title"),
    ("spu", _S, "product family name"),
    ("new_item_idx", _D, "impression-weighted mean display position"),
    ("rank_num", _L, "placement rank, 1 = shown highest"),
    ("imp_date", _L, "partition day, yyyyMMdd"),
)

SALES_RANK = _struct(
    ("cid_title", _S, "show title"),
    ("spu", _S, "product family name"),
    ("tot_product_num", _L, "units paid that day"),
    ("rank_num", _L, "sales rank, 1 = most units"),
    ("imp_date", _L, "partition day, yyyyMMdd"),
)

PREFERENCE_RANK = _struct(
    ("prefer_type", _S, "video_interest or ip_interest"),
    ("prefer_name", _S, "show or franchise name"),
    ("spu", _S, "product family name"),
    ("grade", _D, "recommender grade"),
    ("rank_num", _L, "preference rank, 1 = highest grade"),
    ("imp_date", _L, "partition day, yyyyMMdd"),
)

RANK_COLLECTION = _struct(
    ("cid_title", _S, "show title"),
    ("spu", _S, "product family name"),
    ("r1_operation", _L, "placement rank"),
    ("r2_product_num", _L, "sales rank"),
    ("r3_recommendation", _L, "preference rank"),
    ("imp_date", _L, "partition day, yyyyMMdd"),
)

FOOTRULE_DISTANCE = _struct(
    ("cid_title", _S, "show title"),
    ("r1_r2", _D, "normalised footrule between placement and sales ranks"),
    ("r2_r3", _D, "normalised footrule between sales and preference ranks"),
    ("r1_r3", _D, "normalised footrule between placement and preference ranks"),
    ("imp_date", _L, "partition day, yyyyMMdd"),
)

STORED: dict[str, tuple[T.StructType, str]] = {
    "placement_rank": (PLACEMENT_RANK, "Daily SPU order per show title by mean display position"),
    "sales_rank": (SALES_RANK, "Daily SPU order per show title by units paid"),
    "preference_rank": (PREFERENCE_RANK, "Daily SPU order per show or franchise by recommender grade"),
    "rank_collection": (RANK_COLLECTION, "The three daily SPU ranks side by side"),
    "footrule_distance": (FOOTRULE_DISTANCE, "Daily footrule distances between the three rankings"),
}


def result_columns(name: str) -> list[str]:
    """Column order of a ranking as returned to callers: imp_date first."""
    schema, _ = STORED[name]
    return ["imp_date"] + [f.name for f in schema.fields if f.name != "imp_date"]
