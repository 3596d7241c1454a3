"""A hand-built day of inputs (20211118) whose rankings were worked out by hand.

All names, ids and titles are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from rankflow import schemas
from rankflow.sources.tables import Inputs

DAY = 20211118


def _udf(cid: str) -> str:
    return json.dumps({"cur_pg": {"cid": cid}})


def golden_inputs(spark: SparkSession) -> Inputs:
    title_dim = [(2021111823, "c1", "Alpha"), (2021111823, "c2", "Beta"), (2021111822, "c1", "Stale")]
    goods_dim = [
        (DAY, "g1", "mug red", 1),
        (DAY, "g2", "mug blue", 1),
        (DAY, "g3", "poster", 1),
        (DAY, "g4", None, 1),
        (DAY, "g5", "badge", 1),
        (20211117, "g1", "old", 1),
    ]
    spu_map = [("MUG", "mug red"), ("MUG", "mug red"), ("MUG", "mug blue")]
    base = dict(imp_hour=2021111810, ei="imp", pgid="page_goods_list_h5", eid="goods_card")

    def imp(goods_id, item_idx, cid, **over):
        row = {**base, "goods_id": goods_id, "item_idx": item_idx, "udf_kv": _udf(cid) if cid else None}
        row.update(over)
        return (row["imp_hour"], row["goods_id"], row["item_idx"], row["udf_kv"], row["ei"], row["pgid"], row["eid"], "d" * 32, None)

    impressions = [
        imp("g1", "0", "c1"),
        imp("g2", "3", "c1"),
        imp("g3", "1", "c1"),
        imp("g3", "1", "c1"),
        imp("g3", "n/a", "c1"),
        imp("g5", "5", "c1"),
        imp("g5", "0", "c2"),
        imp("g4", "0", "c1"),
        imp("g3", "0", None, udf_kv="{bad"),
        imp("g1", "9", "c1", ei="clck"),
        imp("g1", "9", "c1", pgid="other"),
        imp("g1", "9", "c1", eid="other"),
        imp("g1", "9", "c1", imp_hour=2021111723),
    ]
    ok = "2021-11-18 10:00:00"
    order_lines = [
        (1, DAY, "c1", "g1", "mug red", 2, 1.0, ok, 1),
        (2, DAY, "c1", "g2", "mug blue", 3, 1.0, ok, 1),
        (3, DAY, "c1", "g6", "pin", 9, 1.0, ok, 1),
        (4, DAY, "c1", "g7", "scarf", 1, 1.0, ok, 1),
        (5, DAY, "c9", "g3", "poster", 4, 1.0, ok, 1),
        (6, DAY, "c1", "g3", "poster", 50, 1.0, "2021-11-17 23:59:59", 1),
        (7, DAY, "c1", "g3", "poster", 50, 1.0, ok, 0),
        (8, DAY, "c1", "g3", "poster", 50, 1.0, "bad", 1),
        (9, DAY, "c1", "g3", None, 7, 1.0, ok, 1),
    ]
    preferences = [
        (DAY, "video_interest", "Alpha", "pin", 0.9, "m1"),
        (DAY, "video_interest", "Alpha", "MUG", 0.8, "m1"),
        (DAY, "video_interest", "Alpha", "kite", 0.7, "m1"),
        (DAY, "video_interest", "Alpha", "badge", 0.1, "m1"),
        (DAY, "ip_interest", "Alpha", "MUG", 0.5, "m1"),
        (DAY, "other", "Alpha", "poster", 1.0, "m1"),
    ]
    def mk(rows, schema):
        return spark.createDataFrame(rows, schema)

    return Inputs(
        impressions=mk(impressions, schemas.IMPRESSIONS),
        order_lines=mk(order_lines, schemas.ORDER_LINES),
        preferences=mk(preferences, schemas.PREFERENCES),
        title_dim=mk(title_dim, schemas.TITLE_DIM),
        goods_dim=mk(goods_dim, schemas.GOODS_DIM),
        spu_map=mk(spu_map, schemas.SPU_MAP),
    )
