"""Querying a stored table through a named view with typed parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Alignment of one title's shown-or-sold collection rows over a day range,
# with the view name, days and title passed as named parameters.
ALIGNMENT_QUERY = """
WITH kept AS (
  SELECT * FROM IDENTIFIER(:view)
  WHERE imp_date BETWEEN :start AND :end
    AND cid_title = :title
    AND (r1_operation IS NOT NULL OR r2_product_num IS NOT NULL)
), stats AS (
  SELECT *,
         count(1) OVER (PARTITION BY imp_date, cid_title) AS length,
         count_if(r1_operation IS NULL) OVER (PARTITION BY imp_date, cid_title) AS null_num
  FROM kept
), placed AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY imp_date, cid_title
           ORDER BY coalesce(CAST(r1_operation AS DOUBLE), try_divide(length, null_num)) ASC NULLS FIRST,
                    spu ASC NULLS FIRST, r1_operation ASC NULLS FIRST,
                    r2_product_num ASC NULLS FIRST, r3_recommendation ASC NULLS FIRST) AS r1
  FROM stats
)
SELECT imp_date, cid_title, spu,
       CAST(r1 AS BIGINT) AS r1,
       CAST(coalesce(r2_product_num, length) AS BIGINT) AS r2,
       CAST(CASE WHEN r3_recommendation IS NULL THEN length
                 ELSE row_number() OVER (PARTITION BY imp_date, cid_title
                                         ORDER BY r3_recommendation ASC NULLS FIRST, r1 ASC NULLS FIRST)
            END AS BIGINT) AS r3
FROM placed
"""


def query_view(spark: SparkSession, table: DataFrame, view: str, sql: str, **params: Any) -> DataFrame:
    """Registers ``table`` as a temporary view and runs ``sql`` on it.

    Parameters are bound by name (``:view`` is the view's own name), never
    spliced into the text.
    """
    table.createOrReplaceTempView(view)
    return spark.sql(sql, args={"view": view, **params})


def aligned_title(spark: SparkSession, collection: DataFrame, view: str, first_day: int, last_day: int, title: str) -> DataFrame:
    """The alignment of one title over a day range, queried through a named view."""
    return query_view(spark, collection, view, ALIGNMENT_QUERY, start=int(first_day), end=int(last_day), title=str(title))
