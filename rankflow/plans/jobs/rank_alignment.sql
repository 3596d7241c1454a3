-- needs: scalar_impute_rank
WITH t AS (
  SELECT *,
         row_number() OVER (PARTITION BY imp_date, cid_title
                            ORDER BY r1_filled ASC NULLS FIRST, spu ASC NULLS FIRST,
                                     r1_operation ASC NULLS FIRST, r2_product_num ASC NULLS FIRST,
                                     r3_recommendation ASC NULLS FIRST) AS r1
  FROM scalar_impute_rank
)
SELECT imp_date, cid_title, spu,
       CAST(r1 AS BIGINT) AS r1,
       r2_filled AS r2,
       CAST(CASE WHEN r3_recommendation IS NULL THEN length
                 ELSE row_number() OVER (PARTITION BY imp_date, cid_title
                                         ORDER BY r3_recommendation ASC NULLS FIRST, r1 ASC) END AS BIGINT) AS r3
FROM t
