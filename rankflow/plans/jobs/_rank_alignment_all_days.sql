-- needs: rank_collection
-- The alignment of every day present, in the plain join form.
WITH kept AS (
  SELECT * FROM rank_collection
  WHERE cid_title IS NOT NULL AND (r1_operation IS NOT NULL OR r2_product_num IS NOT NULL)
), stats AS (
  SELECT imp_date, cid_title, count(*) AS length, count(*) - count(r1_operation) AS null_num
  FROM kept GROUP BY imp_date, cid_title
), t AS (
  SELECT k.*, s.length, s.null_num,
         row_number() OVER (PARTITION BY k.imp_date, k.cid_title
                            ORDER BY coalesce(CAST(k.r1_operation AS DOUBLE), s.length / nullif(s.null_num, 0)) ASC NULLS FIRST,
                                     k.spu ASC NULLS FIRST, k.r1_operation ASC NULLS FIRST,
                                     k.r2_product_num ASC NULLS FIRST, k.r3_recommendation ASC NULLS FIRST) AS r1
  FROM stats s JOIN kept k ON s.imp_date = k.imp_date AND s.cid_title = k.cid_title
)
SELECT imp_date, cid_title, spu, r1, coalesce(r2_product_num, length) AS r2,
       CASE WHEN r3_recommendation IS NULL THEN length
            ELSE row_number() OVER (PARTITION BY imp_date, cid_title ORDER BY r3_recommendation ASC NULLS FIRST, r1 ASC) END AS r3
FROM t
