-- needs: rank_collection
-- Group sizes by an aggregate joined back to the detail rows.
WITH kept AS (
  SELECT * FROM rank_collection
  WHERE imp_date BETWEEN 20251101 AND 20251130 AND cid_title IS NOT NULL
    AND (r1_operation IS NOT NULL OR r2_product_num IS NOT NULL)
), stats AS (
  SELECT imp_date, cid_title, CAST(count(*) AS BIGINT) AS length,
         CAST(count(*) - count(r1_operation) AS BIGINT) AS null_num
  FROM kept GROUP BY imp_date, cid_title
)
SELECT k.imp_date, k.cid_title, k.spu, k.r1_operation, k.r2_product_num, k.r3_recommendation,
       s.length, s.null_num
FROM stats s JOIN kept k ON s.imp_date = k.imp_date AND s.cid_title = k.cid_title
