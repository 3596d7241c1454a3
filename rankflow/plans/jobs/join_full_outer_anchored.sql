-- needs: placement_rank, sales_rank, preference_rank
WITH placed AS (
  SELECT imp_date, cid_title, spu, rank_num AS r1_operation FROM placement_rank
), sold AS (
  SELECT imp_date, cid_title, spu, rank_num AS r2_product_num FROM sales_rank
), liked AS (
  SELECT imp_date, prefer_name AS cid_title, spu, rank_num AS r3_recommendation, prefer_type FROM preference_rank
)
-- every placed item with what else is known of it
SELECT imp_date, cid_title, spu, r1_operation, r2_product_num, r3_recommendation, prefer_type
FROM placed LEFT JOIN sold USING (imp_date, cid_title, spu) LEFT JOIN liked USING (imp_date, cid_title, spu)
UNION ALL
-- items that were sold or liked but not placed, each on its own
SELECT imp_date, cid_title, spu, NULL, r2_product_num, NULL, NULL
FROM sold ANTI JOIN placed USING (imp_date, cid_title, spu)
UNION ALL
SELECT imp_date, cid_title, spu, NULL, NULL, r3_recommendation, prefer_type
FROM liked ANTI JOIN placed USING (imp_date, cid_title, spu)
