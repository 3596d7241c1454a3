-- needs: placement_rank, sales_rank, preference_rank
WITH p AS (
  SELECT prefer_name AS cid_title, spu, imp_date, min(rank_num) AS rank_num FROM preference_rank GROUP BY ALL
), items AS (
  SELECT cid_title, spu FROM placement_rank WHERE imp_date BETWEEN 20251101 AND 20251130
  UNION SELECT cid_title, spu FROM sales_rank WHERE imp_date BETWEEN 20251101 AND 20251130
  UNION SELECT cid_title, spu FROM p WHERE imp_date BETWEEN 20251101 AND 20251130
)
SELECT i.cid_title, i.spu, d.imp_date, a.rank_num AS r1_operation, b.rank_num AS r2_product_num, p.rank_num AS r3_recommendation
FROM items i
CROSS JOIN (SELECT 20251100 + unnest(range(1, 31)) AS imp_date) d
LEFT JOIN placement_rank a ON a.imp_date = d.imp_date AND a.cid_title = i.cid_title AND a.spu = i.spu
LEFT JOIN sales_rank b ON b.imp_date = d.imp_date AND b.cid_title = i.cid_title AND b.spu = i.spu
LEFT JOIN p ON p.imp_date = d.imp_date AND p.cid_title = i.cid_title AND p.spu = i.spu
WHERE i.cid_title IS NOT NULL AND i.spu IS NOT NULL
