-- needs: placement_rank, sales_rank
SELECT coalesce(a.imp_date, b.imp_date) AS imp_date,
       coalesce(a.cid_title, b.cid_title) AS cid_title,
       coalesce(a.spu, b.spu) AS spu,
       a.rank_num AS r1_operation,
       b.rank_num AS r2_product_num
FROM placement_rank a
FULL JOIN sales_rank b
  ON a.imp_date = b.imp_date AND a.cid_title = b.cid_title AND a.spu = b.spu
