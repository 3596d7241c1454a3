-- needs: filter_paid_same_day, _closing_snapshot_all
SELECT p.imp_date,
       t.b_title AS cid_title,
       coalesce(m.spu_title, p.product_title) AS spu,
       CAST(sum(p.product_num) AS BIGINT) AS tot_product_num
FROM filter_paid_same_day p
LEFT JOIN _closing_snapshot_all t ON t.imp_date = p.imp_date AND t.cid = p.cid
LEFT JOIN (SELECT DISTINCT spu_title, product_title FROM spu_map) m ON m.product_title = p.product_title
WHERE coalesce(m.spu_title, p.product_title) IS NOT NULL
GROUP BY 1, 2, 3
