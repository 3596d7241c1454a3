-- needs: _closing_snapshot_all
SELECT o.order_id, o.imp_date, o.cid, o.product_title, o.product_num, t.b_title
FROM order_lines o
LEFT JOIN _closing_snapshot_all t ON t.imp_date = o.imp_date AND t.cid = o.cid
