-- needs: agg_position_histogram, agg_impression_total
SELECT h.imp_date, h.cid_title, h.spu, h.pos, h.num, t.tot,
       CAST(h.num AS DOUBLE) / nullif(t.tot, 0) AS share
FROM agg_position_histogram h
LEFT JOIN agg_impression_total t
  ON h.imp_date = t.imp_date AND h.cid_title = t.cid_title AND h.spu = t.spu
