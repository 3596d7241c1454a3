-- needs: agg_position_histogram, agg_impression_total
-- Share-weighted positions in the histogram-joined-to-totals form; the NULL
-- title never joins its total, so its score is NULL.
SELECT h.imp_date, h.cid_title, h.spu,
       CAST(sum(h.num * h.pos) AS DOUBLE) / nullif(max(t.tot), 0) AS new_item_idx
FROM agg_position_histogram h
LEFT JOIN agg_impression_total t
  ON h.imp_date = t.imp_date AND h.cid_title = t.cid_title AND h.spu = t.spu
GROUP BY h.imp_date, h.cid_title, h.spu
