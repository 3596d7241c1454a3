-- needs: _placement_rows
SELECT imp_date, cid_title, spu, CAST(count(item_idx) AS BIGINT) AS tot
FROM _placement_rows
GROUP BY imp_date, cid_title, spu
