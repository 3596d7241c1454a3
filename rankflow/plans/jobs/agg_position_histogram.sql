-- needs: _placement_rows
SELECT imp_date, cid_title, spu, pos, CAST(count(item_idx) AS BIGINT) AS num
FROM _placement_rows
GROUP BY imp_date, cid_title, spu, pos
