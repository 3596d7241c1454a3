-- needs: _rank_alignment_all_days
SELECT imp_date, cid_title,
       CAST(sum(abs(r1 - r2)) AS DOUBLE) / nullif((count(*) * count(*)) // 2, 0) AS r1_r2,
       CAST(sum(abs(r2 - r3)) AS DOUBLE) / nullif((count(*) * count(*)) // 2, 0) AS r2_r3,
       CAST(sum(abs(r1 - r3)) AS DOUBLE) / nullif((count(*) * count(*)) // 2, 0) AS r1_r3
FROM _rank_alignment_all_days
GROUP BY imp_date, cid_title
