-- needs: agg_rank_displacement
SELECT imp_date, cid_title,
       d12 / nullif((n * n) // 2, 0) AS r1_r2,
       d23 / nullif((n * n) // 2, 0) AS r2_r3,
       d13 / nullif((n * n) // 2, 0) AS r1_r3
FROM agg_rank_displacement
