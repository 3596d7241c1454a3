-- needs: rank_alignment
SELECT imp_date, cid_title, CAST(count(*) AS BIGINT) AS n, CAST((count(*) * count(*)) // 2 AS BIGINT) AS max_distance
FROM rank_alignment
GROUP BY imp_date, cid_title
