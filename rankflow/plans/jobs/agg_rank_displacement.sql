-- needs: rank_alignment
SELECT imp_date, cid_title,
       CAST(count(*) AS BIGINT) AS n,
       CAST(sum(abs(r1 - r2)) AS BIGINT) AS d12,
       CAST(sum(abs(r2 - r3)) AS BIGINT) AS d23,
       CAST(sum(abs(r1 - r3)) AS BIGINT) AS d13
FROM rank_alignment
GROUP BY imp_date, cid_title
