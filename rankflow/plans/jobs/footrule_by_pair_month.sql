-- needs: footrule_distance, scalar_footrule_normalizer
SELECT d.cid_title,
       count(d.r1_r2) AS days,
       CAST(coalesce(sum(s.n) FILTER (d.r1_r2 IS NOT NULL), 0) AS BIGINT) AS items,
       sum(s.n * d.r1_r2) / sum(s.n) FILTER (d.r1_r2 IS NOT NULL) AS r1_r2,
       sum(s.n * d.r2_r3) / sum(s.n) FILTER (d.r1_r2 IS NOT NULL) AS r2_r3,
       sum(s.n * d.r1_r3) / sum(s.n) FILTER (d.r1_r2 IS NOT NULL) AS r1_r3
FROM footrule_distance d JOIN scalar_footrule_normalizer s ON s.imp_date = d.imp_date AND s.cid_title = d.cid_title
GROUP BY d.cid_title
