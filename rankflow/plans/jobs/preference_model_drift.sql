-- needs: preference_rank
-- Both rankings row by row, then their common families renumbered by rank.
WITH live AS (
  SELECT imp_date, prefer_type, prefer_name, spu, min(rank_num) AS place
  FROM preference_rank WHERE prefer_name IS NOT NULL AND spu IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY imp_date, model_ver, prefer_type, prefer_name
                               ORDER BY grade DESC NULLS LAST, spu ASC NULLS FIRST) AS rank_num
  FROM preference_trials WHERE prefer_type IN ('video_interest', 'ip_interest')
), trial AS (
  SELECT imp_date, model_ver, prefer_type, prefer_name, spu, min(rank_num) AS place
  FROM ranked WHERE prefer_name IS NOT NULL AND spu IS NOT NULL GROUP BY ALL
), live_by_version AS (
  SELECT v.model_ver, l.* FROM live l JOIN (SELECT DISTINCT imp_date, model_ver FROM trial) v ON v.imp_date = l.imp_date
), common AS (
  SELECT t.imp_date, t.model_ver, t.prefer_type, t.prefer_name, t.spu,
         row_number() OVER (PARTITION BY t.imp_date, t.model_ver, t.prefer_type, t.prefer_name ORDER BY l.place) AS a,
         row_number() OVER (PARTITION BY t.imp_date, t.model_ver, t.prefer_type, t.prefer_name ORDER BY t.place) AS b
  FROM trial t JOIN live_by_version l USING (imp_date, model_ver, prefer_type, prefer_name, spu)
), every AS (
  SELECT imp_date, model_ver, prefer_type, prefer_name, spu, 1 AS in_trial, 0 AS in_live FROM trial
  UNION ALL
  SELECT imp_date, model_ver, prefer_type, prefer_name, spu, 0, 1 FROM live_by_version
), sides AS (
  SELECT imp_date, model_ver, prefer_type, prefer_name, spu, sum(in_trial) AS t, sum(in_live) AS l FROM every GROUP BY ALL
), moved AS (
  SELECT imp_date, model_ver, prefer_type, prefer_name, count(*) AS n, sum(abs(a - b)) AS d FROM common GROUP BY ALL
)
SELECT s.imp_date, s.model_ver, s.prefer_type, s.prefer_name,
       count(*) FILTER (t = 1 AND l = 1) AS common_spus,
       count(*) FILTER (l = 0) AS new_spus,
       count(*) FILTER (t = 0) AS dropped_spus,
       CAST(any_value(m.d) AS DOUBLE) / nullif(any_value(m.n * m.n // 2), 0) AS footrule
FROM sides s LEFT JOIN moved m USING (imp_date, model_ver, prefer_type, prefer_name)
GROUP BY s.imp_date, s.model_ver, s.prefer_type, s.prefer_name
