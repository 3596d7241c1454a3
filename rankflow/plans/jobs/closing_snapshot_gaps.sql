WITH days AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS imp_date
  FROM range(DATE '2025-11-01', DATE '2025-12-01', INTERVAL 1 DAY) AS t(d)
), snap AS (
  SELECT imp_hour // 100 AS imp_date, cid, b_title FROM title_dim WHERE imp_hour % 100 = 23
), per_cid AS (
  SELECT imp_date, cid, count(*) AS n, count(*) FILTER (WHERE b_title IS NULL) AS nulls FROM snap GROUP BY 1, 2
), per_day AS (
  SELECT imp_date, sum(n) AS closing_rows, count(*) AS cids, count(*) FILTER (WHERE n > 1) AS repeated_cids,
         sum(nulls) AS null_titles
  FROM per_cid GROUP BY 1
)
SELECT d.imp_date,
       CAST(coalesce(p.closing_rows, 0) AS BIGINT) AS closing_rows,
       CAST(coalesce(p.cids, 0) AS BIGINT) AS cids,
       CAST(coalesce(p.repeated_cids, 0) AS BIGINT) AS repeated_cids,
       CAST(coalesce(p.null_titles, 0) AS BIGINT) AS null_titles
FROM days d LEFT JOIN per_day p ON p.imp_date = d.imp_date
