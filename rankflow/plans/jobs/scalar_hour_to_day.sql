SELECT imp_hour // 100 AS imp_date, CAST(count(*) AS BIGINT) AS rows
FROM impressions
GROUP BY 1
