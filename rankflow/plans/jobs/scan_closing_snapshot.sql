SELECT imp_hour // 100 AS imp_date, cid, b_title
FROM title_dim
WHERE imp_hour % 100 = 23 AND imp_hour // 100 BETWEEN 20251101 AND 20251130
