-- Closing-hour content snapshot of every day.
SELECT imp_hour // 100 AS imp_date, cid, b_title
FROM title_dim
WHERE imp_hour % 100 = 23
