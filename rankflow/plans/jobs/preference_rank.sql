SELECT imp_date, prefer_type, prefer_name, spu, grade,
       CAST(row_number() OVER (PARTITION BY imp_date, prefer_type, prefer_name
                               ORDER BY grade DESC NULLS LAST, spu ASC NULLS FIRST) AS BIGINT) AS rank_num
FROM preferences
WHERE prefer_type IN ('video_interest', 'ip_interest')
