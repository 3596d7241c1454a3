SELECT * FROM impressions WHERE imp_hour BETWEEN 2025111500 AND 2025111523
