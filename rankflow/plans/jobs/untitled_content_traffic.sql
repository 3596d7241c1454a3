-- needs: _card_impressions, _closing_snapshot_all
SELECT c.imp_date, c.cid, CAST(count(*) AS BIGINT) AS impressions
FROM _card_impressions c
WHERE c.imp_date BETWEEN 20251101 AND 20251130
  AND (c.cid IS NULL OR NOT EXISTS (
        SELECT 1 FROM _closing_snapshot_all t WHERE t.imp_date = c.imp_date AND t.cid = c.cid))
GROUP BY 1, 2
