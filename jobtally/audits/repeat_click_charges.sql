WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY uid, job_id ORDER BY event_time, create_time) AS n
    FROM valid_events
    WHERE custom_track = 'click'
), walk AS (
    SELECT uid, job_id, n, create_time, true AS billable, event_time AS billed_at
    FROM numbered
    WHERE n = 1 AND uid <> ''
    UNION ALL
    SELECT c.uid, c.job_id, c.n, c.create_time, c.event_time >= billed_at + INTERVAL 30 MINUTE,
        CASE WHEN c.event_time >= billed_at + INTERVAL 30 MINUTE
            THEN c.event_time ELSE billed_at END
    FROM walk JOIN numbered c ON c.uid = walk.uid AND c.job_id = walk.job_id AND c.n = walk.n + 1
)
SELECT coalesce(campaign_id, 0) AS campaign_id, event_time::DATE AS event_day, count(*) AS clicks,
    count(*) FILTER (billable IS NOT FALSE) AS billable_clicks,
    coalesce(sum(price) FILTER (billable IS NOT FALSE), 0) AS billable_spend,
    coalesce(sum(price) FILTER (billable IS FALSE), 0) AS refund
FROM numbered LEFT JOIN walk USING (create_time)
GROUP BY ALL
