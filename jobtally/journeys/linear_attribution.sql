WITH touches AS (
    SELECT c.create_time, 1 / count(*) OVER (PARTITION BY v.create_time) AS share
    FROM valid_events v JOIN valid_events c
        ON c.uid = v.uid AND c.job_id = v.job_id
        AND c.event_time BETWEEN v.event_time - INTERVAL 7 DAY AND v.event_time
    WHERE v.custom_track = 'conversion' AND c.custom_track = 'click' AND v.uid <> ''
), earned AS (
    SELECT create_time, sum(share) AS share FROM touches GROUP BY ALL
)
SELECT coalesce(campaign_id, 0) AS campaign_id, coalesce(publisher_id, 0) AS publisher_id,
    count(*) AS clicks, sum(price) AS spend, coalesce(sum(share), 0) AS credit,
    sum(price) / sum(share) AS cost_per_credit
FROM valid_events LEFT JOIN earned USING (create_time)
WHERE custom_track = 'click'
GROUP BY ALL
