WITH alike AS (
    SELECT * EXCLUDE (create_time), count(*) AS copies
    FROM valid_events
    WHERE custom_track = 'click'
    GROUP BY ALL
)
SELECT coalesce(campaign_id, 0) AS campaign_id, event_time::DATE AS event_day,
    sum(copies)::BIGINT AS clicks,
    sum(copies - 1)::BIGINT AS retried_clicks,
    sum((copies - 1) * price) AS retried_spend
FROM alike
GROUP BY 1, 2
HAVING retried_clicks > 0
