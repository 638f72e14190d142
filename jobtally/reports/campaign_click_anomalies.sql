WITH calendar AS (
    SELECT campaign_id,
        unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS event_day
    FROM dated_facts
    GROUP BY campaign_id
), daily AS (
    SELECT campaign_id, event_day, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM calendar LEFT JOIN dated_facts USING (campaign_id, event_day)
    GROUP BY ALL
), compared AS (
    SELECT *, median(clicks) OVER earlier AS baseline
    FROM daily
    WINDOW earlier AS (
        PARTITION BY campaign_id ORDER BY event_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 14
)
SELECT *, CASE
    WHEN clicks > 3 * baseline AND clicks > baseline + 10 THEN 'up'
    WHEN clicks < baseline / 3 AND clicks < baseline - 10 THEN 'down' END AS direction
FROM compared
WHERE direction IS NOT NULL
