WITH calendar AS (
    SELECT publisher_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM dated_facts
    GROUP BY publisher_id
), hourly AS (
    SELECT publisher_id, hour_start, count(id) > 0 AS has_facts,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(conversion), 0)::BIGINT AS conversions,
        coalesce(sum(spend_hour), 0) AS spend
    FROM calendar LEFT JOIN dated_facts USING (publisher_id, hour_start)
    GROUP BY ALL
)
SELECT *, last_value(CASE WHEN clicks > 0 THEN spend / clicks END IGNORE NULLS)
    OVER (PARTITION BY publisher_id ORDER BY hour_start) AS last_bid
FROM hourly
