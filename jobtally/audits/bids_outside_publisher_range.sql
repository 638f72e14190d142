SELECT publisher_id, event_time::DATE AS event_day, count(*) AS clicks,
    count(*) FILTER (bid < read_amount(min_bid)) AS below_min,
    count(*) FILTER (bid > read_amount(max_bid)) AS above_max,
    coalesce(sum(bid - read_amount(max_bid)) FILTER (bid > read_amount(max_bid)), 0) AS overpaid
FROM valid_events JOIN publishers ON publishers.id = publisher_id
WHERE custom_track = 'click' AND bid IS NOT NULL
GROUP BY ALL
HAVING below_min + above_max > 0
