SELECT metric_key(event_time), avg(price) AS bid_set, count(*) AS clicks, sum(price) AS spend_hour
FROM valid_events
WHERE custom_track = 'click'
GROUP BY ALL
