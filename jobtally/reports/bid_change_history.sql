WITH changes AS (
    SELECT job_id, coalesce(publisher_id, 0) AS publisher_id, event_time, create_time, bid,
        bid IS DISTINCT FROM lag(bid) OVER (
            PARTITION BY job_id, coalesce(publisher_id, 0) ORDER BY event_time, create_time
        ) AS changed
    FROM valid_events
    WHERE custom_track = 'click' AND bid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY job_id, publisher_id ORDER BY event_time, create_time
    )::INT AS period_no
    FROM changes
)
SELECT job_id, publisher_id, period_no, bid, count(*) AS clicks, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY job_id, publisher_id ORDER BY period_no) AS valid_to
FROM numbered
GROUP BY job_id, publisher_id, period_no, bid
