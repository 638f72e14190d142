WITH started AS (
    SELECT DISTINCT ON (uid, job_id) uid, job_id, coalesce(campaign_id, 0) AS campaign_id,
        event_time AS started_at
    FROM valid_events
    WHERE uid <> '' AND custom_track = 'click'
    ORDER BY event_time, create_time
), applied AS (
    SELECT *, (
        SELECT min(event_time) FROM valid_events e
        WHERE e.uid = s.uid AND e.job_id = s.job_id
            AND custom_track = 'conversion' AND event_time >= started_at
    ) AS converted_at
    FROM started s
), judged AS (
    SELECT *, EXISTS (
        FROM valid_events e
        WHERE e.uid = a.uid AND e.job_id = a.job_id
            AND custom_track = 'qualified' AND event_time >= converted_at
    ) AS qualifies
    FROM applied a
)
SELECT campaign_id, count(*) AS journeys, count(converted_at) AS converted,
    count(*) FILTER (qualifies) AS qualified,
    median(epoch_ms(converted_at) - epoch_ms(started_at)) / 1000 AS median_seconds
FROM judged
GROUP BY ALL
