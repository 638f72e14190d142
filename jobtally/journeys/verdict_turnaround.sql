WITH waits AS (
    SELECT applied.create_time, coalesce(applied.campaign_id, 0) AS campaign_id,
        coalesce(applied.uid <> '', false) AS has_visitor,
        min(epoch_ms(verdict.event_time) - epoch_ms(applied.event_time)) / 3600000 AS hours
    FROM valid_events applied
    LEFT JOIN valid_events verdict
        ON verdict.uid = nullif(applied.uid, '') AND verdict.job_id = applied.job_id
        AND verdict.custom_track IN ('qualified', 'unqualified')
        AND verdict.event_time >= applied.event_time
    WHERE applied.custom_track = 'conversion'
    GROUP BY 1, 2, 3
)
SELECT campaign_id,
    count(*) FILTER (has_visitor) AS applications,
    count(hours) AS answered,
    applications - answered AS waiting,
    median(hours) AS median_hours,
    max(hours) AS longest_hours,
    count(*) - applications AS without_visitor
FROM waits
GROUP BY 1
