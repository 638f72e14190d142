WITH recorded(job_id, publisher_id, n) AS (
    SELECT read_id(job_id), coalesce(read_id(publisher_id), 0), count(*)
    FROM applications WHERE read_id(job_id) IS NOT NULL GROUP BY ALL
), tracked(job_id, publisher_id, n) AS (
    SELECT job_id, coalesce(publisher_id, 0), count(*)
    FROM valid_events WHERE custom_track = 'conversion' GROUP BY ALL
)
SELECT job_id, publisher_id, coalesce(recorded.n, 0) AS applications,
    coalesce(tracked.n, 0) AS conversions, applications - conversions AS untracked,
    conversions / recorded.n AS tracked_share
FROM recorded FULL JOIN tracked USING (job_id, publisher_id)
