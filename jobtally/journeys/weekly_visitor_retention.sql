WITH cohorts AS (
    SELECT DISTINCT ON (uid) uid, coalesce(publisher_id, 0) AS publisher_id,
        date_trunc('week', event_time)::DATE AS cohort_week
    FROM valid_events
    WHERE uid <> ''
    ORDER BY event_time, create_time
), members AS (
    SELECT *, count(*) OVER (PARTITION BY publisher_id, cohort_week) AS cohort_size FROM cohorts
)
SELECT members.publisher_id, cohort_week,
    ((event_time::DATE - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT uid) AS visitors, cohort_size, count(DISTINCT uid) / cohort_size AS retention
FROM members JOIN valid_events USING (uid)
GROUP BY 1, 2, 3, cohort_size
