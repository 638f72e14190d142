WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY uid, job_id ORDER BY event_time, create_time) AS n,
        row_number() OVER (
            PARTITION BY struct_pack(*COLUMNS(* EXCLUDE (create_time))) ORDER BY create_time
        ) > 1 AS retried
    FROM valid_events
    WHERE custom_track = 'click'
), walk AS (
    SELECT uid, job_id, n, false AS too_soon, event_time AS billed_at
    FROM numbered
    WHERE n = 1 AND uid <> ''
    UNION ALL
    SELECT c.uid, c.job_id, c.n, c.event_time < billed_at + INTERVAL 30 MINUTE,
        CASE WHEN c.event_time < billed_at + INTERVAL 30 MINUTE THEN billed_at ELSE c.event_time END
    FROM walk JOIN numbered c ON c.uid = walk.uid AND c.job_id = walk.job_id AND c.n = walk.n + 1
), charges AS (
    SELECT coalesce(c.campaign_id, 0) AS campaign_id, event_time, create_time,
        coalesce(read_id(campaigns.company_id), 0) AS company_id,
        nullif(greatest(read_amount(budget_total), 0), 0) AS total,
        greatest(price, 0) AS gross,
        CASE WHEN retried OR too_soon THEN 0 ELSE gross END AS once,
        CASE WHEN event_time < loose_time(jobs.start_date) OR event_time > loose_time(jobs.end_date)
            THEN 0 ELSE once END AS in_time,
        least(in_time, nullif(greatest(read_amount(max_bid), 0), 0)) AS capped
    FROM numbered c
    LEFT JOIN walk USING (uid, job_id, n)
    LEFT JOIN jobs ON jobs.id = c.job_id
    LEFT JOIN publishers ON publishers.id = c.publisher_id
    LEFT JOIN campaigns ON campaigns.id = coalesce(c.campaign_id, 0)
), running AS (
    SELECT *, sum(capped) OVER (
        PARTITION BY campaign_id ORDER BY event_time, create_time ROWS UNBOUNDED PRECEDING
    ) AS so_far, least(so_far, total) - least(so_far - capped, total) AS paid
    FROM charges
)
SELECT campaign_id, date_trunc('month', event_time)::DATE AS month_start, company_id,
    count(*) AS clicks, sum(gross) AS gross, sum(gross - once) AS repeated,
    sum(once - in_time) AS outside_dates, sum(in_time - capped) AS over_bid,
    sum(capped - paid) AS over_budget, sum(paid) AS billed
FROM running
GROUP BY 1, 2, 3
