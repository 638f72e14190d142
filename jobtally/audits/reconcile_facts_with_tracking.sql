WITH r AS (
    SELECT event_time::DATE AS event_day, job_id, measures(custom_track)
    FROM valid_events
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    GROUP BY ALL
), f AS (
    SELECT event_day, job_id, sum(clicks)::BIGINT AS clicks, sum(conversion)::BIGINT AS conversion,
        sum(spend_hour) AS spend_hour
    FROM dated_facts
    GROUP BY ALL
)
SELECT event_day, job_id,
    coalesce(r.clicks, 0) AS raw_clicks, coalesce(f.clicks, 0) AS fact_clicks,
    coalesce(r.conversion, 0) AS raw_conversions, coalesce(f.conversion, 0) AS fact_conversions,
    coalesce(r.spend_hour, 0) AS raw_spend, coalesce(f.spend_hour, 0) AS fact_spend,
    CASE
        WHEN f.clicks IS NULL THEN 'raw_only'
        WHEN r.clicks IS NULL THEN 'fact_only'
        WHEN r.clicks = f.clicks AND r.conversion = f.conversion
            AND abs(r.spend_hour - f.spend_hour) < 0.005 THEN 'match'
        ELSE 'differs' END AS outcome
FROM r FULL JOIN f USING (event_day, job_id)
WHERE event_day IN (SELECT event_day FROM r INTERSECT SELECT event_day FROM f)
