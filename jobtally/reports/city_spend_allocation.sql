WITH cities AS (
    SELECT DISTINCT read_id(job_id) AS job_id, read_id(city_id) AS city_id
    FROM job_locations
    WHERE read_id(city_id) IS NOT NULL
), shares AS (
    SELECT coalesce(city_id, 0) AS city_id,
        sum(spend_hour) / count(*) OVER (PARTITION BY job_id) AS spend,
        sum(conversion) / count(*) OVER (PARTITION BY job_id) AS conversions
    FROM dated_facts LEFT JOIN cities USING (job_id)
    GROUP BY job_id, cities.city_id
)
SELECT city_id, count(*) AS jobs, sum(spend) AS spend, sum(conversions) AS conversions
FROM shares
GROUP BY ALL
