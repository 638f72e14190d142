WITH daily AS (
    SELECT campaign_id, event_day, read_amount(budget_total) AS budget,
        loose_time(start_date)::DATE AS first_day, loose_time(end_date)::DATE AS last_day,
        sum(spend_hour) AS spend
    FROM dated_facts JOIN campaigns ON campaigns.id = campaign_id
    GROUP BY ALL
)
SELECT campaign_id, event_day, spend,
    sum(spend) OVER (PARTITION BY campaign_id ORDER BY event_day) AS spend_to_date,
    budget,
    CASE WHEN budget > 0 AND first_day <= last_day THEN CASE
        WHEN event_day < first_day THEN 0
        WHEN event_day > last_day THEN budget
        ELSE budget * (event_day - first_day + 1) / (last_day - first_day + 1) END
    END AS planned_to_date,
    spend_to_date / nullif(planned_to_date, 0) AS pace
FROM daily
