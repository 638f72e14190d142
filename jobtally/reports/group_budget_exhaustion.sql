WITH running AS (
    SELECT g.id AS group_id, read_amount(budget_group) AS budget, hour_start, spend_hour,
        sum(spend_hour) OVER (PARTITION BY g.id ORDER BY hour_start) AS total
    FROM job_groups g LEFT JOIN dated_facts f ON f.group_id = g.id
    WHERE read_amount(budget_group) > 0
), marked AS (
    SELECT *, min(hour_start) FILTER (total >= budget) OVER (PARTITION BY group_id)
        AS exhausted_hour
    FROM running
)
SELECT group_id, budget, coalesce(sum(spend_hour), 0) AS spend, exhausted_hour,
    coalesce(sum(spend_hour) FILTER (hour_start > exhausted_hour), 0) AS spend_after
FROM marked
GROUP BY ALL
