WITH checked AS (
    SELECT job_id, custom_track, price,
        nullif(e.campaign_id, 0) <> nullif(read_id(j.campaign_id), 0) AS other_campaign,
        nullif(e.group_id, 0) <> nullif(read_id(j.group_id), 0) AS other_group
    FROM valid_events e JOIN jobs j ON j.id = e.job_id
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
SELECT job_id, count(*) AS events, count(*) FILTER (other_campaign) AS wrong_campaign,
    count(*) FILTER (other_group) AS wrong_group,
    coalesce(sum(price) FILTER (custom_track = 'click' AND (other_campaign OR other_group)), 0)
        AS misbooked_spend
FROM checked
GROUP BY ALL
HAVING bool_or(other_campaign OR other_group)
