WITH counted AS (
    SELECT metric_key(event_time), measures(custom_track)
    FROM valid_events
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    GROUP BY ALL
)
SELECT job_id, event_date, event_hour, publisher_id, campaign_id, group_id, bid_set, clicks,
    spend_hour, conversion AS conversions, qualified_application AS qualified,
    disqualified_application AS unqualified
FROM counted
