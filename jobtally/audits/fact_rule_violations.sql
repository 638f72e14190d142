WITH listed AS (
    SELECT *, [
        clicks, conversion, qualified_application, disqualified_application, spend_hour, bid_set
    ] AS amounts
    FROM hourly_facts
), checked AS (
    SELECT id, job_id,
        real_day(dates) IS NULL AS bad_day,
        (hours BETWEEN 0 AND 23) IS NOT TRUE AS bad_hour,
        list_count(amounts) < 6 AS null_measure,
        list_min(amounts) < 0 AS negative_measure,
        abs(coalesce(spend_hour, 0) - coalesce(bid_set, 0) * coalesce(clicks, 0)) > 0.005
            AS spend_mismatch,
        id > min(id) OVER (
            PARTITION BY job_id, dates, hours, company_id, group_id, campaign_id, publisher_id,
                amounts, sources, updated_at
        ) AS double_load
    FROM listed
)
SELECT id, rule_name, job_id
FROM checked UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (id, job_id))))
WHERE broken
