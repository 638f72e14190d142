WITH totals AS (
    SELECT coalesce(f.publisher_id, p.id) AS publisher_id, publisher_name,
        count(DISTINCT job_id) AS jobs, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(conversion), 0)::BIGINT AS conversions,
        coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
        coalesce(sum(spend_hour), 0) AS spend
    FROM dated_facts f FULL JOIN publishers p ON p.id = f.publisher_id
    GROUP BY ALL
)
SELECT *, spend / nullif(qualified, 0) AS cost_per_qualified,
    spend / nullif(sum(spend) OVER (), 0) AS spend_share,
    rank() OVER (ORDER BY qualified DESC)::INT AS qualified_rank
FROM totals
