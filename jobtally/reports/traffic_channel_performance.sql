SELECT coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS utm_source,
    coalesce(nullif(lower(trim(utm_medium, ' ')), ''), '(none)') AS utm_medium,
    coalesce(nullif(regexp_extract(lower(rl), '^https?://(www\.)?([^/:?#]*)', 2), ''), '(none)')
        AS referrer_host,
    count(*) FILTER (custom_track = 'click') AS clicks,
    count(*) FILTER (custom_track = 'conversion') AS conversions,
    count(DISTINCT uid) FILTER (uid <> '') AS visitors,
    coalesce(sum(price) FILTER (custom_track = 'click'), 0) AS spend
FROM valid_events
WHERE custom_track IN ('click', 'conversion')
GROUP BY ALL
