WITH keys(dimension, key) AS (
    SELECT 'job', id FROM jobs
    UNION ALL SELECT 'campaign', read_id(campaign_id) FROM jobs
    UNION ALL SELECT 'group', read_id(group_id) FROM jobs
    UNION ALL SELECT 'publisher', id FROM publishers
), expected(dimension) AS (
    VALUES ('job'), ('campaign'), ('group'), ('publisher')
)
SELECT expected.dimension, count(key) AS usable, count(keys.dimension) - count(key) AS dropped,
    count(DISTINCT key) AS distinct_keys, min(key) AS min_key, max(key) AS max_key,
    bool_and(count(key) > 0) OVER () AS all_ready
FROM expected LEFT JOIN keys ON keys.dimension = expected.dimension
GROUP BY expected.dimension
