WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR,
        coalesce(strftime(loose_time(t.ts), '%Y-%m-%d'), 'unreadable') AS event_day
    FROM tracking t
)
SELECT event_day, column_name, count(*) AS row_count, count(*) - count(cell) AS null_values,
    count(*) FILTER (cell = '') AS empty_values, count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INT AS max_length
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (event_day))))
GROUP BY ALL
